"""Text expressions: null tokens, Unicode stripping and word-run title case.

All of them are built-in Spark expressions, so they stay in the JVM and inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailmart import settings

# A cased letter: the Unicode "Cased" property (upper, lower or title case,
# including other-lowercase letters such as ordinal indicators).
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_RUN = f"([{_CASED}]+|[^{_CASED}]+)"
_STARTS_CASED = f"^[{_CASED}]"
# White space stripped from both ends of text: the characters Python's
# str.isspace() accepts (tab, line breaks, file/group/record/unit separators,
# space, next line, no-break space, the Unicode space separators, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# space).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ASCII_WORDS = r"^[A-Za-z ]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: Iterable[str] = settings.NULL_TOKENS) -> Column:
    """NULL when the value equals one of ``tokens`` exactly, else the value."""
    c = _col(c)
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tab, no-break space...)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def title_case(c: str | Column) -> Column:
    """Strip, then title-case every maximal run of cased letters.

    The first letter of a run takes its full Unicode title case ('ß' gives
    'Ss') and the rest of the run is lower-cased; digits, apostrophes, hyphens
    and every other uncased character end a run, so "kid's 3i" gives
    "Kid'S 3I".  Spark's ``initcap`` alone only capitalises after spaces, so
    the text is split into runs, each run fixed, and the runs joined again.
    A run's tail is lower-cased within the run and the two runs after it and
    then cut out, so context-dependent mappings (a final sigma) see their
    neighbours.
    """
    stripped = strip_unicode(c)
    runs = F.regexp_extract_all(stripped, F.lit(_RUN), 1)

    def fix(run: Column, i: Column) -> Column:
        first = F.substring(run, 1, 1)
        tail = F.substring(run, 2, 1 << 30)
        after = F.concat(
            F.coalesce(F.try_element_at(runs, i + 2), F.lit("")),
            F.coalesce(F.try_element_at(runs, i + 3), F.lit("")),
        )
        in_context = F.lower(F.concat(run, after))
        tail_lower = F.substring(in_context, F.length(F.lower(first)) + 1, F.length(F.lower(tail)))
        head = F.initcap(first)
        return F.when(run.rlike(_STARTS_CASED), F.concat(head, tail_lower)).otherwise(run)

    c = _col(c)
    # Text of ASCII letters and spaces only: runs are space-separated words,
    # for which Spark's initcap gives the same result at a fraction of the cost.
    simple = stripped.rlike(_ASCII_WORDS)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(simple, F.initcap(stripped))
        .otherwise(F.array_join(F.transform(runs, fix), ""))
    )
