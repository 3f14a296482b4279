import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailmart.functions import (
    epoch_seconds_to_ntz,
    floor_days_between,
    lenient_double,
    money_round,
    null_if_token,
    parse_timestamp_text,
    title_case,
)

# Letters of several scripts (with special case mappings), digits, and the
# separators that end a run of cased letters.
ALPHABET = "abcXYZéÉßİiıǆǅǄΣσςøÅñ0123456789'-() .\t "


def _one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(col(F.col("v")).alias("o")).collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=20))
def test_title_case_matches_python(spark, values):
    got = _one(spark, title_case, values)
    assert got == [v.strip().title() for v in values]


def test_title_case_examples(spark):
    values = ["o'HARE", "ßauer", "ny", "kid's 3i (20-inch)", "650b", "\to'neil-smith 3i ", "unknown", None]
    assert _one(spark, title_case, values) == [
        "O'Hare", "Ssauer", "Ny", "Kid'S 3I (20-Inch)", "650B", "O'Neil-Smith 3I", "Unknown", None,
    ]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False), min_size=1, max_size=30))
def test_money_round_matches_numpy(spark, values):
    got = _one(spark, money_round, values, "double")
    assert got == [float(np.round(v, 2)) for v in values]


def test_money_round_half_even(spark):
    assert _one(spark, money_round, [0.125, 1.015, 2.675], "double") == [0.12, 1.01, 2.68]


def test_null_tokens_exact_and_case_sensitive(spark):
    values = ["none", "NONE", " NULL", "NULL", "", "N/A", "n/a", "NA", "null", "None", "x"]
    assert _one(spark, null_if_token, values) == [
        None, "NONE", " NULL", None, None, None, None, "NA", None, None, "x",
    ]


def test_lenient_double(spark):
    values = ["742.99", " 742.99 ", "1,299.99", "call for price", "-5.00", "1e3", ".5", "NaN", "12d", None]
    assert _one(spark, lenient_double, values) == [742.99, 742.99, None, None, -5.0, 1000.0, 0.5, None, None, None]


def test_parse_timestamp_text(spark):
    values = ["2017-01-05", "2017-01-05 13:45:10", "1/3/2016", "31/31/2019", "0000-00-00", "2019-02-29",
              "TBD", "unknown", "2020-02-29 00:00:00", None]
    assert _one(spark, parse_timestamp_text, values) == [
        dt.datetime(2017, 1, 5), dt.datetime(2017, 1, 5, 13, 45, 10), None, None, None, None,
        None, None, dt.datetime(2020, 2, 29), None,
    ]


def test_epoch_decode_ignores_session_zone(spark):
    values = [1700000000, 0, -86400, 9223372036, 9223372037, 1700000000000, None]
    expected = [dt.datetime(2023, 11, 14, 22, 13, 20), dt.datetime(1970, 1, 1), dt.datetime(1969, 12, 31),
                dt.datetime(2262, 4, 11, 23, 47, 16), None, None, None]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _one(spark, epoch_seconds_to_ntz, values, "bigint") == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_floor_days_between(spark):
    rows = [
        (dt.datetime(2020, 1, 1, 23), dt.datetime(2020, 1, 2, 1)),
        (dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 1, 8)),
        (dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 4)),
        (dt.datetime(2020, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(floor_days_between("a", "b")).collect()]
    assert got == [0, -1, 3, None]


def test_date_text_with_a_trailing_line_break_is_null(spark):
    from retailmart.functions.temporal import parse_timestamp_text

    rows = spark.createDataFrame([("2019-01-01",), ("2019-01-01\n",), ("2019-01-01 10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp_text("t")).collect()] == [False, True, True]


def test_smallest_epoch_is_null(spark):
    from retailmart.functions.temporal import epoch_seconds_to_ntz

    rows = spark.createDataFrame([(-(2**63),), (2**63 - 1,), (0,)], "s long")
    assert [r[0] is None for r in rows.select(epoch_seconds_to_ntz("s")).collect()] == [True, True, False]
