"""Page, URL and embedding operators on small rows made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailmart.llm import main_text, url_filter, vector_links, vector_search

VECTOR = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav><p>Only a menu that goes on and on</p></nav>", ""),
    ("<body><nav>Menu</nav><article><h1>A &amp; B</h1><p>One<b>two</b>\n three&nbsp;four<br>five</article><footer>x</footer>",
     "A & B Onetwo three four five"),
    ("<article><p>Kept</p><aside>side</aside><div class='ad'>ad</div><form>form</form><p>Also.</p>"
     "<section id=comments><p>A reader's long comment</p></section></article>", "Kept Also."),
    ("<article><p>a < b and c > d</p><script>var t = '</p>';</script><!-- no <p> --><p>e</p></article>", "a < b and c > d e"),
    ("<ul><li><a href=/>Home</a><li><a href=/x>News of the day</a></ul><p>" + "Long text. " * 20 + "</p><p>End.</p>"
     "<div><a href=/y>More</a></div>", ("Long text. " * 20) + "End."),
    ("<p>Only a line</p>", "Only a line"), ("plain text, no tags", "plain text, no tags"),
    ("<article><p>Never closed <a href='x", "Never closed <a href='x"),
    ("<article><p class='ad'>Ad<p>Text<p>More</article>", "Text More"),
    ("<article><ul><li class=ad>Ad<ul><li>Inner</ul>ad<li>One</ul><dl><dt class=ad>Ad<dd>Two</dl><p class=ad>Ad<div>Three</div>"
     "<table><tr><td class=ad>Ad<table><tr><td>ad</table><td>Four<tr class=ad><td>Ad<tr><td>Five</table></article>",
     "One Two Three Four Five"),
    ("<h1>Title</h1><div class='share'>Share</div><p>" + "Long text. " * 20 + "</p><div class=ad>Ad</div><p>Short.</p>"
     "<div class=ad>Ad</div><p>End.</p><ul><li><a href=/1>1</a><li><a href=/2>2</a><li><a href=/3>3</a></ul><p>Imprint</p>",
     "Title " + "Long text. " * 20 + "Short. End."),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("before, after", [
    ("<article><svg class='i'/>", "</article>"), ("<section id='related-work'>", "</section>"),
    ("<div class='layout has-sidebar'>", "</div>"), ("<div class='layout no-sidebar'><main>", "</main></div>"),
    ("<form id=aspnetForm><nav>Menu</nav><article>", "</article><footer>Foot</footer></form><form>Ask us</form>"),
    ("<article>", "<article class='comment'><p>A reader's comment</p></article></article>"),
    ("<article class='post'>", "<div class='share-buttons'>Share</div><div class='site-footer'>Foot</div></article>"),
    ("<article>", "<section aria-label='Related posts'>More</section><div class='cookie-banner'>Cookies</div></article>"),
])
def test_no_article_is_taken_for_furniture(before, after):
    """Names that only contain a furniture word, and elements around the page."""
    body = "<h2 id='search-algorithms'>Search</h2><div class='entry-header'>By A. Writer</div>" + f"<p>{'Long text. ' * 20}</p>" * 2
    page = f"<html><body>{before}{body}{after}</body></html>"
    assert main_text.main_text(page) == "Search By A. Writer " + " ".join([("Long text. " * 20).strip()] * 2)


def test_very_long_broken_page():
    assert main_text.main_text("<p " * 200_000 + "<article>x" + "</div>" * 100_000) is not None


def test_pages_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, "<article>t</article>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == {1: "t", 2: ""}


URLS = {
    "https://a.example.org/en/1?q=/es/": ("a.example.org", "/en/1", "example.org/en/1", "block"),
    "http://EXAMPLE.org/es/x#y": ("example.org", "/es/x", "example.org/es/", "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://org": ("org", "", None, "allow"),
    "http://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
    "http://x.com/de/?a": ("x.com", "/de/", "com/de/", "block"),
    "http://best-casino.net/": ("best-casino.net", "/", None, "block"),
    "http://casinova.net/": ("casinova.net", "/", None, "allow"),
    "no scheme.org/": ("", "", None, "allow"),
    "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    "x://y.net?://z.org/es/": ("y.net", "", None, "allow"),
}


def test_urls(spark):
    pages = spark.createDataFrame([(u, "old") for u in [*URLS, None]], "url string, rule string")
    found = url_filter.judge_urls(pages).collect()
    assert len(found) == len(URLS) + 1
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[r.url], r.url
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_cascade_is_exact_on_its_universe(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("on"))
    listed = url_filter.KeyList(keys, F.col("on"))
    assert keys.where(listed.contains(F.col("key")) != F.col("on")).count() == 0
    none = url_filter.KeyList(keys, F.lit(False))
    assert keys.where(none.contains(F.col("key"))).count() == 0


def test_a_long_block_list_covers_hosts_and_their_subdomains(spark):
    """A made-up list of a million hosts, some with other letter case, repeats
    and empty rows.  Rules still come first."""
    listed = spark.range(1_000_000).select(F.concat(F.lit("Site"), F.col("id") * 3, F.lit(".net")).alias("host"))
    extra = spark.createDataFrame([("site3.net",), ("deep.shop.example",), ("allowed.org",), ("",), (None,)], "host string")
    n = F.col("id")
    pages = spark.range(5000).select(
        n.alias("page_id"), F.concat(F.lit("http://"), F.when(n % 2 == 0, "www.").otherwise(""), F.lit("site"), n, F.lit(".net/a")).alias("url"))
    odd = {"http://a.deep.shop.example/": "block", "http://shop.example/": "allow", "http://notsite3.net": "allow",
           "http://allowed.org/": "allow", "": "allow"}
    pages = pages.union(spark.createDataFrame([(-1, url) for url in odd], "page_id long, url string"))
    found = url_filter.judge_urls(pages, blocked_hosts=listed.union(extra)).collect()
    assert len(found) == 5000 + len(odd)
    for r in found:
        assert r.verdict == (odd[r.url] if r.page_id < 0 else "allow" if r.page_id % 3 else "block"), r.url


def test_a_level_of_several_parts_holds_every_key(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "PART_BITS", 1 << 12)
    keys = spark.range(5000).select(*(h.alias(f"h{i}") for i, h in enumerate(url_filter.hashes(F.col("id").cast("string")), 1)))
    cascade = url_filter.Cascade([url_filter._encode(keys, 0, 5000)])
    rows = keys.toPandas()
    assert len(cascade.levels[0]) == 6250
    assert cascade.passes(rows["h1"].to_numpy(), rows["h2"].to_numpy(), 0).all()
    assert cascade.passes(rows["h2"].to_numpy(), rows["h1"].to_numpy(), 0).mean() < 0.05


def vectors_for_tests(spark):
    """Clusters of near copies, equal vectors, and rows that cannot be compared."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8))
    rows = [(i, (centres[i % 40] + rng.normal(size=8) * 0.12).tolist(), i % 3) for i in range(900)]
    rows += [(900 + i, [1.0] * 8, 1) for i in range(30)] + [(930, [2.0] * 8, 1), (931, [1.0] * 8, None)]
    rows += [(932, None, 1), (933, [0.0] * 8, 1), (934, [float("nan")] + [1.0] * 7, 1), (935, [None] + [1.0] * 7, 1)]
    rows += [(936, [float("inf")] * 8, 1), (937, [1.0] * 5, 1), (938, [], 1)]
    return spark.createDataFrame(rows, VECTOR), rows


def test_vector_links_match_brute_force(spark):
    vectors, rows = vectors_for_tests(spark)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(vectors.union(vectors.limit(5))).collect()}
    fit = [(i, np.float32(v).astype(float), c) for i, v, c in rows[:931]]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in fit])
    near = (unit @ unit.T >= 0.93) & np.equal.outer([c for *_, c in fit], [c for *_, c in fit])
    root = np.arange(len(fit))
    for _ in range(len(fit)):
        least = np.where(near, root, len(fit)).min(axis=1)
        if (least == root).all():
            break
        root = least
    expected = {i: (int(near[i].sum()) - 1, int(root[i])) for i in range(len(fit))}
    assert found == expected | {i: (0, i) for i in range(931, 939)}
    assert vector_links.link_vectors(vectors.limit(0)).count() == 0


def test_search_finds_the_nearest(spark, data_root):
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    table = vectors.toPandas()
    ids, x = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    found = vector_search.search(vectors.where("vec_id % 20 = 0"), vectors, 20).toPandas().groupby("query_id")
    shared = 0
    for query, rows in found:
        scores = x @ x[ids == query][0]
        scores[ids == query] = -np.inf
        shared += len(set(ids[np.argsort(-scores)[:20]]) & set(rows["vec_id"]))
        assert rows.sort_values("rank")["score"].is_monotonic_decreasing and len(rows) == 20
    assert shared / (20 * len(found)) >= 0.9


def test_search_among_odd_vectors(spark):
    vectors, _ = vectors_for_tests(spark)
    same = vector_search.search(vectors.where("vec_id = 910"), vectors, 20).orderBy("rank").collect()
    assert [r.vec_id for r in same] == [930, *range(900, 910), *range(911, 920)]
    few = vector_search.search(vectors.where("vec_id in (1, 932)"), vectors.where("vec_id < 4 or vec_id > 931"), 20).collect()
    assert sorted(r.vec_id for r in few) == [0, 2, 3]
    assert vector_search.search(vectors, vectors.limit(0), 20).count() == 0


def test_search_among_repeated_vectors(spark):
    """Every row three times, and ids with a second vector further off."""
    vectors, _ = vectors_for_tests(spark)
    vectors = vectors.where("vec_id < 900")
    asked = vectors.where("vec_id % 90 = 0")
    ranked = lambda found: sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in found.collect())
    once = ranked(vector_search.search(asked, vectors, 20))
    assert len(once) == 10 * 20
    assert ranked(vector_search.search(asked.union(asked), vectors.union(vectors).union(vectors), 20)) == once
    halves = vectors.withColumn("embedding", F.transform("embedding", lambda x: (x / 2).cast("float")))
    assert ranked(vector_search.search(asked, vectors.union(halves), 20)) == once
