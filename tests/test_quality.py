"""Cleaning rules, step order and the accounting of removed rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from retailmart.operators.quality import clean_dataset, group_copies, group_repeated, null_cell_audit
from retailmart.operators.rules import default_rules, rules_for
from retailmart.plans import queries as q
from retailmart.plans.model import RetailModel
from retailmart.schemas import RAW_SCHEMAS


def _report(cleaned):
    return cleaned.report().first().asDict()


def _law(r):
    return r["rows_before"] == r["rows_dropped_null"] + r["duplicates_found"] + r["rows_dropped_domain"] + r["rows_after"]


def test_orders_steps(spark):
    rows = [
        # made-up export rows covering each rule
        (1, 10, 4, "2017-01-05", "2017-01-07", "2017-01-06", 1, 1, 1),
        (1, 10, 4, "2017-01-05", "2017-01-07", "2017-01-06", 1, 1, 1),          # exact repeat
        (2, 11, None, "2020-12-31 00:00:00", "N/A", "unknown", 1, 1, 2),         # status filled, window edge kept
        (3, 12, 1, "2020-12-31 00:00:01", None, None, 1, 1, 3),                  # just past the window
        (4, None, 1, "2017-01-05", None, None, 1, 1, 4),                         # critical null
        (5, 13, 1, "NULL", None, None, 1, 1, 5),                                 # token makes a critical null
        (6, 14, 9, "2017-01-05", None, None, 1, 1, 6),                           # status out of range
        (7, 15, 2, "1/3/2016", None, None, 1, 1, 7),                             # unparsable date
        (8, 16, 2, "2017-01-05", None, None, 1, 1, 8),
        (8, 16, 2, "2017-01-05 00:00:00", None, None, 1, 1, 8),                  # equal only after parsing
        (9, 17, 1, "2015-01-01", "", "none", 2, 2, 9),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])
    cleaned = clean_dataset(df, default_rules()["orders"])
    got = sorted(cleaned.rows().collect(), key=lambda r: (r.order_id, r.extraction_date))
    assert [r.order_id for r in got] == [1, 2, 8, 8, 9]
    assert got[1].order_status == 1 and got[1].required_date is None and got[1].shipped_date is None
    assert got[0].order_date == dt.datetime(2017, 1, 5)
    r = _report(cleaned)
    assert r == {"dataset": "orders", "rows_before": 11, "null_cells_found": 20, "rows_dropped_null": 2,
                 "duplicates_found": 1, "rows_dropped_domain": 3, "rows_after": 5}
    ledger = sorted((x.record_key, x.reason) for x in cleaned.ledger().collect())
    assert ledger == [(1, "duplicate"), (3, "domain"), (4, "null"), (5, "null"), (6, "domain"), (7, "domain")]


def test_order_items_fill_before_dedup_and_bounds(spark):
    nan = float("nan")
    rows = [
        (1, 1, 5, 1.0, 10.0, None, 1),
        (1, 1, 5, 1.0, 10.0, 0.0, 1),          # equal to the row above once filled
        (1, 2, 5, 0.5, 10.0, 0.0, 1),          # fractional quantity below 1
        (1, 3, 5, 1000.0, 100000.0, 1.0, 1),   # all upper bounds, kept
        (1, 4, 5, 1.0, 0.01, 0.0, 1),          # lowest price, kept
        (1, 5, 5, 1.0, 0.0, 0.0, 1),           # price 0
        (1, 6, 5, nan, 10.0, 0.0, 1),          # NaN quantity is a null
        (1, 7, 5, 2.0, 10.0, 1.5, 1),          # discount above 1
        (1, 8, None, 2.0, 10.0, 0.1, 1),       # critical null
        (1, 9, 5, 2.5, 10.0, -0.1, 1),         # negative discount
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["order_items"])
    cleaned = clean_dataset(df, default_rules()["order_items"])
    got = sorted((r.item_id, r.discount) for r in cleaned.rows().collect())
    assert got == [(1, 0.0), (3, 1.0), (4, 0.0)]
    r = _report(cleaned)
    assert (r["rows_before"], r["rows_dropped_null"], r["duplicates_found"], r["rows_dropped_domain"], r["rows_after"]) == (10, 2, 1, 4, 3)
    assert r["null_cells_found"] == 3


def test_brands_dedup_before_title_case(spark):
    rows = [(1, "acme"), (1, "ACME"), (1, "acme"), (2, None), (3, "N/A"), (4, "velo ")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["brands"])
    cleaned = clean_dataset(df, default_rules()["brands"])
    assert sorted(tuple(r) for r in cleaned.rows().collect()) == [(1, "Acme"), (1, "Acme"), (4, "Velo")]
    r = _report(cleaned)
    assert (r["rows_dropped_null"], r["duplicates_found"], r["rows_after"]) == (2, 1, 3)


def test_staff_fill_then_title_case(spark):
    # made-up staff rows
    rows = [
        (1, "ana", None, "a@x.org", None, 1, 1, None),
        (2, "bo", "lee", "", "NULL", 1, 1, 1),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["staffs"])
    got = clean_dataset(df, default_rules()["staffs"]).rows().collect()
    assert len(got) == 1
    assert (got[0].last_name, got[0].phone, got[0].first_name) == ("Unknown", "unknown", "Ana")


def test_products_price_parsing(spark):
    rows = [
        (1, "kid's 3i (20-inch)", 1, 1, 2017, " 742.99 "),
        (2, "b", 1, 1, 2017, "1,299.99"),
        (3, "c", 1, 1, 2017, "call for price"),
        (4, "d", 1, 1, 2017, "0.00"),
        (5, "e", 1, 1, 2017, "250000.00"),
        (6, "f", 1, 1, 2017, "NULL"),
        (7, "650b", None, None, None, "100000"),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["products"])
    cleaned = clean_dataset(df, default_rules()["products"])
    got = sorted((r.product_id, r.product_name, r.list_price) for r in cleaned.rows().collect())
    assert got == [(1, "Kid'S 3I (20-Inch)", 742.99), (7, "650B", 100000.0)]
    r = _report(cleaned)
    assert (r["rows_dropped_null"], r["rows_dropped_domain"]) == (1, 4)


def test_empty_table_gives_zero_counters(spark):
    df = spark.createDataFrame([], RAW_SCHEMAS["customers"])
    cleaned = clean_dataset(df, default_rules()["customers"])
    assert cleaned.rows().count() == 0
    r = _report(cleaned)
    assert all(v == 0 for k, v in r.items() if k != "dataset")
    assert cleaned.ledger().count() == 0


def test_unknown_dataset_only_tokens_and_dedup(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "NULL"), (None, "y")], "k bigint, v string")
    cleaned = clean_dataset(df, rules_for("mystery", ("k", "v")))
    assert sorted([tuple(r) for r in cleaned.rows().collect()], key=str) == sorted([(1, "x"), (2, None), (None, "y")], key=str)
    r = _report(cleaned)
    assert (r["null_cells_found"], r["duplicates_found"], r["rows_after"]) == (2, 1, 3)


def test_hot_group_of_copies_is_counted_whole(spark):
    """A group of identical rows larger than one expansion chunk."""
    n = 25_000
    df = spark.range(n).select(F.lit(42).cast("long").alias("brand_id"), F.lit("hot").alias("brand_name"))
    cleaned = clean_dataset(df, default_rules()["brands"])
    assert _report(cleaned)["duplicates_found"] == n - 1
    ledger = cleaned.ledger()
    assert ledger.count() == n - 1
    assert ledger.filter(F.col("reason") != "duplicate").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_and_ledger_laws(spark, data_root, folder):
    import os

    path = os.path.join(data_root, folder)
    m = RetailModel.from_folder(spark, path)
    report = {r.dataset: r.asDict() for r in q.quality_report(m).collect()}
    assert len(report) == 10
    ledger = q.rejected_rows_ledger(spark, path).groupBy("dataset", "reason").count().collect()
    by = {(r.dataset, r.reason): r["count"] for r in ledger}
    audit = {r.dataset: r["sum(null_cells)"] for r in q.null_cell_audit(spark, path).groupBy("dataset").sum("null_cells").collect()}
    for name, r in report.items():
        assert _law(r), name
        assert m.clean(name).count() == r["rows_after"]
        if name != "exchange_rates":
            assert by.get((name, "null"), 0) == r["rows_dropped_null"]
            assert by.get((name, "duplicate"), 0) == r["duplicates_found"]
            assert by.get((name, "domain"), 0) == r["rows_dropped_domain"]
            assert audit[name] == r["null_cells_found"]


def test_null_cell_audit_counts_nan_and_tokens(spark):
    df = spark.createDataFrame([(1, "NULL", math.nan), (2, "x", None), (3, "", 1.0)], "a bigint, b string, c double")
    got = {r.column_name: r.null_cells for r in null_cell_audit(df, "t").collect()}
    assert got == {"a": 0, "b": 2, "c": 2}


def test_only_rows_that_may_repeat_are_grouped(spark):
    """The frame is the same as when all rows are grouped, nulls, copies and
    signed zeros included, while unique rows are not shuffled."""
    rows = [(k, k, 1, 2.0, 5.0 + k, 0.1, 7) for k in range(2000)]
    rows += [(5, 5, 1, 2.0, 10.0, 0.1, 7), (3000, 1, 1, 1.0, 9.0, 0.0, None), (3000, 1, 1, 1.0, 9.0, -0.0, None),
             (3000, 1, 1, 1.0, 9.0, None, None), (3001, 1, 1, 1.0, 9.0, -0.0, 7), (3002, None, 1, 1.0, 9.0, 0.2, 7),
             (3003, 1, 1, 1.0, -9.0, 0.2, 7)]
    df = spark.createDataFrame(
        rows, "order_id long, item_id long, product_id long, quantity double, list_price double, discount double, extraction_date long")
    rules = default_rules()["order_items"]
    saved = {}

    def keep(frame, name):
        saved[name] = frame
        return frame

    found, _ = group_repeated(df, rules, keep)
    expected = group_copies(df, rules)
    assert found.schema.names == expected.schema.names
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert 2 <= saved["copies"].count() < 20
