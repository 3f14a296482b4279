"""Refreshing the stored fact against a full rebuild."""

import glob
import os

from pyspark.sql import functions as F

from retailmart.operators.reports import monthly_revenue
from retailmart.plans import refresh
from retailmart.plans.model import RetailModel
from retailmart.sources.tables import read_table


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)}


def same(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_refresh_equals_a_rebuild_and_spares_other_months(spark, sf001, scratch):
    path = os.path.join(scratch, "fact")
    raw = {d: read_table(spark, sf001, t) for d, t in (("orders", "shop_orders"), ("order_items", "order_items"), ("rate_payloads", "rate_payloads"))}
    # The export: late lines and headers of orders from two months, and one order
    # whose header is new, so that its lines get a date.
    late = (F.col("order_id") % 7 == 0) & F.col("order_date").rlike("^2017-0[34]")
    headers = raw["orders"].where(late)
    new_lines = (F.col("order_id") % 7 == 0) & (F.col("item_id") == 1)
    lines = raw["order_items"].join(headers.select("order_id"), "order_id", "left_semi").where(new_lines)
    keys = headers.select("order_id").union(lines.select("order_id"))
    earlier = {**raw, "orders": raw["orders"].where(~F.coalesce(late, F.lit(False))),
               "order_items": raw["order_items"].exceptAll(lines)}
    before, after = RetailModel(earlier).fact_sales, RetailModel(raw).fact_sales
    refresh.write_fact(before, path)
    old = files(path)

    report = refresh.refresh_fact(spark, path, raw, keys).collect()
    assert same(refresh.read_fact(spark, path), after)
    revenue = {when: {r.period: r.revenue for r in monthly_revenue(fact).collect()} for when, fact in (("before", before), ("after", after))}
    months = {str(r.period)[:7] for r in report}
    assert months == {"2017-03", "2017-04"}
    for r in report:
        assert (r.revenue_before, r.revenue_after) == (revenue["before"][r.period], revenue["after"][r.period])
        assert r.lines_after > r.lines_before > 0
    kept = [f for f in old if "2017-03" not in f and "2017-04" not in f and "HIVE_DEFAULT" not in f]
    now = files(path)
    assert len(kept) > 20 and all(now.get(f) == old[f] for f in kept)

    assert refresh.refresh_fact(spark, path, raw, keys).collect() == []
    assert files(path) == now


def test_a_month_can_lose_all_rows(spark, sf001, scratch):
    path = os.path.join(scratch, "fact")
    raw = {d: read_table(spark, sf001, t) for d, t in (("orders", "shop_orders"), ("order_items", "order_items"), ("rate_payloads", "rate_payloads"))}
    some = raw["orders"].where("order_date like '2018-05-%' and order_status = 4").select("order_id").distinct().limit(1).collect()[0][0]
    one = {**raw, "orders": raw["orders"].where(F.col("order_id") == some), "order_items": raw["order_items"].where(F.col("order_id") == some)}
    undated = RetailModel({**one, "orders": one["orders"].where("false")}).fact_sales
    refresh.write_fact(undated, path)
    report = refresh.refresh_fact(spark, path, one, one["orders"]).collect()
    assert [str(r.period) for r in report] == ["2018-05-01"] and report[0].lines_before == 0
    assert same(refresh.read_fact(spark, path), RetailModel(one).fact_sales)


def test_marks_find_every_marked_order(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "order_id").unionByName(spark.createDataFrame([(None,)], "order_id long"))
    marked, others = refresh.split_by_marks(rows, refresh.order_marks(rows.where("order_id % 10 = 0")))
    assert marked.where("order_id % 10 = 0").count() == 2000
    assert marked.count() < 2100 and marked.count() + others.count() == 20_001
