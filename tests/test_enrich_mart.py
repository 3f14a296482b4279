"""Enrichment, rates, dimensions and the fact table on small made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from retailmart.operators import enrich, mart, reports
from retailmart.operators import hierarchy
from retailmart.operators.hierarchy import reporting_chains
from retailmart.plans.model import RetailModel
from retailmart.sources import rates
from retailmart.sources.tables import POS

D = dt.datetime


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_status bigint, "
                                 "order_date timestamp_ntz, required_date timestamp_ntz, shipped_date timestamp_ntz, "
                                 "store_id bigint, staff_id bigint, extraction_date bigint")


def test_delivery_status_cases(spark):
    o = _orders(spark, [
        (1, 1, 4, D(2020, 1, 1), D(2020, 1, 5), D(2020, 1, 5), 1, 1, 0),     # shipped on the required instant
        (2, 1, 4, D(2020, 1, 1), D(2020, 1, 5), D(2020, 1, 6), 1, 1, 0),     # a day late
        (3, 1, 1, D(2020, 1, 1), D(2020, 1, 5), None, 1, 1, 0),              # not shipped
        (4, 1, 4, D(2020, 1, 1), None, D(2020, 1, 9), 1, 1, 0),              # no required date
        (5, 1, 4, D(2020, 1, 1, 23), None, D(2020, 1, 2, 1), 1, 1, 0),
        (6, 1, 4, D(2020, 1, 1, 10), None, D(2020, 1, 1, 8), 1, 1, 0),
    ])
    got = {r.order_id: (r.latency_days, r.is_late_delivery, r.delivery_status)
           for r in enrich.delivery_metrics(o).collect()}
    assert got == {
        1: (4, False, "On-Time"), 2: (5, True, "Late"), 3: (None, False, "Not Shipped"),
        4: (8, False, "On-Time"), 5: (0, False, "On-Time"), 6: (-1, False, "On-Time"),
    }


def test_status_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (9,), (None,)], "order_status bigint")
    assert [r[0] for r in df.select(enrich.status_label()).collect()] == [
        "Pending", "Processing", "Rejected", "Completed", "Unknown", "Unknown"]


def test_locality_fan_out_and_case(spark):
    o = _orders(spark, [(1, 7, 4, D(2020, 1, 1), None, None, 1, 1, 0),
                        (2, 8, 4, D(2020, 1, 1), None, None, 1, 1, 0),
                        (3, 9, 4, D(2020, 1, 1), None, None, 2, 1, 0)])
    cust = spark.createDataFrame([(7, "Tx"), (7, "Ca"), (9, "Unknown")], "customer_id bigint, state string")
    stores = spark.createDataFrame([(1, "TX"), (2, "Unknown")], "store_id bigint, state string")
    got = sorted((r.order_id, r.customer_state, r.store_state, r.is_local_customer)
                 for r in enrich.order_locality(o, cust, stores).collect())
    assert got == [(1, "Ca", "TX", False), (1, "Tx", "TX", True), (2, None, "TX", False),
                   (3, "Unknown", "Unknown", True)]


def test_price_conversion_rounding_and_default_rate(spark):
    items = spark.createDataFrame([(1, 1, 5, 3.0, 0.125, 0.1)],
                                  "order_id bigint, item_id bigint, product_id bigint, quantity double, list_price double, discount double")
    rate_table = spark.createDataFrame([("EUR", 0.92, 1)], "currency_code string, rate_to_usd double, payload_id bigint")
    r = enrich.convert_prices(items, rate_table, "EGP").first()
    assert r.list_price_EGP == 0.12  # no EGP rate: 1.0
    assert r.final_price_usd == 0.34  # 0.3375 rounds half to even at the cent
    with_egp = spark.createDataFrame([("EGP", 2.0, 1)], "currency_code string, rate_to_usd double, payload_id bigint")
    r2 = enrich.convert_prices(items, with_egp, "EGP").first()
    assert r2.list_price_EGP == 0.25


def test_rates_from_payloads(spark):
    schema = "payload_id bigint, fetched_at timestamp_ntz, provider string, body string"
    payloads = spark.createDataFrame([
        (1, D(2020, 1, 1), "a", '{"conversion_rates": {"USD": 1, "EGP": 30.5}}'),
        (2, D(2020, 2, 1), "b", '{"conversion_rates": {"USD": 1, "EGP": 31.5, "XXX": "n/a", "YYY": null}}'),
        (3, D(2020, 2, 1), "a", '{"conversion_rates": {"USD": 1, "egp": 32.5}}'),   # same time, larger id wins
        (4, D(2020, 3, 1), "a", '{"conversion_rates": {}}'),
        (5, D(2020, 4, 1), "a", '{"conversion_rates": {"USD": 1'),
        (6, D(2020, 5, 1), "a", None),
        (7, D(2020, 6, 1), "a", '{"result": "error"}'),
    ], schema)
    got = sorted(tuple(r) for r in rates.current_rates(payloads).collect())
    assert got == [("USD", 1.0, 3), ("egp", 32.5, 3)]
    hist = sorted((r.payload_id, r.currency_code) for r in rates.rate_history(payloads).collect())
    assert hist == [(1, "EGP"), (1, "USD"), (2, "EGP"), (2, "USD"), (3, "USD"), (3, "egp")]
    assert rates.rates_source_label(payloads).first()[0] == "a"


def test_rates_fallback_when_nothing_usable(spark):
    schema = "payload_id bigint, fetched_at timestamp_ntz, provider string, body string"
    bad = spark.createDataFrame([(1, D(2020, 1, 1), "a", '{"result": "error"}')], schema)
    empty = spark.createDataFrame([], schema)
    expected = [("AED", 3.67, None), ("EGP", 48.65, None), ("EUR", 0.92, None), ("GBP", 0.79, None),
                ("SAR", 3.75, None), ("USD", 1.0, None)]
    for payloads in (bad, empty):
        assert sorted(tuple(r) for r in rates.current_rates(payloads).collect()) == expected
    assert rates.rates_source_label(bad).first()[0] == "fallback"


def test_dim_date_calendar(spark):
    o = _orders(spark, [(1, 1, 1, D(2017, 1, 1, 15), None, None, 1, 1, 0),
                        (2, 1, 1, D(2017, 1, 1), None, None, 1, 1, 0),
                        (3, 1, 1, D(2018, 12, 31), None, None, 1, 1, 0)])
    got = {r.date_id: r.asDict() for r in mart.dim_date(o).collect()}
    assert len(got) == 2
    d = got[20170101]
    assert (d["year"], d["quarter"], d["quarter_label"], d["month"], d["month_name"], d["week"], d["day"],
            d["day_of_week"], d["day_name"], d["is_weekend"]) == (2017, 1, "Q1", 1, "January", 52, 1, 6, "Sunday", True)
    assert got[20181231]["week"] == 1 and got[20181231]["day_of_week"] == 0


def test_keep_first_uses_input_position(spark):
    rows = [(5, "b", ("f1", 3)), (5, "a", ("f1", 7)), (6, None, ("f2", 0)), (6, "z", ("f1", 9))]
    df = spark.createDataFrame(rows, f"k bigint, v string, {POS} struct<file:string,row:bigint>")
    got = sorted(tuple(r) for r in mart.keep_first(df, "k", ["k", "v"]).collect())
    assert got == [(5, "b"), (6, "z")]


def test_full_name(spark):
    df = spark.createDataFrame([("Ana", None), (None, None), (" Bo", "Li ")], "first_name string, last_name string")
    assert [r[0] for r in df.select(mart.full_name()).collect()] == ["Ana", "", "Bo Li"]


def test_fact_keeps_orphans_and_fans_out(spark):
    items = spark.createDataFrame([(1, 1, 5, 1.0, 10.0, 0.0, 10.0, 10.0, 10.0, 10.0),
                                   (2, 1, 5, 1.0, 20.0, 0.0, 20.0, 20.0, 20.0, 20.0)],
                                  "order_id bigint, item_id bigint, product_id bigint, quantity double, list_price_usd double, "
                                  "discount double, list_price_EGP double, final_price_usd double, final_price_EGP double, x double").drop("x")
    o = _orders(spark, [(1, 7, 4, D(2020, 1, 1), None, None, 1, 1, 0),
                        (1, 8, 4, D(2020, 1, 1), None, None, 1, 1, 0),
                        (1, 8, 2, D(2020, 1, 1), None, None, 1, 1, 0)])
    got = sorted((r.order_id, r.customer_id, r.date_id) for r in mart.fact_sales(items, o).collect())
    assert got == [(1, 7, 20200101), (1, 8, 20200101), (2, None, None)]


def test_reporting_chains(spark):
    staff = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 7), (8, 5)],
        "staff_id bigint, manager_id bigint")
    got = {r.staff_id: (r.depth, r.top_manager_id, r.dangling, r.cycle) for r in reporting_chains(staff).collect()}
    assert got == {
        1: (0, 1, False, False), 2: (1, 1, False, False), 3: (2, 1, False, False),
        4: (0, 4, True, False), 5: (1, 6, False, True), 6: (1, 5, False, True),
        7: (0, 7, False, True), 8: (2, 6, False, True),
    }


def test_random_and_deep_reporting_chains(spark, monkeypatch):
    """Equal to walking every chain, in few rounds for a chain of 300."""
    r = random.Random(8)
    staff = {i: r.choice([None, i, 999, *[r.randrange(60)] * 12]) for i in range(60)}
    staff |= {1000 + i: 1000 + i + 1 if i < 299 else None for i in range(300)}
    staff |= {2000 + i: 2000 + (i + 1) % 37 for i in range(37)}

    def walked(i):
        seen, at = {i}, i
        while staff[at] is not None and staff[at] in staff and staff[at] not in seen:
            at = staff[at]
            seen.add(at)
        return len(seen) - 1, at, staff[at] is not None and staff[at] not in staff, staff[at] in seen

    rounds = []
    doubled = hierarchy._doubled
    monkeypatch.setattr(hierarchy, "_doubled", lambda p: rounds.append(1) or doubled(p))
    found = reporting_chains(spark.createDataFrame(list(staff.items()), "staff_id bigint, manager_id bigint")).collect()
    assert {x.staff_id: (x.depth, x.top_manager_id, x.dangling, x.cycle) for x in found} == {i: walked(i) for i in staff}
    assert len(found) == len(staff) and len(rounds) < 20


def test_delivery_by_store_forms_agree(spark, sf001):
    from retailmart.operators import reports
    from retailmart.plans.model import RetailModel

    m = RetailModel.from_folder(spark, sf001)
    joined = reports.delivery_by_store(m.enriched_orders, m.dim_order, m.dim_store).collect()
    single = reports.delivery_by_store_from_positions(m.enriched_orders_positioned, m.dim_store).collect()
    assert [tuple(r) for r in joined] == [tuple(r) for r in single]


def test_dim_order_needs_no_sort_of_orders(spark, sf001):
    """The first row of each order is kept in a hash table."""
    orders = RetailModel.from_folder(spark, sf001).clean("orders", position=True)
    customers = spark.createDataFrame([(1, "a", 1)], f"customer_id long, state string, {POS} long")
    stores = spark.createDataFrame([(1, "a", 1)], f"store_id long, state string, {POS} long")
    plan = mart.dim_order(orders, customers, stores)._jdf.queryExecution().executedPlan().toString()
    sorted_ = [l for l in plan.splitlines() if "SortAggregate" in l]
    assert sorted_ and not any("order_id" in l for l in sorted_)


def test_dim_order_of_enriched_orders_joins_nothing_again(spark, sf001):
    raw = RetailModel.from_folder(spark, sf001)
    enriched = mart.dim_order_of_enriched(raw.enriched_orders_positioned)
    assert sorted(enriched.collect(), key=str) == sorted(raw.dim_order.collect(), key=str)
    stored = {"enriched_orders": spark.createDataFrame([], raw.enriched_orders_positioned.schema)}
    assert "Join" not in RetailModel(stages=stored).dim_order._jdf.queryExecution().optimizedPlan().toString()


def test_dim_order_groups_orders_once(spark, sf001):
    """Keeping an order's first row also removes its exact copies, so whole rows
    are neither grouped nor shuffled before."""
    plan = RetailModel.from_folder(spark, sf001).dim_order._jdf.queryExecution().optimizedPlan().toString()
    assert len([l for l in plan.splitlines() if "Aggregate [order_id" in l]) == 1


def test_joins_of_enriched_orders_move_no_labels(spark, sf001):
    plan = RetailModel.from_folder(spark, sf001).enriched_orders._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert min(i for i, l in enumerate(plan) if "Join" in l) > max(i for i, l in enumerate(plan) if "Not Shipped" in l)


def test_first_rows_of_a_written_table(spark):
    """Unique keys keep their row as it is; repeated and null keys keep the first."""
    rows = [(k, f"v{k}", k) for k in range(500)] + [(7, "later", 900), (8, None, -1), (None, "b", 902), (None, "a", 901)]
    df = spark.createDataFrame(rows, "k long, v string, _pos long")
    found = {r.k: r.v for r in mart.keep_first_of_written(df, "k", ["k", "v"]).collect()}
    assert found == {**{k: f"v{k}" for k in range(500)}, 8: None, None: "a"}
    assert mart.keep_first_of_written(df, "k", ["k", "v"]).count() == 501


def test_fact_shuffles_orders_once(spark):
    orders = spark.range(10).selectExpr("id order_id", "id customer_id", "id store_id", "id staff_id", "timestamp_ntz'2018-01-01' order_date")
    items = spark.range(10).selectExpr("id order_id", "id item_id", "id product_id", "1D quantity", "1D list_price_usd", "0D discount",
                                       "1D final_price_usd", "1D final_price_EGP")
    fact = mart.fact_sales(items.hint("merge"), orders)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert len([l for l in plan.splitlines() if "Exchange hashpartitioning" in l]) == 2


def test_delivery_report_shuffles_order_rows_once(spark):
    orders = spark.range(10).selectExpr("id order_id", "id store_id")
    dim_order = spark.range(10).selectExpr("id order_id", "'Late' delivery_status").hint("merge")
    stores = spark.range(10).selectExpr("id store_id", "cast(id as string) store_name")
    plan = reports.delivery_by_store(orders, dim_order, stores)._jdf.queryExecution().executedPlan().toString()
    assert len([l for l in plan.splitlines() if "Exchange hashpartitioning(order_id" in l]) == 2
