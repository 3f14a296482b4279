"""Basket pairs, cohorts, rate gaps, stock, staff load and forecasts against
plain Python on small tables made up for the tests."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from retailmart.operators import baskets, forecast, planning

D = dt.date


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("share", [64, 5])
def test_product_pairs(spark, share):
    """One basket is as large as the whole catalogue and dealt to many shares."""
    r = random.Random(1)
    lines = [(o, r.choice([17, *range(40)])) for o in range(60) for _ in range(r.choice([1, 2, 4]))]
    lines += [(99, p) for p in range(40)] + [(99, 3), (None, 1), (5, None)]
    bought = defaultdict(set)
    for o, p in lines:
        if o is not None and p is not None:
            bought[o].add(p)
    each = Counter(p for b in bought.values() for p in b)
    pairs = Counter(pair for b in bought.values() for pair in combinations(sorted(b), 2))
    expected = [(a, b, n, each[a], each[b], n * len(bought) / (each[a] * each[b])) for (a, b), n in pairs.items()]
    found = rows(baskets.product_pairs(spark.createDataFrame(lines, "order_id long, product_id long"), share))
    assert [f[:5] for f in found] == [e[:5] for e in sorted(expected, key=repr)]
    assert all(f[5] == pytest.approx(e[5]) for f, e in zip(found, sorted(expected, key=repr)))


def test_a_large_basket_is_dealt_to_many_tasks(spark):
    lines = spark.range(2000).selectExpr("1L as order_id", "id as product_id")
    assert baskets.product_pairs(lines).count() == 2000 * 1999 // 2


def test_cohorts(spark):
    r = random.Random(2)
    orders = [(r.choice([None, *range(30)]), dt.datetime(2019 + r.randrange(2), r.randrange(1, 13), r.randrange(1, 28))) for _ in range(200)]
    active = defaultdict(set)
    for c, d in orders:
        if c is not None:
            active[c].add(d.year * 12 + d.month - 1)
    counts, size = Counter(), Counter(min(m) for m in active.values())
    for months in active.values():
        counts.update((min(months), m - min(months)) for m in months)
    expected = [(D(c // 12, c % 12 + 1, 1), since, size[c], n, 100.0 * n / size[c]) for (c, since), n in counts.items()]
    found = rows(planning.cohort_retention(spark.createDataFrame(orders, "customer_id long, order_date timestamp_ntz")))
    assert found == sorted(expected, key=repr)


def test_rate_coverage(spark):
    body = lambda **rates: json.dumps({"conversion_rates": rates})
    payloads = [
        (1, dt.datetime(2019, 1, 3), body(USD=1, EGP=9)), (2, dt.datetime(2019, 1, 9), body(USD=1, EUR="x")),
        (3, dt.datetime(2019, 1, 20), None), (4, dt.datetime(2019, 4, 1), "{broken"), (5, dt.datetime(2019, 3, 1), body(eur=2, EGP=None)),
        (6, dt.datetime(2019, 3, 1), body(EGP=7)),
    ]
    df = spark.createDataFrame([(i, t, "p", b) for i, t, b in payloads], "payload_id long, fetched_at timestamp_ntz, provider string, body string")
    has = {1: (2, {"USD"}), 2: (None, set()), 3: (6, {"EGP"}), 4: (None, set())}
    expected = [(D(2019, m, 1), c, has[m][0], c in has[m][1]) for m in has for c in ("USD", "EGP", "eur")]
    assert rows(planning.rate_coverage(df)) == sorted(expected, key=repr)
    assert rows(planning.rate_coverage(df.where("false"))) == []


def test_stock_cover(spark):
    stocks = spark.createDataFrame([(1, 1, 5), (1, 1, 4), (1, 2, -3), (2, 9, 7), (None, 1, 5)], "store_id long, product_id long, quantity long")
    fact = spark.createDataFrame(
        [(1, 1, 2.0, 20200330), (1, 1, 1.0, 20200101), (1, 1, 50.0, 20191231), (1, 2, 1.0, 20200330), (3, 3, 9.0, 20200201), (3, None, 1.0, 20200201),
         (3, 4, 1.0, None)],
        "store_id long, product_id long, quantity double, date_id int")
    dates = spark.createDataFrame([(D(2019, 1, 1),), (D(2020, 3, 30),)], "date date")
    assert rows(planning.stock_cover(stocks, fact, dates)) == sorted([
        (1, 1, 9, 3.0, 270.0), (1, 2, -3, 1.0, 0.0), (2, 9, 7, 0.0, None), (3, 3, 0, 9.0, 0.0)], key=repr)


def test_staff_load(spark):
    staff = spark.createDataFrame([(1, "A", 1, 1), (2, "B", None, 1), (3, "C", 0, 2), (4, "D", 1, None)], "staff_id long, full_name string, active long, store_id long")
    fact = spark.createDataFrame([(1, 10, 5.5), (1, 10, 0.25), (1, 11, 1.0), (4, 12, 3.0), (9, 13, 1.0)], "staff_id long, order_id long, final_price_usd double")
    assert rows(planning.staff_load(staff, fact)) == sorted([
        (1, "A", 1, 1, 2, 6.75, 2, 1.0, 3.375, 2.0, 2.0), (2, "B", None, 1, 0, 0.0, 2, 1.0, 3.375, 0.0, 0.0),
        (3, "C", 0, 2, 0, 0.0, 1, 0.0, 0.0, None, None), (4, "D", 1, None, 1, 3.0, None, None, None, None, None)], key=repr)


@pytest.fixture(scope="module")
def monthly():
    """Growing sales with noise for three stores over four years."""
    r = random.Random(3)
    months = [D(2016 + m // 12, m % 12 + 1, 1) for m in range(49)]
    return [(s, c, m, None if i == 48 else float(round((10 + i) * s * r.uniform(0.8, 1.2)))) for s in (1, 2, 3) for c in "ab" for i, m in enumerate(months)]


def forecasts(spark, monthly):
    df = spark.createDataFrame(monthly, "store_id long, category_name string, period date, units double")
    return {tuple(r)[:3]: (r.actual_units, r.forecast_units) for r in forecast.forecast_units(df).collect()}


def test_forecast_beats_the_running_mean(spark, monthly):
    found = forecasts(spark, monthly)
    assert len(found) == 6 * 13 and all(f >= 0 for _, f in found.values())
    total, ours = Counter(), Counter()
    for _, _, m, units in monthly:
        total[m] += units or 0
    for (_, _, m), (_, f) in found.items():
        ours[m] += f
    months = sorted(total)
    mean = {m: sum(total[x] for x in months[:i]) / max(i, 1) for i, m in enumerate(months)}
    missed = lambda f: sum(abs(f[m] - total[m]) for m in months[36:48])
    assert missed(ours) < missed(mean) / 2


def test_later_sales_do_not_change_a_forecast(spark, monthly):
    changed = [(s, c, m, u if u is None or m < D(2019, 6, 1) else u * 9 + 5) for s, c, m, u in monthly]
    before, after = forecasts(spark, monthly), forecasts(spark, changed)
    assert all(before[k][1] == after[k][1] for k in before if k[2] <= D(2019, 6, 1))
    assert any(before[k][1] != after[k][1] for k in before)


def test_pairs_are_counted_by_all_partitions(spark):
    """A basket has far more pairs than lines, so the size of the lines does not
    decide how many tasks pair them."""
    lines = spark.createDataFrame([(1, 1), (1, 2)], "order_id long, product_id long")
    plan = baskets.product_pairs(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") >= 2
