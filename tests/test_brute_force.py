"""Spark queries compared with the pandas brute-force model on small tables."""

import collections
import os

import pytest

from retailmart.plans import queries as q
from tests.brute import RULES, Warehouse, clean, money
from tests.compare import assert_same_rows, rows_of, spark_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    rates = {r.currency_code: r.rate_to_usd for r in q.rates_refresh(spark, folder).collect()}
    return folder, Warehouse(folder, rates.get("EGP", 1.0))


def _pd_rows(df, cols):
    return rows_of(df[cols].itertuples(index=False, name=None))


@pytest.mark.parametrize("dataset", sorted(RULES))
def test_clean_datasets(spark, case, dataset):
    folder, _ = case
    expected, report = clean(folder, dataset)
    got = getattr(q, "clean_orders" if dataset == "orders" else f"clean_{dataset}")(spark, folder)
    assert_same_rows(spark_rows(got), _pd_rows(expected, got.columns), dataset)


def test_dimensions(spark, case):
    folder, w = case
    for name, frame in [("dim_customer", w.dim_customer), ("dim_product", w.dim_product),
                        ("dim_store", w.dim_store), ("dim_staff", w.dim_staff), ("dim_order", w.dim_order)]:
        got = getattr(q, name)(spark, folder)
        assert_same_rows(spark_rows(got), _pd_rows(frame, got.columns), name)


def test_enriched_rows(spark, case):
    folder, w = case
    got = q.enrich_products(spark, folder)
    assert_same_rows(spark_rows(got), _pd_rows(w.enriched_products, got.columns), "enrich_products")
    got = q.order_locality(spark, folder)
    assert_same_rows(spark_rows(got), _pd_rows(w.enriched_orders, got.columns), "order_locality")


def _group_money(fact, dims, key):
    out = collections.defaultdict(list)
    names = dict(zip(dims.product_id, dims[key]))
    for pid, price in zip(fact.product_id, fact.final_price_usd):
        if pid in names and names[pid] is not None:
            out[names[pid]].append(price)
    return {k: money(v) for k, v in out.items()}


def test_product_reports(spark, case):
    folder, w = case
    by_name = _group_money(w.fact, w.dim_product, "product_name")
    ranked = sorted(by_name.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    expected = [(i + 1, n, v) for i, (n, v) in enumerate(ranked)]
    assert_same_rows(spark_rows(q.product_revenue_ranking(spark, folder)), expected, "ranking")
    got_top = spark_rows(q.top_products(spark, folder))
    assert got_top == [tuple(x) for x in expected[:10]] or [r[:2] for r in got_top] == [r[:2] for r in expected[:10]]
    cats = _group_money(w.fact, w.dim_product, "category_name")
    assert_same_rows(spark_rows(q.category_revenue(spark, folder)), list(cats.items()), "category_revenue")


def test_customer_and_status_reports(spark, case):
    folder, w = case
    states = collections.Counter(s.upper() for s in w.dim_customer.state if s is not None)
    ranked = sorted(states.items(), key=lambda kv: (-kv[1], kv[0]))[:12]
    assert spark_rows(q.top_customer_states(spark, folder)) == [(i + 1, s, n) for i, (s, n) in enumerate(ranked)]
    labels = collections.Counter(w.dim_order.order_status_label)
    total = sum(labels.values())
    assert_same_rows(spark_rows(q.status_distribution(spark, folder)),
                     [(k, v, 100.0 * v / total) for k, v in labels.items()], "status_distribution")


def test_delivery_by_store(spark, case):
    folder, w = case
    status = dict(zip(w.dim_order.order_id, w.dim_order.delivery_status))
    names = dict(zip(w.dim_store.store_id, w.dim_store.store_name))
    counts = collections.defaultdict(lambda: [0, 0, 0])
    slot = {"Late": 0, "Not Shipped": 1, "On-Time": 2}
    for oid, sid in zip(w.enriched_orders.order_id, w.enriched_orders.store_id):
        if sid in names and names[sid] is not None and status.get(oid) is not None:
            counts[names[sid]][slot[status[oid]]] += 1
    expected = [(k, *v) for k, v in counts.items()]
    assert_same_rows(spark_rows(q.delivery_by_store(spark, folder)), expected, "delivery_by_store")


def test_local_rate_and_conflicts(spark, case):
    folder, w = case
    n, local = len(w.enriched_orders), int(w.enriched_orders.is_local_customer.sum())
    assert spark_rows(q.local_customer_rate(spark, folder)) == [(n, local, 100.0 * local / n if n else None)]
    cu = w.c["customers"]
    expected = []
    orders_by = collections.Counter(w.c["orders"].customer_id)
    for cid, g in cu.groupby("customer_id", sort=False):
        distinct = g.drop_duplicates()
        if len(distinct) >= 2:
            expected.append((cid, len(g), len(distinct), distinct.state.dropna().nunique(), orders_by.get(cid, 0)))
    assert_same_rows(spark_rows(q.conflicting_customer_keys(spark, folder)), expected, "conflicts")


def test_revenue_by_dimension(spark, case):
    folder, w = case
    f = w.fact
    staff = collections.defaultdict(lambda: ([], set()))
    for sid, oid, p in zip(f.staff_id, f.order_id, f.final_price_usd):
        if sid is not None and sid == sid:
            staff[sid][0].append(p)
            staff[sid][1].add(oid)
    names = {r.staff_id: (r.full_name, r.store_id) for r in w.dim_staff.itertuples()}
    expected = [(k, *names.get(k, (None, None)), money(v[0]), len(v[1])) for k, v in staff.items()]
    assert_same_rows(spark_rows(q.staff_revenue(spark, folder)), expected, "staff_revenue")

    brands = collections.defaultdict(lambda: [[], 0.0, 0])
    bname = dict(zip(w.dim_product.product_id, w.dim_product.brand_name))
    for pid, p, qty in zip(f.product_id, f.final_price_usd, f.quantity):
        if bname.get(pid) is not None:
            b = brands[bname[pid]]
            b[0].append(p)
            b[1] += qty
            b[2] += 1
    expected = [(k, money(v[0]), v[1], v[2]) for k, v in brands.items()]
    assert_same_rows(spark_rows(q.brand_revenue(spark, folder)), expected, "brand_revenue")


def test_stock_reports(spark, case):
    folder, w = case
    stocks = w.c["stocks"]
    price = dict(zip(w.dim_product.product_id, w.dim_product.list_price))
    names = dict(zip(w.dim_store.store_id, w.dim_store.store_name))
    from decimal import Decimal

    per = {}
    for sid, pid, qty in zip(stocks.store_id, stocks.product_id, stocks.quantity):
        e = per.setdefault(sid, [set(), 0, Decimal(0)])
        e[0].add(pid)
        e[1] += qty
        if pid in price:
            e[2] += Decimal(qty) * Decimal(repr(price[pid]))
    expected = [(k, names.get(k), len(v[0]), v[1], float(v[2])) for k, v in per.items()]
    assert_same_rows(spark_rows(q.store_stock_value(spark, folder)), expected, "store_stock_value")

    units = collections.Counter()
    for pid, qty in zip(stocks.product_id, stocks.quantity):
        units[pid] += qty
    sold = collections.Counter()
    for pid, qty in zip(w.fact.product_id, w.fact.quantity):
        sold[pid] += qty
    expected = [(pid, name, units.get(pid, 0), float(sold.get(pid, 0.0)))
                for pid, name in zip(w.dim_product.product_id, w.dim_product.product_name) if units.get(pid, 0) <= 0]
    assert_same_rows(spark_rows(q.stock_out_products(spark, folder)), expected, "stock_out")


def test_approximate_counts_within_five_percent(spark, case):
    folder, w = case
    f = w.fact[w.fact.customer_id.notna() & w.fact.date_id.notna()]
    exact = collections.defaultdict(set)
    for d, c in zip(f.date_id, f.customer_id):
        exact[int(d) // 100].add(c)
    for r in q.approx_monthly_active_customers(spark, folder).collect():
        true = len(exact[r.period.year * 100 + r.period.month])
        assert abs(r.active_customers - true) <= 0.05 * true
    g = w.fact[w.fact.customer_id.notna() & w.fact.product_id.notna()]
    buyers = collections.defaultdict(set)
    for p, c in zip(g.product_id, g.customer_id):
        buyers[p].add(c)
    for r in q.approx_product_buyers(spark, folder).collect():
        true = len(buyers[r.product_id])
        assert abs(r.buyers - true) <= 0.05 * true


def test_quality_counters_and_kpis(spark, case):
    folder, w = case
    from retailmart.plans.model import RetailModel

    got = {r.dataset: r.asDict() for r in q.quality_report(RetailModel.from_folder(spark, folder)).collect()}
    dups = nulls = 0
    for dataset in RULES:
        _, expected = clean(folder, dataset)
        row = {k: v for k, v in got[dataset].items() if k != "dataset"}
        assert row == expected, dataset
        dups += expected["duplicates_found"]
        nulls += expected["null_cells_found"]
    dups += got["exchange_rates"]["duplicates_found"]
    nulls += got["exchange_rates"]["null_cells_found"]
    kpi = q.headline_kpis(spark, folder).first()
    o = w.c["orders"]
    late = sum(1 for s, r in zip(o.shipped_date, o.required_date) if s is not None and r is not None and s > r)
    assert kpi.total_revenue == money(w.fact.final_price_usd)
    assert kpi.orders == len(w.dim_order) and kpi.fact_rows == len(w.fact)
    assert abs(kpi.late_pct - 100.0 * late / len(o)) < 1e-9
    assert (kpi.duplicates_removed, kpi.null_cells) == (dups, nulls)


def test_fact_orphan_audit(spark, case):
    folder, w = case
    f = w.fact
    dims = {
        "date_id": set(int(x) for x in f.date_id.dropna()),
        "customer_id": set(w.dim_customer.customer_id),
        "product_id": set(w.dim_product.product_id),
        "store_id": set(w.dim_store.store_id),
        "staff_id": set(w.dim_staff.staff_id),
        "order_id": set(w.dim_order.order_id),
    }
    expected = []
    for fk, known in dims.items():
        nulls = orphans = 0
        revenue = []
        for key, price in zip(f[fk], f.final_price_usd):
            if key is None or key != key:
                nulls += 1
                revenue.append(price)
            elif key not in known:
                orphans += 1
                revenue.append(price)
        expected.append((fk, len(f), nulls, orphans, money(revenue)))
    assert_same_rows(spark_rows(q.fact_orphan_audit(spark, folder)), expected, "fact_orphan_audit")


def test_customer_revenue_top(spark, case):
    folder, w = case
    per = collections.defaultdict(lambda: ([], set()))
    for cid, oid, p in zip(w.fact.customer_id, w.fact.order_id, w.fact.final_price_usd):
        if cid is not None and cid == cid:
            per[cid][0].append(p)
            per[cid][1].add(oid)
    names = dict(zip(w.dim_customer.customer_id, w.dim_customer.full_name))
    ranked = sorted(((money(v[0]), cid, len(v[1])) for cid, v in per.items()), key=lambda t: (-t[0], t[1]))[:100]
    expected = [(i + 1, cid, names.get(cid), rev, n) for i, (rev, cid, n) in enumerate(ranked)]
    assert spark_rows(q.customer_revenue_top(spark, folder)) == rows_of(expected)


def test_discount_reports(spark, case):
    folder, w = case
    cats = dict(zip(w.dim_product.product_id, w.dim_product.category_name))
    per = collections.defaultdict(lambda: ([], []))
    for pid, d, p in zip(w.fact.product_id, w.fact.discount, w.fact.final_price_usd):
        if d is not None and p is not None and cats.get(pid) is not None:
            per[pid][0].append(d)
            per[pid][1].append(p)
    expected = [(pid, cats[pid], 100.0 * sum(v[0]) / len(v[0]), money(v[1])) for pid, v in per.items()]
    assert_same_rows(spark_rows(q.discount_vs_revenue(spark, folder)), expected, "discount_vs_revenue")
    import numpy as np

    x = np.array([e[2] for e in expected])
    y = np.array([e[3] for e in expected])
    r = q.discount_revenue_correlation(spark, folder).first()
    assert r.pairs == len(expected)
    if len(expected) >= 2 and x.std() > 0 and y.std() > 0:
        assert abs(r.correlation - float(np.corrcoef(x, y)[0, 1])) < 1e-9
    else:
        assert r.correlation is None


def test_staff_chains(spark, case):
    folder, w = case
    manager = dict(zip(w.dim_staff.staff_id, w.dim_staff.manager_id))
    expected = []
    for sid in manager:
        cur, seen, depth, dangling, cycle = sid, {sid}, 0, False, False
        while True:
            nxt = manager[cur]
            if nxt is None or nxt != nxt:
                break
            if nxt not in manager:
                dangling = True
                break
            if nxt in seen:
                cycle = True
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
        expected.append((sid, depth, cur, dangling, cycle))
    assert_same_rows(spark_rows(q.staff_reporting_chain(spark, folder)), expected, "staff_reporting_chain")


def test_latency_quantiles_rank_bounds(spark, case):
    folder, w = case
    import pandas as pd

    per = collections.defaultdict(list)
    o = w.c["orders"]
    for sid, s, d in zip(o.store_id, o.shipped_date, o.order_date):
        if not pd.isna(s) and sid is not None:
            per[sid].append(int((s - d).total_seconds() // 86400))
    for r in q.approx_latency_quantiles(spark, folder).collect():
        values = sorted(per[r.store_id])
        n = len(values)
        assert r.shipped_orders == n and r.p50 <= r.p90 <= r.p99
        for qv, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - qv * n) for k in ranks) <= 0.01 * n + 1
