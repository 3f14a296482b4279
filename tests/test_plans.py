"""Plan shape: no Python evaluation, pushdown to the scans, distributed top-k."""

import inspect

import pytest

from retailmart.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
SKIP = {"late_delivery_predictor", "staff_reporting_chain", "quality_report"}
QUERY_FUNCTIONS = sorted(
    name for name, fn in inspect.getmembers(q, inspect.isfunction)
    if fn.__module__ == q.__name__ and not name.startswith("_") and name not in SKIP
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERY_FUNCTIONS)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def _scans(plan: str) -> list[str]:
    return [line for line in plan.split("\n") if "FileScan parquet" in line]


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(q.monthly_revenue(spark, sf001))
    orders_scan = [s for s in _scans(plan) if "shop_orders" in s]
    assert orders_scan, plan
    for scan in orders_scan:
        assert "PushedFilters: [IsNotNull(order_id)" in scan
        read = scan.split("ReadSchema: ")[1]
        assert "shipped_date" not in read and "extraction_date" not in read


def test_top_products_is_a_distributed_take(spark, sf001):
    plan = _plan(q.top_products(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_rate_is_a_scalar_subquery(spark, sf001):
    plan = _plan(q.price_conversion(spark, sf001))
    assert "Subquery" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", QUERY_FUNCTIONS)
def test_no_cross_or_nested_loop_join(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
