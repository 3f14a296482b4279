"""The layer-writing batch jobs, end to end on the smallest tables."""

import datetime as dt
import os

import pytest

from retailmart.plans import jobs
from retailmart.plans import queries as q
from retailmart.sources.sinks import layer_path

RUN_TIME = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)


@pytest.fixture(scope="module")
def etl(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("etl"))
    summary = {(r.layer, r.dataset): r.rows for r in jobs.run_etl(spark, jobs.Sources(sf001), root, RUN_TIME).collect()}
    return root, summary


def test_every_layer_written(etl):
    _, summary = etl
    layers = {layer for layer, _ in summary}
    assert layers == {"cleaned", "enriched", "mart", "report"}
    assert len([k for k in summary if k[0] == "cleaned"]) == 11
    assert len([k for k in summary if k[0] == "enriched"]) == 10
    assert len([k for k in summary if k[0] == "mart"]) == 7
    assert len([k for k in summary if k[0] == "report"]) == 8


def test_layers_equal_queries(spark, sf001, etl):
    root, summary = etl
    for d in ("orders", "order_items", "customers", "products", "stores", "staffs", "brands", "categories", "stocks"):
        name = "clean_orders" if d == "orders" else f"clean_{d}"
        assert summary[("cleaned", d)] == getattr(q, name)(spark, sf001).count(), d
    assert summary[("enriched", "orders")] == q.enrich_orders(spark, sf001).count()
    assert summary[("enriched", "order_items")] == q.price_conversion(spark, sf001).count()
    for t in ("fact_sales", "dim_date", "dim_customer", "dim_product", "dim_store", "dim_staff", "dim_order"):
        assert summary[("mart", t)] == getattr(q, t)(spark, sf001).count(), t
    got = spark.read.parquet(layer_path(root, "report", "monthly_revenue")).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in q.monthly_revenue(spark, sf001).collect())


def test_raw_layer_stamps(spark, sf001, tmp_path):
    root = str(tmp_path)
    summary = {r.dataset: (r.data_source, r.rows) for r in jobs.extract_raw(spark, jobs.Sources(sf001), root, RUN_TIME).collect()}
    assert summary["orders"][0] == "SQLite/DB_Tables" and summary["customers"][0] == "DeltaLake"
    assert summary["order_items"][1] == spark.read.parquet(os.path.join(sf001, "order_items.parquet")).count()
    raw = spark.read.parquet(layer_path(root, "raw", "orders"))
    stamps = raw.select("extraction_timestamp", "data_source").distinct().collect()
    assert [tuple(r) for r in stamps] == [("2024-05-06T07:08:09", "SQLite/DB_Tables")]
    rates = spark.read.parquet(layer_path(root, "raw", "exchange_rates"))
    assert rates.select("data_source").distinct().count() == 1


def test_quality_report_law(spark, etl):
    root, _ = etl
    for r in spark.read.parquet(layer_path(root, "cleaned", "quality_report")).collect():
        assert r.rows_before == r.rows_dropped_null + r.duplicates_found + r.rows_dropped_domain + r.rows_after


def test_rerun_overwrites(spark, sf001, etl):
    root, summary = etl
    again = {(r.layer, r.dataset): r.rows for r in jobs.run_etl(spark, jobs.Sources(sf001), root, RUN_TIME).collect()}
    assert again == summary


def test_failing_stage_raises(spark, tmp_path):
    with pytest.raises(jobs.StageError):
        jobs.run_etl(spark, jobs.Sources(os.path.join(str(tmp_path), "missing")), str(tmp_path / "out"), RUN_TIME)


def test_etl_over_a_discovered_lake(spark, sf001, tmp_path):
    from retailmart.schemas import LAKE_TABLES
    from retailmart.sources.tables import read_table

    lake_root = tmp_path / "lake"
    for t in LAKE_TABLES:
        read_table(spark, sf001, t).write.parquet(str(lake_root / "tables" / f"{t}.parquet"))
    # a made-up extra dataset with an exact repeat and a null marker
    notes = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "NULL")], "key string, note string")
    notes.write.option("header", "true").csv(str(lake_root / "extra" / "notes.csv"))
    root = str(tmp_path / "out")
    jobs.run_etl(spark, jobs.Sources(sf001, lake_root=str(lake_root)), root, RUN_TIME)
    report = {r.dataset: r for r in spark.read.parquet(layer_path(root, "cleaned", "quality_report")).collect()}
    assert len(report) == 11
    n = report["notes"]
    assert (n.rows_before, n.null_cells_found, n.duplicates_found, n.rows_after) == (3, 1, 1, 2)
    assert report["customers"].rows_after == q.clean_customers(spark, sf001).count()
    catalog = jobs.extract_catalog(spark, jobs.Sources(sf001, lake_root=str(lake_root)), RUN_TIME)
    assert catalog["customers"].select("data_source").distinct().collect()[0][0] == "DeltaLake"
    assert catalog["orders"].select("data_source").distinct().collect()[0][0] == "SQLite/DB_Tables"


def test_raw_summary_lists_empty_datasets(spark, sf001, scratch):
    import datetime as dt
    import os

    from retailmart.plans import jobs

    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    for name in os.listdir(sf001):
        os.symlink(os.path.join(sf001, name), os.path.join(tables, name))
    os.unlink(os.path.join(tables, "stocks.parquet"))
    spark.read.parquet(os.path.join(sf001, "stocks.parquet")).limit(0).write.parquet(os.path.join(tables, "stocks.parquet"))
    found = jobs.extract_raw(spark, jobs.Sources(tables), os.path.join(scratch, "out"), dt.datetime(2020, 1, 1)).collect()
    assert len(found) == 10
    assert [(r.data_source, r.rows) for r in found if r.dataset == "stocks"] == [("DeltaLake", 0)]


def test_jobs_leave_the_session_as_it_is(spark, sf001, scratch):
    from retailmart.plans import queries

    before = spark.sparkContext.getCheckpointDir()
    queries.staff_reporting_chain(spark, sf001).count()
    assert spark.sparkContext.getCheckpointDir() == before


def test_layers_are_written_compactly(spark, scratch):
    from retailmart.session import cut_lineage
    from retailmart.sources.sinks import write_table

    layer = write_table(spark.range(10), os.path.join(scratch, "layer"))
    stage = cut_lineage(spark.range(10), "stage", scratch)._cut_path
    for path in (layer, stage):
        assert all(".zstd." in f for f in os.listdir(path) if f.startswith("part-"))
