"""Batch jobs that write the warehouse layers.

Layers live under one output root::

    <root>/raw/<dataset>        extracted tables, stamped with run time and origin
    <root>/cleaned/<dataset>    cleaned tables, plus quality_report and rejected_rows
    <root>/enriched/<dataset>   prices, delivery/locality/status, product names
    <root>/mart/<table>         the star schema
    <root>/report/<report>      the business reports

Each stage reads the layer the previous one wrote, so stages can be rerun on
their own and no plan spans the whole job.  The whole job (``run_etl``)
cleans the sources where they are instead of first copying them into the raw
layer; ``extract_raw`` writes that layer when a stamped copy is wanted.  Tables are replaced on every run
(``overwrite``), so a rerun after a stop yields the same outputs as an
uninterrupted run.  Layers are Parquet; the cleaned and enriched layers keep
the hidden ``_pos`` column (each row's input position) so that the
first-row rules of the dimensions stay exact across stages.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart import settings
from retailmart.operators import mart, reports
from retailmart.operators.enrich import ENRICHED_ORDER_COLUMNS
from retailmart.operators.quality import CleanedDataset, group_repeated
from retailmart.operators.rules import rules_for
from retailmart.plans.model import CLEANED_DATASETS, RetailModel, read_positioned
from retailmart.schemas import DATASET_OF_TABLE, DB_TABLES, LAKE_TABLES
from retailmart.session import cut_lineage, remove_cut
from retailmart.sources import database, lake
from retailmart.sources import rates as rate_source
from retailmart.sources.sinks import layer_path, run_concurrently, write_table, write_tables
from retailmart.sources.tables import POS, read_table

LINEAGE_COLUMNS = ("extraction_timestamp", "data_source")
MART_KINDS = {
    "fact_sales": "fact", "dim_date": "dimension", "dim_customer": "dimension",
    "dim_product": "dimension", "dim_store": "dimension", "dim_staff": "dimension",
    "dim_order": "dimension",
}
REPORTS = (
    "monthly_revenue", "top_products", "category_revenue", "status_distribution",
    "delivery_by_store", "top_customer_states", "yearly_revenue", "discount_vs_revenue",
)
ENRICHED_DATASETS = CLEANED_DATASETS
_DB_DATASETS = {DATASET_OF_TABLE[t] for t in DB_TABLES}


class StageError(RuntimeError):
    """A stage of the job failed; the run stops instead of finishing quietly."""


@dataclass(frozen=True)
class Sources:
    """Where the raw data lives.

    ``tables_dir`` holds Parquet tables (the order-database export, the rate
    payloads and, unless ``lake_root`` is given, the lake tables).  With
    ``jdbc_url`` the order tables are read from the database instead; with
    ``lake_root`` the lake datasets are discovered there.
    """

    tables_dir: str
    lake_root: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: Mapping[str, str] = field(default_factory=dict)


def format_run_time(run_time: dt.datetime) -> str:
    """Run time to the second, as text yyyy-MM-ddTHH:mm:ss."""
    return run_time.replace(microsecond=0).strftime("%Y-%m-%dT%H:%M:%S")


def _checkpoints(root: str) -> str:
    return os.path.join(root, "checkpoints")


def _count_layer(spark: SparkSession, root: str, layer: str, names) -> DataFrame:
    parts = [
        spark.read.parquet(layer_path(root, layer, n)).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("dataset"), "rows")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# extraction --------------------------------------------------------------

def extract_catalog(spark: SparkSession, sources: Sources, run_time: dt.datetime) -> dict[str, DataFrame]:
    """The raw catalog: every source table stamped with extraction_timestamp
    and data_source.  Name clashes: exchange rates beat the lake, and the lake
    beats the database.  A source with no tables is an error."""
    stamp = format_run_time(run_time)
    catalog: dict[str, DataFrame] = {}
    if sources.jdbc_url:
        db = database.extract_db(spark, sources.jdbc_url, DB_TABLES, run_time=stamp,
                                 properties=sources.jdbc_properties)
        for table, df in db.items():
            catalog[DATASET_OF_TABLE[table]] = df
    else:
        for table in DB_TABLES:
            df = read_positioned(spark, sources.tables_dir, table)
            catalog[DATASET_OF_TABLE[table]] = df.withColumns({
                "extraction_timestamp": F.lit(stamp), "data_source": F.lit(settings.DB_SOURCE_LABEL),
            })
    if sources.lake_root:
        for name, (_, df) in lake.extract_lake(spark, sources.lake_root).items():
            catalog[name] = df.withColumn("extraction_timestamp", F.lit(stamp))
    else:
        for table in LAKE_TABLES:
            df = read_positioned(spark, sources.tables_dir, table)
            catalog[DATASET_OF_TABLE[table]] = df.withColumns({
                "extraction_timestamp": F.lit(stamp), "data_source": F.lit(settings.LAKE_SOURCE_LABEL),
            })
    payloads = read_table(spark, sources.tables_dir, "rate_payloads")
    label = rate_source.rates_source_label(payloads).scalar()
    catalog["exchange_rates"] = rate_source.current_rates(payloads).withColumns({
        "extraction_timestamp": F.lit(stamp), "data_source": label,
    })
    return catalog


def extract_raw(spark: SparkSession, sources: Sources, output_root: str, run_time: dt.datetime) -> DataFrame:
    """Write the raw layer and summarise it: dataset, data_source, rows."""
    catalog = extract_catalog(spark, sources, run_time)
    write_tables({layer_path(output_root, "raw", name): df for name, df in catalog.items()})
    parts = []
    for name in catalog:
        back = spark.read.parquet(layer_path(output_root, "raw", name))
        # an empty table has no row to take its label from
        label = settings.DB_SOURCE_LABEL if name in _DB_DATASETS else settings.LAKE_SOURCE_LABEL
        parts.append(
            back.agg(F.coalesce(F.max("data_source"), F.lit(label)).alias("data_source"), F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("dataset"), "data_source", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_raw_layer(spark: SparkSession, output_root: str, datasets=CLEANED_DATASETS) -> dict[str, DataFrame]:
    """The raw layer's datasets without their lineage columns."""
    raw = {}
    for name in datasets:
        df = spark.read.parquet(layer_path(output_root, "raw", name))
        raw[name] = df.drop(*LINEAGE_COLUMNS)
    return raw


# cleaning ----------------------------------------------------------------

def clean_all(spark: SparkSession, raw: Mapping[str, DataFrame], output_root: str) -> DataFrame:
    """Clean every raw dataset, write the cleaned layer, the quality report and
    the rejected-row ledger, and return the report read back.  The raw datasets
    are read several times and must not change meanwhile."""
    rules = {name: rules_for(name, tuple(c for c in df.columns if c != POS)) for name, df in raw.items()}

    def clean_one(name: str):
        copies, saved = group_repeated(
            raw[name], rules[name], lambda df, part: cut_lineage(df, f"{part}-{name}", _checkpoints(output_root)))
        done = CleanedDataset(rules[name], copies)
        write_table(done.rows(position=True), layer_path(output_root, "cleaned", name))
        return done, saved

    cleaned = run_concurrently([lambda n=n: clean_one(n) for n in raw])
    finished = [done for done, _ in cleaned]
    reports_ = [d.report() for d in finished]
    ledgers = [d.ledger() for d in finished]
    report = reports_[0]
    for r in reports_[1:]:
        report = report.unionByName(r)
    ledger = ledgers[0]
    for x in ledgers[1:]:
        ledger = ledger.unionByName(x)
    write_tables({
        layer_path(output_root, "cleaned", "quality_report"): report.coalesce(1),
        layer_path(output_root, "cleaned", "rejected_rows"): ledger,
    })
    # the marks and grouped copies were this run's own intermediate folders
    remove_cut(*(df for _, saved in cleaned for df in saved))
    return spark.read.parquet(layer_path(output_root, "cleaned", "quality_report"))


def cleaned_datasets(spark: SparkSession, output_root: str) -> list[str]:
    """Datasets of the cleaned layer, known ones first, as its quality report
    names them."""
    report = spark.read.parquet(layer_path(output_root, "cleaned", "quality_report"))
    found = {r["dataset"] for r in report.select("dataset").collect()}
    return [d for d in CLEANED_DATASETS if d in found] + sorted(found.difference(CLEANED_DATASETS))


def read_cleaned_layer(spark: SparkSession, output_root: str, datasets=CLEANED_DATASETS) -> dict[str, DataFrame]:
    return {d: spark.read.parquet(layer_path(output_root, "cleaned", d)) for d in datasets}


# enrichment --------------------------------------------------------------

def write_enriched(spark: SparkSession, output_root: str, currency: str = settings.TARGET_CURRENCY) -> None:
    """Turn the cleaned layer into the enriched layer.  Datasets without
    enrichments, undeclared ones included, pass through unchanged."""
    cleaned = read_cleaned_layer(spark, output_root, cleaned_datasets(spark, output_root))
    model = RetailModel(stages={f"cleaned:{d}": df for d, df in cleaned.items()}, currency=currency)
    enriched = {
        "orders": lambda: model.enriched_orders_positioned,
        "order_items": lambda: model.priced_items,
        "products": lambda: model.enriched_products_positioned,
    }
    write_tables({
        layer_path(output_root, "enriched", d): enriched[d]() if d in enriched else df for d, df in cleaned.items()
    })


def enrich_all(spark: SparkSession, output_root: str, currency: str = settings.TARGET_CURRENCY) -> DataFrame:
    """Write the enriched layer; return dataset, rows."""
    write_enriched(spark, output_root, currency)
    return _count_layer(spark, output_root, "enriched", cleaned_datasets(spark, output_root))


def carry_lake(spark: SparkSession, lake_root: str, output_root: str, run_time: dt.datetime) -> DataFrame:
    """Take every dataset found in a lake through the raw, cleaned and enriched
    layers, declared or not, and account for its rows: dataset, format,
    own_columns, rows_before, null_cells_found, duplicates_found and
    rows_enriched.

    An undeclared dataset only has null tokens turned to NULL and exact copies
    removed, so its ``rows_before = duplicates_found + rows_enriched``."""
    found = lake.extract_lake(spark, lake_root)
    stamp = F.lit(format_run_time(run_time))
    write_tables({
        layer_path(output_root, "raw", name): df.withColumn("extraction_timestamp", stamp) for name, (_, df) in found.items()
    })
    raw = read_raw_layer(spark, output_root, found)
    report = clean_all(spark, raw, output_root)
    rows = enrich_all(spark, output_root).withColumnRenamed("rows", "rows_enriched")
    known = [(name, ds.format, len([c for c in raw[name].columns if c != POS])) for name, (ds, _) in found.items()]
    about = spark.createDataFrame(known, "dataset string, format string, own_columns long")
    return about.join(report, "dataset").join(rows, "dataset").select(
        "dataset", "format", "own_columns", "rows_before", "null_cells_found", "duplicates_found", "rows_enriched")


def model_from_enriched(spark: SparkSession, output_root: str, currency: str = settings.TARGET_CURRENCY) -> RetailModel:
    layer = {d: spark.read.parquet(layer_path(output_root, "enriched", d)) for d in ENRICHED_DATASETS}
    stages = {
        "priced_items": layer["order_items"],
        "enriched_orders": layer["orders"],
        "enriched_products": layer["products"],
        "dim_order": mart.dim_order_of_enriched(layer["orders"], written=True),
        "dim_customer": mart.dim_customer(layer["customers"], written=True),
    }
    for d in ("customers", "stores", "staffs", "brands", "categories", "stocks", "exchange_rates"):
        stages[f"cleaned:{d}"] = layer[d]
    return RetailModel(stages=stages, currency=currency)


# star schema -------------------------------------------------------------

def write_star_schema(spark: SparkSession, output_root: str, currency: str = settings.TARGET_CURRENCY) -> None:
    """Write the seven mart tables from the enriched layer."""
    tables = model_from_enriched(spark, output_root, currency).mart_tables()
    write_tables({layer_path(output_root, "mart", name): df for name, df in tables.items()})


def build_star_schema(spark: SparkSession, output_root: str, currency: str = settings.TARGET_CURRENCY) -> DataFrame:
    """Write the star schema; return table_name, kind, rows, columns read back
    from the written tables."""
    write_star_schema(spark, output_root, currency)
    parts = []
    for name in MART_KINDS:
        back = spark.read.parquet(layer_path(output_root, "mart", name))
        parts.append(
            back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(MART_KINDS[name]).alias("kind"), "rows",
                F.lit(len(back.columns)).alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_mart(spark: SparkSession, output_root: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(layer_path(output_root, "mart", t)) for t in MART_KINDS}


# reports -----------------------------------------------------------------

def report_frames(mart_tables: Mapping[str, DataFrame], enriched_orders: DataFrame) -> dict[str, DataFrame]:
    fact, dp = mart_tables["fact_sales"], mart_tables["dim_product"]
    return {
        "monthly_revenue": reports.monthly_revenue(fact),
        "top_products": reports.top_products(fact, dp),
        "category_revenue": reports.category_revenue(fact, dp),
        "status_distribution": reports.status_distribution(mart_tables["dim_order"]),
        "delivery_by_store": reports.delivery_by_store(
            enriched_orders, mart_tables["dim_order"], mart_tables["dim_store"]
        ),
        "top_customer_states": reports.top_customer_states(mart_tables["dim_customer"]),
        "yearly_revenue": reports.yearly_revenue(fact),
        "discount_vs_revenue": reports.discount_vs_revenue(fact, dp),
    }


def write_reports(spark: SparkSession, output_root: str) -> None:
    """Compute the eight business reports from the mart and the enriched orders."""
    mart_tables = read_mart(spark, output_root)
    orders = spark.read.parquet(layer_path(output_root, "enriched", "orders")).select(*ENRICHED_ORDER_COLUMNS)
    frames = report_frames(mart_tables, orders)
    write_tables({layer_path(output_root, "report", name): df for name, df in frames.items()})


def run_reports(spark: SparkSession, output_root: str) -> DataFrame:
    """Write the business reports; return report, rows."""
    write_reports(spark, output_root)
    return _count_layer(spark, output_root, "report", REPORTS).withColumnRenamed("dataset", "report")


# the whole job -----------------------------------------------------------

def run_etl(spark: SparkSession, sources: Sources, output_root: str, run_time: dt.datetime,
            currency: str = settings.TARGET_CURRENCY) -> DataFrame:
    """Sources -> cleaned -> enriched -> mart -> reports, each layer
    written; returns layer, dataset, rows of everything written.  Any failing
    stage raises :class:`StageError` naming the stage."""

    def clean() -> None:
        # The sources are stamped lazily and cleaned where they are; the
        # lineage columns are not part of any dataset's rules, so no copy of
        # the raw input is written just to carry them.
        catalog = extract_catalog(spark, sources, run_time)
        names = [d for d in CLEANED_DATASETS if d in catalog] + [d for d in catalog if d not in CLEANED_DATASETS]
        raw = {n: catalog[n].drop(*LINEAGE_COLUMNS) for n in names}
        # a database may change between two reads, so its tables are read once
        once = {n: cut_lineage(df, n, _checkpoints(output_root)) for n, df in raw.items() if sources.jdbc_url and n in _DB_DATASETS}
        clean_all(spark, {**raw, **once}, output_root)
        remove_cut(*once.values())

    stages = [
        ("extract and clean", clean),
        ("enrich", lambda: write_enriched(spark, output_root, currency)),
        ("model", lambda: write_star_schema(spark, output_root, currency)),
        ("report", lambda: write_reports(spark, output_root)),
    ]
    for name, run in stages:
        try:
            run()
        except Exception as exc:
            raise StageError(f"stage {name!r} failed: {exc}") from exc
    return written_outputs(spark, output_root)


def written_outputs(spark: SparkSession, output_root: str) -> DataFrame:
    """layer, dataset, rows for every table of the cleaned, enriched, mart and
    report layers."""
    datasets = cleaned_datasets(spark, output_root)
    layers = {
        "cleaned": [*datasets, "quality_report"],
        "enriched": datasets,
        "mart": list(MART_KINDS),
        "report": list(REPORTS),
    }
    parts = [
        _count_layer(spark, output_root, layer, names).select(F.lit(layer).alias("layer"), "dataset", "rows")
        for layer, names in layers.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

