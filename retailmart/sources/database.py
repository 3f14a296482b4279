"""The order database over JDBC: parallel full-table reads and overwriting
loads.

A read is split into ``num_partitions`` ranges of a numeric key.  Spark's
JDBC source leaves the first range open below and adds ``OR key IS NULL``
to it, and leaves the last range open above, so every row is read exactly
once whatever the key's range or nulls; the bounds only shape the split.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart import settings
from retailmart.schemas import RAW_SCHEMAS


class NoDatabaseTablesError(LookupError):
    """The database yielded no table to extract."""


def _ddl(table: str) -> str | None:
    schema = RAW_SCHEMAS.get(table)
    if schema is None:
        return None
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_db_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    key: str = "order_id",
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in full, in ``num_partitions`` parallel key ranges."""
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc").options(url=url, **props)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    ddl = _ddl(table)
    if ddl:
        reader = reader.option("customSchema", ddl)
    if bounds is not None and bounds["lo"] is not None and bounds["hi"] is not None and bounds["hi"] > bounds["lo"]:
        reader = reader.options(
            partitionColumn=key,
            lowerBound=str(bounds["lo"]),
            upperBound=str(int(bounds["hi"]) + 1),
            numPartitions=str(num_partitions),
        )
    df = reader.load()
    schema = RAW_SCHEMAS.get(table)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def extract_db(
    spark: SparkSession,
    url: str,
    tables=("shop_orders", "order_items"),
    *,
    run_time: str,
    properties: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Every listed table that exists, stamped with the run time and
    'SQLite/DB_Tables'; an error when none exists."""
    out = {}
    for table in tables:
        try:
            df = read_db_table(spark, url, table, properties=properties)
        except Exception as exc:
            if "does not exist" in str(exc).lower() or "not found" in str(exc).lower():
                continue
            raise
        out[table] = df.withColumns({
            "extraction_timestamp": F.lit(run_time),
            "data_source": F.lit(settings.DB_SOURCE_LABEL),
        })
    if not out:
        raise NoDatabaseTablesError(f"no table of {list(tables)} in the database")
    return out


def load_db_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace ``table`` in the warehouse with ``df`` (parallel batched inserts)."""
    (
        df.write.format("jdbc").mode("overwrite")
        .options(url=url, dbtable=table, truncate="false", **dict(properties or {}))
        .save()
    )


def count_db_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Row count of a warehouse table, read back from the database."""
    return (
        spark.read.format("jdbc").options(url=url, **dict(properties or {}))
        .option("query", f"SELECT COUNT(*) AS n FROM {table}")
        .load()
        .select(F.lit(table).alias("table_name"), F.col("n").cast("long").alias("rows"))
    )
