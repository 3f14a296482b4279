"""Discovery of lake datasets under one root.

Files ending in .csv, .json or .parquet are found at any depth.  A dataset
is named by the stem of its file (or of the folder, for a folder of part
files written by Spark such as ``stores.parquet/part-*.parquet``).  When one
stem has files of several formats, Parquet beats JSON beats CSV.  The listing
is a ``binaryFile`` scan that selects only the path, so file contents are not
read; only the list of dataset locations reaches the driver, which is what
Spark needs to plan one reader per dataset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart import settings
from retailmart.schemas import RAW_SCHEMAS
from retailmart.sources.files import read_csv_file, read_json_column_form, read_json_records
from retailmart.sources.infer import infer_columns, is_column_form, read_json_inferred, with_types
from retailmart.sources.tables import POS, parquet_position, split_position

FORMATS = ("parquet", "json", "csv")  # precedence, highest first


class NoLakeFilesError(FileNotFoundError):
    """The lake root holds no CSV, JSON or Parquet file."""


@dataclass(frozen=True)
class LakeDataset:
    name: str
    format: str
    paths: tuple[str, ...]


#: The first part of a path below the root that ends in a known extension; its
#: stem names the dataset.  Hidden files and folders are none.
_UNIT = r"(?i)^((?:[^/]+/)*?([^/_.][^/]*)\.(parquet|json|csv))(?:/|$)"


def list_lake(spark: SparkSession, root: str) -> list[LakeDataset]:
    """Datasets of the lake at ``root``, one per stem, by format precedence.

    Only the distinct dataset locations reach the driver, not every file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    base = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/") + "/"
    below = F.substring("path", len(base) + 1, 1 << 20)
    units = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .where(F.startswith("path", F.lit(base)))
        .select(*[F.regexp_extract(below, _UNIT, i).alias(n) for i, n in ((1, "unit"), (2, "stem"), (3, "format"))])
        .where("unit <> ''").distinct().collect()
    )
    if not units:
        raise NoLakeFilesError(f"no CSV, JSON or Parquet file under {root}")
    out = []
    for stem in sorted({u["stem"] for u in units}):
        own = [(u["format"].lower(), base + u["unit"]) for u in units if u["stem"] == stem]
        fmt = min((f for f, _ in own), key=FORMATS.index)
        out.append(LakeDataset(stem, fmt, tuple(sorted(p for f, p in own if f == fmt))))
    return out


def read_lake_dataset(spark: SparkSession, ds: LakeDataset, *, position: bool = False) -> DataFrame:
    """Read one discovered dataset with its declared schema when known, else
    with inferred types; with ``position``, add ``_pos`` (file path, then place
    in the file).  JSON may hold records or columns; undeclared JSON gets no
    position, as only declared datasets have rules that need one."""
    schema = RAW_SCHEMAS.get(ds.name)
    paths = list(ds.paths)
    if ds.format == "parquet":
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(*paths)
        pos = parquet_position()
    elif ds.format == "json" and schema is None:
        return read_json_inferred(spark, paths)
    elif ds.format == "json" and is_column_form(spark, paths):
        return read_json_column_form(spark, paths, schema, POS if position else None)
    elif ds.format == "json":
        df = read_json_records(spark, paths, schema)
        pos = split_position()
    else:
        df = read_csv_file(spark, paths, schema)
        pos = split_position()
    columns = infer_columns(df) if ds.format == "csv" and schema is None else []
    df = df.withColumn(POS, pos) if position else df
    return with_types(df, columns) if columns else df


def extract_lake(spark: SparkSession, root: str) -> dict[str, tuple[LakeDataset, DataFrame]]:
    """Every lake dataset, read and stamped with data_source 'DeltaLake'.  Only
    declared ones carry positions, as no rule of others needs them."""
    return {
        ds.name: (
            ds,
            read_lake_dataset(spark, ds, position=ds.name in RAW_SCHEMAS).withColumn(
                "data_source", F.lit(settings.LAKE_SOURCE_LABEL)
            ),
        )
        for ds in list_lake(spark, root)
    }


def discovery_summary(spark: SparkSession, root: str) -> DataFrame:
    """dataset, format and rows read for every discovered dataset."""
    parts = [
        df.drop(POS).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), F.lit(ds.format).alias("format"), "rows"
        )
        for name, (ds, df) in extract_lake(spark, root).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
