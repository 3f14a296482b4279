"""Readers and writers: CSV layers, CSV with null markers, JSON forms, lake
discovery and table scans with positions."""

import json
import os

import pytest
from pyspark.sql import functions as F

from retailmart.schemas import RAW_SCHEMAS
from retailmart.sources import lake
from retailmart.sources.files import read_csv_file, read_json_column_form, read_json_records
from retailmart.sources.sinks import layer_path, read_csv_layer, write_csv_layer
from retailmart.sources.tables import POS, number_positions, read_table

# Made-up customer rows with awkward text: separators, quotes, tabs,
# no-break spaces, line breaks, padding, non-ASCII letters and nulls.
ODD_CUSTOMERS = [
    (1, "Ana, Jr.", 'O"Neil', "(555) 1", "a@x.org", "1 Main St\nApt 2", " Nice ", "Ca", "12345.0"),
    (2, "\tBo\xa0", "Łukasz", None, "b@x.org", "", "São Paulo", "unknown", None),
    (3, "it's", "\"quoted\"", "NA", "c@x.org", "back\\slash", "x", "Ny", "00501"),
]


def test_csv_layer_round_trip(spark, scratch):
    schema = RAW_SCHEMAS["customers"]
    df = spark.createDataFrame(ODD_CUSTOMERS, schema)
    path = layer_path(scratch, "cleaned", "customers")
    write_csv_layer(df, path)
    write_csv_layer(df, path)
    back = read_csv_layer(spark, path, schema)
    assert sorted((tuple(r) for r in back.collect()), key=repr) == sorted(ODD_CUSTOMERS, key=repr)
    assert not any(name.startswith("_") and name.endswith(".csv") for name in os.listdir(path))


def test_layer_names_that_readers_skip_are_refused(scratch):
    with pytest.raises(ValueError):
        layer_path(scratch, "cleaned", "_quality_report")


def test_csv_reader_null_markers(spark, scratch):
    path = os.path.join(scratch, "p.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('product_id,product_name,brand_id,category_id,model_year,list_price\n')
        fh.write('1,"Kid\'s ""Racer""",2,3,2017,742.99\n')
        fh.write('2,NA,,3,2017,#N/A\n')
        fh.write('3, padded ,2,3,2017,-nan\n')
        fh.write('4,"",2,3,2017,call for price\n')
    got = sorted((tuple(r) for r in read_csv_file(spark, path, RAW_SCHEMAS["products"]).collect()), key=lambda t: t[0])
    assert got == [(1, 'Kid\'s "Racer"', 2, 3, 2017, "742.99"), (2, None, None, 3, 2017, None),
                   (3, " padded ", 2, 3, 2017, None), (4, None, 2, 3, 2017, "call for price")]


def test_json_column_form(spark, scratch):
    path = os.path.join(scratch, "brands.json")
    doc = {"brand_id": {"0": 1, "1": 2, "2": 2}, "brand_name": {"0": "Acme", "1": None, "2": "Velo"}}
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    got = sorted((tuple(r) for r in read_json_column_form(spark, path, RAW_SCHEMAS["brands"]).collect()), key=repr)
    assert got == sorted([(1, "Acme"), (2, None), (2, "Velo")], key=repr)


def test_json_array_of_records(spark, scratch):
    path = os.path.join(scratch, "categories.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump([{"category_id": 1, "category_name": "road"}, {"category_id": 2, "category_name": None}], fh, indent=2)
    got = sorted((tuple(r) for r in read_json_records(spark, path, RAW_SCHEMAS["categories"]).collect()), key=repr)
    assert got == sorted([(1, "road"), (2, None)], key=repr)


def test_lake_discovery_precedence(spark, scratch, sf001):
    root = os.path.join(scratch, "lake")
    brands = read_table(spark, sf001, "brands")
    stores = read_table(spark, sf001, "stores")
    brands.write.parquet(os.path.join(root, "a", "b", "brands.parquet"))
    brands.limit(3).write.option("header", "true").csv(os.path.join(root, "c", "brands.csv"))
    stores.write.option("header", "true").csv(os.path.join(root, "stores.csv"))
    os.makedirs(os.path.join(root, "d"))
    with open(os.path.join(root, "d", "stores.json"), "w") as fh:
        json.dump([r.asDict() for r in stores.collect()], fh)
    with open(os.path.join(root, "notes.txt"), "w") as fh:
        fh.write("not a dataset")
    got = {r.dataset: (r.format, r.rows) for r in lake.discovery_summary(spark, root).collect()}
    assert got == {"brands": ("parquet", brands.count()), "stores": ("json", stores.count())}
    ds, df = lake.extract_lake(spark, root)["stores"]
    assert df.select("data_source").distinct().collect()[0][0] == "DeltaLake"


def test_lake_without_files_fails(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty", "x"))
    with open(os.path.join(scratch, "empty", "x", "readme.txt"), "w") as fh:
        fh.write("nothing here")
    with pytest.raises(lake.NoLakeFilesError):
        lake.list_lake(spark, os.path.join(scratch, "empty"))


def test_positions_follow_file_order(spark, sf001):
    df = read_table(spark, sf001, "customers", position=True)
    rows = df.select(F.col("_pos.row").alias("row")).collect()
    assert sorted(r.row for r in rows) == list(range(len(rows)))


def test_lake_root_with_a_scheme(spark, scratch):
    rows = spark.range(3)
    rows.write.parquet(f"{scratch}/a/b/things.parquet")
    rows.write.csv(f"{scratch}/a/things.csv", header=True)
    for root in (scratch, f"file:{scratch}", f"file://{scratch}/"):
        assert [tuple(r) for r in lake.discovery_summary(spark, root).collect()] == [("things", "parquet", 3)]


def test_numbered_positions_keep_the_order_of_files_and_rows(spark, scratch):
    folder = os.path.join(scratch, "a folder, 100%")
    spark.range(0, 90, 1, 3).selectExpr("id as brand_id", "'x' as brand_name").write.parquet(os.path.join(folder, "brands.parquet"))
    plain = read_table(spark, folder, "brands", position=True)
    numbered = number_positions(plain)
    assert dict(numbered.dtypes)[POS] == "bigint"
    order = lambda df: [r.brand_id for r in df.orderBy(POS).collect()]
    assert order(numbered) == order(plain) and len(order(plain)) == 90
    assert numbered.select(POS).distinct().count() == 90


def test_csv_files_stay_small_when_one_task_writes_many_rows(spark, scratch):
    path = os.path.join(scratch, "numbers")
    write_csv_layer(spark.range(1_000_001).coalesce(1), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 2
