"""Lake datasets that no schema or rule names, through every layer.  All values
are made up."""

import datetime as dt
import json
import os

from retailmart.plans import jobs
from retailmart.sources.sinks import layer_path

NAN = float("nan")


def test_undeclared_datasets_reach_the_enriched_layer(spark, scratch):
    lake, out = os.path.join(scratch, "lake"), os.path.join(scratch, "out")
    os.makedirs(os.path.join(lake, "a", "b"))
    with open(os.path.join(lake, "a", "parts.csv"), "w") as f:
        f.write('code,price,note\n1,2.5,"say ""x"""\n01,2.50,"say ""x"""\n2,,N/A\n2,,\n3,4,  padded \n')
    with open(os.path.join(lake, "a", "b", "shops.json"), "w") as f:
        json.dump({"id": {"0": 1, "1": 1, "2": 2}, "name": {"0": "none", "1": None, "2": "lower case"}}, f)
    with open(os.path.join(lake, "labels.json"), "w") as f:
        json.dump([{"id": 1, "ok": True}, {"id": 1, "ok": True}, {"id": 1}], f)
    spark.createDataFrame([(1, NAN), (1, None), (2, -5e9)], "k long, v double").write.parquet(os.path.join(lake, "counts.parquet"))

    found = {r["dataset"]: tuple(r)[1:] for r in jobs.carry_lake(spark, lake, out, dt.datetime(2024, 5, 6)).collect()}
    assert found == {
        "parts": ("csv", 3, 5, 4, 2, 3), "shops": ("json", 2, 3, 2, 1, 2), "labels": ("json", 2, 3, 1, 1, 2), "counts": ("parquet", 2, 3, 2, 1, 2),
    }
    rows = lambda layer, name: {tuple(r) for r in spark.read.parquet(layer_path(out, layer, name)).drop("_pos").collect()}
    assert rows("enriched", "parts") == {(1, 2.5, 'say "x"'), (2, None, None), (3, 4.0, "  padded ")}
    assert rows("enriched", "shops") == {(1, None), (2, "lower case")}
    assert rows("enriched", "counts") == {(1, None), (2, -5e9)}
    for name in found:
        assert rows("cleaned", name) == rows("enriched", name)
        stamps = spark.read.parquet(layer_path(out, "raw", name)).select("extraction_timestamp", "data_source").distinct().collect()
        assert [tuple(r) for r in stamps] == [("2024-05-06T00:00:00", "DeltaLake")]
