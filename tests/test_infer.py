"""Types of undeclared CSV and JSON files.  All values are made up."""

import json
import os

import pytest

from retailmart.sources import infer
from retailmart.sources.lake import LakeDataset, read_lake_dataset

CASES = {
    "bigint": [["1", None, "-007", " +5\t", "9223372036854775807"], ["0" * 30 + "1"]],
    "double": [[None, None], ["1.5", "2"], ["1e3", ".5", "5.", " -Infinity", "inf"], ["+1.E-2", "3"]],
    "boolean": [["true", "FALSE", None]],
    "string": [
        ["1", "9223372036854775808"], ["1.5", "99999999999999999999"], ["1,299.99"], ["12d"], ["1", "true"], ["2019-01-01"], ["true "],
        ["1", "x"], ["0x1F"], ["1 2"], ["-"], ["."], ["1\n2"], ["e5"],
    ],
}


@pytest.mark.parametrize("kind", CASES)
def test_all_values_settle_the_type(spark, kind):
    for values in CASES[kind]:
        df = spark.createDataFrame([(v,) for v in values], "`a.b` string").repartition(3)
        assert infer.infer_columns(df) == [infer.InferredColumn("a.b", kind, sum(v is not None for v in values))], values


def test_one_bad_value_in_the_last_file(spark, scratch):
    path = os.path.join(scratch, "things.csv")
    os.makedirs(path)
    for part in range(4):
        with open(os.path.join(path, f"part-{part}.csv"), "w") as out:
            out.write("id,amount,name,none\n" + "".join(f"{part * 10 + i}, {i}.5 ,N/A,\n" for i in range(10)))
    typed, columns = infer.read_csv_inferred(spark, path)
    assert [(c.type, c.filled) for c in columns] == [("bigint", 40), ("double", 40), ("double", 0), ("double", 0)]
    assert typed.agg({"id": "sum", "amount": "sum"}).first()[:] in ((780, 200.0), (200.0, 780))
    with open(os.path.join(path, "part-9.csv"), "w") as out:
        out.write("id,amount,name,none\n12d,1,,\n")
    typed, columns = infer.read_csv_inferred(spark, path)
    assert [c.type for c in columns] == ["string", "double", "double", "double"]
    assert dict(typed.dtypes)["id"] == "string" and typed.where("id = '12d'").count() == 1


def test_json_forms_are_told_apart(spark, scratch):
    rows = [{"id": 1, "name": "A", "share": 0.5}, {"id": 2, "name": None, "share": 1}]
    forms = {
        "records": json.dumps(rows, indent=1),
        "columns": json.dumps({k: {str(i): r[k] for i, r in enumerate(rows)} for k in rows[0]}),
    }
    for name, text in forms.items():
        with open(os.path.join(scratch, f"{name}.json"), "w") as out:
            out.write(text)
        df = read_lake_dataset(spark, LakeDataset(name, "json", (os.path.join(scratch, f"{name}.json"),)))
        assert sorted(df.dtypes) == [("id", "bigint"), ("name", "string"), ("share", "double")]
        assert sorted(map(tuple, df.select("id", "name", "share").collect())) == [(1, "A", 0.5), (2, None, 1.0)]
