"""Column functions on hand-made edge cases, and the relational blocks against brute force."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundscope.functions.keys import (
    NORM_ID_SQL,
    display_name,
    kind_label,
    light_key,
    norm_id,
    parse_date_any,
    parse_flag,
    trim_spaces,
)
from fundscope.operators.relational import current_objects, latest_per_key, object_keys
from fundscope.sources.tables import read_table

NBSP = "\u00a0"


def _one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(col(F.col("v"))).collect()]


def test_norm_id_order_of_steps(spark):
    values = [" c:1 ", NBSP + " f:1", "F:2" + NBSP, "f:14\t", "C:5\x00", "", None, "a b"]
    got = _one(spark, norm_id, values)
    assert got == ["c:1", " f:1", "f:2", "f:14", "c:5", "", None, "a b"]


def test_norm_id_sql_function_agrees(spark):
    spark.sql(NORM_ID_SQL)
    values = [" c:1 ", NBSP + " f:1", "F:2" + NBSP, "f:14\t"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.selectExpr("norm_id(v)").collect()]
    assert got == _one(spark, norm_id, values)


def test_light_key_and_trim(spark):
    assert _one(spark, light_key, [" C:1" + NBSP, "c:1\t"]) == ["c:1", "c:1\t"]
    assert _one(spark, trim_spaces, ["  x\t ", NBSP + "y "]) == ["x\t", NBSP + "y"]


def test_parse_flag(spark):
    values = ["t", "true", "TRUE", "1", "yes", "Yes", "y", " true", "f", "false", "0", "no", "n", "", None]
    assert _one(spark, parse_flag, values) == [True] * 6 + [False] * 9


def test_parse_date_any(spark):
    values = ["2001-03-04", " 2001-03-04", "03/04/2001", "2001/03/04", "2001-03-04 00:00:00", "n/a", "", None,
              "2001-02-30", "2001-03-04\n", "2001-03-04 junk"]
    d = dt.date(2001, 3, 4)
    assert _one(spark, parse_date_any, values) == [d, d, d, d, d, None, None, None, None, None, None]


def test_display_name_and_kind_label(spark):
    df = spark.createDataFrame([(" ", "  ", "nn ", None), (None, None, None, None)], "a string, b string, c string, d string")
    assert [r[0] for r in df.select(display_name("a", "b", "c", "d")).collect()] == ["nn", None]
    assert _one(spark, kind_label, ["f:17", "c:3", "p:9", "x:1", "f", None]) == [
        "Financial org 17", "Company 3", "Person 9", "x:1", "Financial org ", None]


def _brute_latest(pdf, key, cols):
    def sort_key(row):
        ts = row["updated_at"] if pd.notna(row["updated_at"]) else pd.Timestamp("1900-01-01")
        parts = [(-ts.value,)]
        for c in cols:
            v = row[c]
            parts.append((0, "") if v is None or (not isinstance(v, str) and pd.isna(v)) else (1, v))
        return tuple(parts)

    out = {}
    for _, row in pdf.iterrows():
        k = row[key]
        if k not in out or sort_key(row) < sort_key(out[k]):
            out[k] = row
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_current_objects_matches_brute_force(spark, data_root, folder):
    objects = read_table(spark, os.path.join(data_root, folder), "objects")
    cols = ["id", "entity_type", "entity_id", "name", "city", "updated_at"]
    narrow = objects.select(*cols)
    got = {r["id"]: tuple(r) for r in latest_per_key(narrow, "id").collect()}
    pdf = narrow.toPandas()
    exp = _brute_latest(pdf, "id", cols)
    assert set(got) == set(exp)
    for k, row in exp.items():
        assert got[k][:5] == tuple(None if pd.isna(v) else v for v in row[cols[:5]])
    assert current_objects(objects).count() == objects.select("id").distinct().count()


def test_either_key_join_equals_or_join(spark, data_root):
    folder = os.path.join(data_root, "odd")
    objects = current_objects(read_table(spark, folder, "objects"))
    rounds = read_table(spark, folder, "funding_rounds").select("id", "object_id")
    keys = object_keys(objects, [F.col("id").alias("oid")])
    exploded = rounds.join(keys, rounds["object_id"] == keys["key"]).select(rounds["id"], "oid")
    o = objects.select(F.col("id").alias("oid"), "entity_id")
    orjoin = rounds.join(o, (rounds["object_id"] == o["oid"]) | (rounds["object_id"] == o["entity_id"])).select(rounds["id"], "oid")
    assert sorted(map(tuple, exploded.collect())) == sorted(map(tuple, orjoin.collect()))


def test_job_registry_and_cli(spark, data_root, capsys):
    from fundscope.__main__ import main
    from fundscope.jobs import JOBS

    assert len(JOBS) > 100
    main(["round_stats_by_year", os.path.join(data_root, "sf0.001"), "--show", "3"])
    assert "rounds_cnt" in capsys.readouterr().out
