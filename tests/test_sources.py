"""CSV staging reads, strict and lenient casts, exports and folder import."""

import os

import pytest
from pyspark.sql import types as T

from fundscope.sources.csv import cast_columns, export_csv, read_staging_csv
from fundscope.sources.folder import import_folder

# A made-up dump: quoted empties, NULLs, padding, commas, quotes and a line break inside a field.
DUMP = 'id,name,amount,day\n"1","a, ""b""",12.5000,2001-03-04\n2,"",,\n"3"," pad ","7","2002-01-02"\n4,"two\nlines",,\n'


def test_staging_read_by_position(spark, tmp_path):
    (tmp_path / "t.csv").write_text(DUMP, encoding="utf-8")
    rows = read_staging_csv(spark, str(tmp_path / "t.csv"), ["c1", "c2", "c3", "c4"]).orderBy("c1").collect()
    assert [tuple(r) for r in rows] == [
        ("1", 'a, "b"', "12.5000", "2001-03-04"),
        ("2", "", None, None),
        ("3", " pad ", "7", "2002-01-02"),
        ("4", "two\nlines", None, None),
    ]


def test_staging_read_fails_on_malformed_line(spark, tmp_path):
    (tmp_path / "bad.csv").write_text('a,b\n"1","x"\n"2","unterminated\n', encoding="utf-8")
    with pytest.raises(Exception):
        read_staging_csv(spark, str(tmp_path / "bad.csv"), ["a", "b", "c"]).collect()


def test_large_file_is_read_by_many_tasks(spark, tmp_path):
    # made-up rows: some fields hold several lines, quotes, or text that looks like records; one is longer than a chunk
    texts = ["plain", 'a\nb\n"c",\n', "", None, '1,"x"\n2,"y"\n\n', " é\r\nü ", "\n", "long\n" * 900]
    rows = [(str(i), texts[i * 7 % 11 % 8 if i % 50 else 7], str(-i)) for i in range(600)]
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    for name, part, end in (("a.csv", rows[:590], "\n"), ("b.csv", rows[590:], "\r\n")):
        lines = ['"id","first\nsecond","n"', *(",".join(map(quoted, r)) for r in part)]
        (tmp_path / name).write_bytes((end.join(lines) + end).encode())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "1000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 50
        got = read_staging_csv(spark, str(tmp_path), ["id", "text", "odd `name`"])
        assert sorted(map(tuple, got.collect())) == sorted(rows)
        assert got.columns == ["id", "text", "odd `name`"] and got.count() == len(rows)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_cast_strict_and_lenient(spark):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("d", T.DateType()), T.StructField("s", T.StringType())])
    text = spark.createDataFrame([("1", "2001-03-04", ""), ("", "", " x "), ("oops", "2001-02-30", None)], "n string, d string, s string")
    lenient = cast_columns(text, schema, strict=False).collect()
    assert [tuple(r) for r in lenient][:2] == [(1, __import__("datetime").date(2001, 3, 4), ""), (None, None, " x ")]
    assert tuple(lenient[2]) == (None, None, None)
    with pytest.raises(Exception):
        cast_columns(text, schema, strict=True).collect()
    assert cast_columns(text.limit(2), schema, strict=True).count() == 2


def test_export_csv_single_file_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, ""), (3, ' a,"q" ')], "k int, s string").orderBy("k")
    path = export_csv(df, str(tmp_path / "out.csv"))
    text = open(path, encoding="utf-8").read()
    assert text == 'k,s\n1,\n2,""\n3," a,""q"" "\n'
    assert not os.path.exists(str(tmp_path / "out.csv.parts"))


def test_export_keeps_the_order_of_many_partitions(spark, tmp_path):
    rows = spark.range(0, 5000, 1, 40).selectExpr("id", "hash(id) AS h").repartitionByRange(25, "h").sortWithinPartitions("h")
    lines = open(export_csv(rows, str(tmp_path / "out.csv")), encoding="utf-8").read().splitlines()[1:]
    hashes = [int(line.split(",")[1]) for line in lines]
    assert len(hashes) == 5000 and hashes == sorted(hashes)


def test_import_folder_reports_missing(spark, data_root, tmp_path):
    (tmp_path / "in").mkdir()
    for name in os.listdir(os.path.join(data_root, "sf0.001")):
        if name != "offices.parquet":
            (tmp_path / "in" / name).symlink_to(os.path.join(data_root, "sf0.001", name))
    out = import_folder(spark, str(tmp_path / "in"), str(tmp_path / "store")).collect()
    rows = {r.table_name: (r.row_count, r.status) for r in out}
    assert rows["offices"] == (None, "missing") and rows["objects"][1] == "loaded"
    assert rows["objects"][0] == spark.read.parquet(os.path.join(data_root, "sf0.001", "objects.parquet")).count()
    assert spark.read.parquet(str(tmp_path / "store" / "objects")).count() == rows["objects"][0]


def test_folder_import_takes_parquet_before_csv(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "people.parquet"))
    (tmp_path / "people.csv").write_text("id\n1\n")
    (tmp_path / "ipos.csv").write_text('id,name\n1,"a, b"\n2,\n')
    got = {tuple(r) for r in import_folder(spark, str(tmp_path), str(tmp_path / "store"), ["people", "ipos", "funds"]).collect()}
    assert got == {("people", 3, "loaded"), ("ipos", 2, "loaded"), ("funds", None, "missing")}
    assert dict(spark.read.parquet(str(tmp_path / "store/ipos")).dtypes) == {"id": "int", "name": "string"}
