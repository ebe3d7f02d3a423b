"""Importing every file of a folder as a stored table named after the file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.session import new_work_dir

# The eleven dump files a warehouse folder may hold, in load order.
EXPECTED_FILES = [
    "objects", "people", "offices", "degrees", "milestones", "funds",
    "funding_rounds", "investments", "acquisitions", "ipos", "relationships",
]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).option("multiLine", True).option("escape", '"').csv(path)
    return spark.read.format(fmt).load(path)


def import_folder(spark: SparkSession, folder: str, store: str, files: list[str] | None = None, fmt: str | None = None) -> DataFrame:
    """Store each present ``<name>.parquet``, or else ``<name>.csv``, of ``folder`` as table ``<store>/<name>``,
    replacing an earlier table, with the file's own column names and types (inferred
    for CSV). ``fmt`` looks for files of one kind only. Missing files are skipped and reported. Output: ``table_name,
    row_count`` (NULL when missing) and ``status`` ('loaded' or 'missing')."""
    rows = []
    for name in files or EXPECTED_FILES:
        kind = next((k for k in ([fmt] if fmt else ["parquet", "csv"]) if _exists(spark, f"{folder.rstrip('/')}/{name}.{k}")), None)
        if kind is None:
            rows.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("row_count"), F.lit("missing").alias("status")
            ))
            continue
        dst = f"{store.rstrip('/')}/{name}"
        _read(spark, f"{folder.rstrip('/')}/{name}.{kind}", kind).write.mode("overwrite").parquet(dst)
        stored = spark.read.parquet(dst)
        rows.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit("loaded").alias("status")
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def import_table_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the warehouse dump files of a data folder into a fresh store."""
    return import_folder(spark, data_dir, new_work_dir(spark, "imported"))
