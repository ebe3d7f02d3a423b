"""Reading and writing the stored tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight warehouse feeds, parents before children (the load order).
WAREHOUSE_FEEDS = [
    "objects", "people", "funds", "funding_rounds", "investments", "acquisitions", "ipos", "relationships",
]
MONITORING_TABLES = ["samples"]
GEOMETRY_TABLES = ["vertices", "faces"]
ALL_TABLES = WAREHOUSE_FEEDS + MONITORING_TABLES + GEOMETRY_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, data_dir: str, name: str, mode: str = "overwrite") -> str:
    """Replace (``overwrite``) or extend (``append``) a stored table; returns its path."""
    path = table_path(data_dir, name)
    df.write.mode(mode).parquet(path)
    return path


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
