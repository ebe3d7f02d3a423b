"""Relational building blocks shared by the warehouse jobs.

All are DataFrame compositions: aggregates with map-side partial aggregation where
a key may be hot, equi-joins instead of OR joins, and ranking windows that Spark
turns into ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SENTINEL_DATE = "1900-01-01"


def _ts_order_key(col: str) -> Column:
    """Microseconds since 1900-01-01 of a timestamp (NULL counted as 1900-01-01), zone-free."""
    base = F.lit(SENTINEL_DATE).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", base, F.coalesce(F.col(col).cast("timestamp_ntz"), base))


def latest_per_key(df: DataFrame, key: str, ts: str = "updated_at") -> DataFrame:
    """One row per ``key``: the newest ``ts`` (NULL counting as 1900-01-01); ties go to
    the row that is smallest in all columns in table order, NULL first.

    One scan and one shuffle: ``min(struct(order, all columns))`` folds older versions and copies of a
    row before the shuffle, so a hot key sends one row per task.
    """
    packed = F.struct((-_ts_order_key(ts)).alias("__o"), F.struct("*").alias("__row"))
    return df.groupBy(key).agg(F.min(packed).alias("__best")).select("__best.__row.*")


def current_objects(objects: DataFrame) -> DataFrame:
    """The objects dimension reduced to one current row per ``id``."""
    return latest_per_key(objects, "id")


def once_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key`` for feeds whose rows equal in ``key`` are exact copies.

    Filter and select first: copies pass or fail a filter together, and only a filter below this
    step reaches the scan."""
    return df.dropDuplicates([key])


def object_keys(objects: DataFrame, cols: list[str]) -> DataFrame:
    """Objects exploded to one row per distinct key among ``id`` and ``entity_id``.

    Joining facts on ``key`` is the equi-join form of ``ref = id OR ref = entity_id``
    in which an object matching on both keys counts once; it plans as a hash or
    sort-merge join instead of a nested loop.
    """
    return objects.select(F.explode(F.array_distinct(F.array("id", "entity_id"))).alias("key"), *cols)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (``row_number`` then filter)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")
