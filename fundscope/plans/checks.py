"""Data-quality checks over the warehouse: counts, orphans, missing values, join coverage.

Checks report numbers; they never fail a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators.relational import current_objects, once_per_id
from fundscope.plans.reports import CURRENT_OBJECTS_SQL, ROUNDS_ONCE_SQL
from fundscope.plans.views import top_investors_frame
from fundscope.session import materialize, new_work_dir
from fundscope.sources.tables import ALL_TABLES, Tables


def _stack(rows: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), rows)


def row_counts_frame(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, repeats included."""
    return _stack(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table, stacked as one labelled list."""
    t = Tables(spark, data_dir)
    return row_counts_frame({n: t.table(n) for n in ALL_TABLES})


def orphan_counts_frame(objects: DataFrame, rounds: DataFrame, investments: DataFrame, acquisitions: DataFrame, key: str = "entity_id") -> DataFrame:
    """Acquisitions whose buyer or target matches no object key exactly, and investments
    whose round id matches no round; NULL references always count. Anti joins keep
    the plan a hash join; repeated objects do not change the counts."""
    keys = objects.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    acq = once_per_id(acquisitions).select("acquiring_object_id", "acquired_object_id")
    buyers = acq.join(keys, acq["acquiring_object_id"] == keys["__k"], "left_anti").agg(F.count(F.lit(1)).alias("bad_acq_buyers"))
    targets = acq.join(keys, acq["acquired_object_id"] == keys["__k"], "left_anti").agg(F.count(F.lit(1)).alias("bad_acq_targets"))
    round_ids = rounds.select(F.col("funding_round_id").alias("__r")).distinct()
    inv = investments.select("funding_round_id")
    bad_rounds = inv.join(round_ids, inv["funding_round_id"] == round_ids["__r"], "left_anti").agg(
        F.count(F.lit(1)).alias("bad_invest_round")
    )
    return buyers.select(
        "bad_acq_buyers",
        targets.select("bad_acq_targets").scalar().alias("bad_acq_targets"),
        bad_rounds.select("bad_invest_round").scalar().alias("bad_invest_round"),
    )


def orphan_counts(spark: SparkSession, data_dir: str, key: str = "entity_id") -> DataFrame:
    """Count acquisitions without buyer or target object and investments without a round."""
    t = Tables(spark, data_dir)
    return orphan_counts_frame(t.objects, t.funding_rounds, t.investments, t.acquisitions, key)


def null_counts_frame(objects: DataFrame) -> DataFrame:
    """Current objects missing a founding date and missing total funding, in one pass."""
    cur = current_objects(objects)
    return cur.agg(
        F.sum(F.col("founded_at").isNull().cast("long")).alias("null_founded_at"),
        F.sum(F.col("funding_total_usd").isNull().cast("long")).alias("null_funding_total_usd"),
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects missing a founding date and missing total funding."""
    return null_counts_frame(Tables(spark, data_dir).objects)


def join_coverage_frame(objects: DataFrame, rounds: DataFrame) -> DataFrame:
    """(round, object) pairs joined on the exact bare entity number, as counts per key
    multiplied, so no pair is materialised."""
    r = once_per_id(rounds).groupBy(F.col("object_id").alias("k")).agg(F.count(F.lit(1)).alias("a"))
    o = current_objects(objects).groupBy(F.col("entity_id").alias("k")).agg(F.count(F.lit(1)).alias("b"))
    return r.join(o, "k").agg(F.coalesce(F.sum(F.col("a") * F.col("b")), F.lit(0)).cast("bigint").alias("join_rows_now"))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many round-to-object join rows the bare entity number yields (expected above 0)."""
    t = Tables(spark, data_dir)
    return join_coverage_frame(t.objects, t.funding_rounds)


def blank_investor_names_frame(investments: DataFrame, objects: DataFrame) -> DataFrame:
    inv = top_investors_frame(investments, objects)
    blank = F.col("investor_name").isNull() | (F.col("investor_name") == "")
    return inv.agg(F.count(F.when(blank, 1)).alias("blanks_left"))


def blank_investor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor leaderboard rows left with an empty or missing name (expected 0)."""
    t = Tables(spark, data_dir)
    return blank_investor_names_frame(t.investments, t.objects)


def warehouse_checks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The check script as one labelled list of (check_name, value), stored under ``out_dir``.

    Objects are reduced once for all checks, and each check runs once: its one row becomes one row
    for each column. Without ``out_dir`` the list goes to the shared work folder.
    """
    t = Tables(spark, data_dir)
    columns = ["id", "entity_id", "name", "permalink", "normalized_name", "domain", "founded_at", "funding_total_usd", "updated_at"]
    objects = materialize(current_objects(t.objects).select(columns))
    names = ["objects", "funding_rounds", "investments", "acquisitions"]
    checks = [t.table(name).agg(F.count(F.lit(1)).alias(f"rows_{name}")) for name in names]
    checks += [
        join_coverage_frame(objects, t.funding_rounds),
        orphan_counts_frame(objects, t.funding_rounds, t.investments, t.acquisitions),
        blank_investor_names_frame(t.investments, objects),
        null_counts_frame(objects),
    ]
    rows = [
        check.select(F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("value")) for c in check.columns])))
        for check in checks
    ]
    path = out_dir or new_work_dir(spark, "warehouse-checks")
    _stack(rows).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Result SQL (DuckDB) for the orphan check over the raw tables.
ORPHAN_COUNTS_SQL = """
WITH a AS (SELECT * FROM acquisitions QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT
  (SELECT count(*) FROM a WHERE NOT EXISTS (SELECT 1 FROM objects o WHERE o.entity_id = a.acquiring_object_id)) AS bad_acq_buyers,
  (SELECT count(*) FROM a WHERE NOT EXISTS (SELECT 1 FROM objects o WHERE o.entity_id = a.acquired_object_id)) AS bad_acq_targets,
  (SELECT count(*) FROM investments i
    WHERE NOT EXISTS (SELECT 1 FROM funding_rounds r WHERE r.funding_round_id = i.funding_round_id)) AS bad_invest_round
"""

# Result SQL (DuckDB) for the missing-value and join-coverage checks.
NULL_COUNTS_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL})
SELECT CAST(sum(CASE WHEN founded_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_founded_at,
       CAST(sum(CASE WHEN funding_total_usd IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_funding_total_usd
FROM o
"""

JOIN_COVERAGE_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_SQL}), r AS ({ROUNDS_ONCE_SQL})
SELECT count(*) AS join_rows_now FROM r JOIN o ON o.entity_id = r.object_id
"""
