"""Chart datasets and profiles built from the warehouse reports.

These are the data behind the funding charts: shares, a histogram, per-investor
series, capped bubble sizes, robust axis ranges and a min-median-max scoring,
plus column profiles, quantiles and the flag and id normalisation listings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.keys import norm_id, parse_flag
from fundscope.operators import stats
from fundscope.operators.relational import once_per_id
from fundscope.plans.reports import (
    country_year_leaders_frame,
    investor_type_mix_frame,
    round_sizes_frame,
    top_investors_by_year_frame,
)
from fundscope.session import materialize
from fundscope.sources.tables import Tables

QUANTILE_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95, 0.98]


def _leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-year leaders, checkpointed: the chart jobs read them more than once and
    the table is small (at most n rows per year)."""
    t = Tables(spark, data_dir)
    return materialize(country_year_leaders_frame(t.objects, t.funding_rounds))


def investor_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each investor type's percentage of all deals (unrounded)."""
    t = Tables(spark, data_dir)
    mix = investor_type_mix_frame(t.objects, t.funding_rounds, t.investments)
    return stats.share_of_total(mix, "deals").orderBy(F.col("deals").desc(), F.col("investor_type").asc())


def round_size_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of Series A round sizes of US companies (one value per investment)."""
    t = Tables(spark, data_dir)
    values = round_sizes_frame(t.objects, t.funding_rounds, t.investments)
    return stats.histogram(values, "raised_amount_usd", bins)


def investor_year_series(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """One year-ordered series of (year, raised_usd) per top investor; NULL year last.
    A series holds one point per year, so each group is small."""
    t = Tables(spark, data_dir)
    rows = top_investors_by_year_frame(t.objects, t.funding_rounds, t.investments, k)
    return stats.series_by_group(rows, "investor", "year", "raised_usd")


def winsorized_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-year leaders with the bubble size capped at the 95th percentile of raised USD."""
    return stats.winsorize(_leaders(spark, data_dir), "raised_usd", 0.95, "size_val")


def robust_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale axis ranges (5th and 98th percentiles, floored at 1) for deals and
    average round, the 95th percentile of raised USD, and the bubble scale
    sizeref = 2 x p95 / 120^2."""
    rows = _leaders(spark, data_dir)

    def floor1(c):
        return F.greatest(F.col(c).cast("double"), F.lit(1.0))

    a = rows.agg(
        F.percentile(floor1("deals"), F.array(F.lit(0.05), F.lit(0.98))).alias("d"),
        F.percentile(floor1("avg_raised"), F.array(F.lit(0.05), F.lit(0.98))).alias("a"),
        F.percentile(F.col("raised_usd").cast("double"), F.lit(0.95)).alias("p95"),
    )
    sizeref = 2.0 * F.col("p95") / (120.0 ** 2)

    def row(name, lo, hi, log=True):
        return F.struct(
            F.lit(name).alias("measure"), lo.alias("lo"), hi.alias("hi"),
            (F.log10(lo) if log else F.lit(None).cast("double")).alias("log_lo"),
            (F.log10(hi) if log else F.lit(None).cast("double")).alias("log_hi"),
            sizeref.alias("sizeref"),
        )

    rows_ = F.array(
        row("deals", F.col("d")[0], F.col("d")[1]),
        row("avg_raised", F.col("a")[0], F.col("a")[1]),
        row("raised_usd", F.col("p95"), F.col("p95"), log=False),
    )
    return a.where(F.col("p95").isNotNull()).select(F.inline(rows_))


def score_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-year leader values on a min-median-max scale with extreme flags."""
    return stats.score_extremes(_leaders(spark, data_dir), ["year", "country"], ["deals", "raised_usd", "avg_raised"])


def round_amount_quantiles(spark: SparkSession, data_dir: str, probs: list[float] = QUANTILE_PROBS) -> DataFrame:
    """Exact, linearly interpolated quantiles of USD round size per raw round type."""
    rounds = once_per_id(Tables(spark, data_dir).funding_rounds)
    return stats.grouped_quantiles(rounds, "funding_round_type", "raised_amount_usd", probs)


def round_amount_quantiles_approx(spark: SparkSession, data_dir: str, probs: list[float] = QUANTILE_PROBS, accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of USD round size per round type from a bounded sketch."""
    rounds = once_per_id(Tables(spark, data_dir).funding_rounds)
    return stats.approx_grouped_quantiles(rounds, "funding_round_type", "raised_amount_usd", probs, accuracy)


def profile_columns(spark: SparkSession, data_dir: str, table: str = "objects") -> DataFrame:
    """Per column of a table: longest rendered text, display width, and numeric flag."""
    return stats.profile_columns(Tables(spark, data_dir).table(table))


def parse_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round and relationship flag texts with their boolean reading, one row per flag."""
    t = Tables(spark, data_dir)

    def flags(df: DataFrame, source: str, col: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), F.col("id").alias("row_id"), F.lit(col).alias("flag_name"),
            F.col(col).alias("raw"), parse_flag(col).alias("flag"),
        )

    parts = [
        flags(t.funding_rounds, "funding_rounds", "is_first_round"),
        flags(t.funding_rounds, "funding_rounds", "is_last_round"),
        flags(t.relationships, "relationships", "is_past"),
    ]
    return reduce(DataFrame.unionByName, parts)


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct object reference text of the fact feeds with its normalised form."""
    t = Tables(spark, data_dir)
    refs = [
        t.investments.select(F.col("investor_object_id").alias("raw")),
        t.investments.select(F.col("funded_object_id").alias("raw")),
        t.funding_rounds.select(F.col("object_id").alias("raw")),
        t.acquisitions.select(F.col("acquiring_object_id").alias("raw")),
        t.acquisitions.select(F.col("acquired_object_id").alias("raw")),
    ]
    raw = reduce(DataFrame.unionByName, refs).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", norm_id("raw").alias("norm"))


# ---------------------------------------------------------------- result SQL (DuckDB)

ROUND_AMOUNT_QUANTILES_SQL = """
WITH r AS (SELECT * FROM funding_rounds QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
q AS (
  SELECT funding_round_type, [0.05, 0.25, 0.5, 0.75, 0.95, 0.98] AS ps,
         quantile_cont(CAST(raised_amount_usd AS DOUBLE), [0.05, 0.25, 0.5, 0.75, 0.95, 0.98]) AS qs
  FROM r WHERE raised_amount_usd IS NOT NULL GROUP BY 1
)
SELECT funding_round_type, CAST(unnest(ps) AS DOUBLE) AS p, unnest(qs) AS q FROM q
"""

PARSE_FLAGS_SQL = """
SELECT 'funding_rounds' AS source, id AS row_id, 'is_first_round' AS flag_name, is_first_round AS raw,
       coalesce(lower(is_first_round) IN ('t', 'true', '1', 'yes'), false) AS flag FROM funding_rounds
UNION ALL
SELECT 'funding_rounds', id, 'is_last_round', is_last_round,
       coalesce(lower(is_last_round) IN ('t', 'true', '1', 'yes'), false) FROM funding_rounds
UNION ALL
SELECT 'relationships', id, 'is_past', is_past, coalesce(lower(is_past) IN ('t', 'true', '1', 'yes'), false) FROM relationships
"""

NORMALIZE_IDS_SQL = """
WITH raw AS (
  SELECT investor_object_id AS raw FROM investments UNION SELECT funded_object_id FROM investments
  UNION SELECT object_id FROM funding_rounds UNION SELECT acquiring_object_id FROM acquisitions
  UNION SELECT acquired_object_id FROM acquisitions
)
SELECT raw, lower(regexp_replace(replace(trim(raw, ' '), chr(160), ''), '[\\x00-\\x1F\\x7F]', '', 'g')) AS norm
FROM raw WHERE raw IS NOT NULL
"""
