"""The warehouse reports on the curated store instead of the raw feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.plans import loading, reports, views
from fundscope.session import new_work_dir
from fundscope.sources.tables import WAREHOUSE_FEEDS, write_table

NAMED_ROWS = ["recent_objects", "newest_objects", "youngest_companies"]  # lists of entities, without measures

CURATED_REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job
    for job in (
        reports.avg_round_by_country, reports.avg_round_by_type, reports.countries_raised, reports.country_year_leaders,
        reports.funding_vs_acquisitions, reports.investor_activity_by_year, reports.investor_leaderboard, reports.investor_type_mix,
        reports.ipo_counts, reports.ipo_proceeds, reports.latest_rounds, reports.missing_founded_share, views.raised_by_year,
        reports.recent_objects, reports.round_sizes, reports.round_stats_by_type, reports.round_stats_by_year, reports.serial_fundraisers,
        reports.top_acquirers, reports.top_acquirers_normalized, reports.top_buyers, reports.top_cities, reports.top_funded_companies,
        reports.top_investors_by_year, reports.top_round_types, reports.total_raised_by_country, reports.youngest_companies,
    )
} | {"newest_objects": partial(reports.recent_objects, country=None, k=10, by="created_at", columns=["*"])}


def publish_curated(spark: SparkSession, store: str, folder: str) -> str:
    """Write the curated tables as a data folder that every report can read.

    Loads by ``id`` leave references that equal an object's ``id``. The published objects therefore
    have their ``id`` as ``entity_id`` too, so that reports matching on the bare number, or on either
    key, match the same way.
    """
    for name in WAREHOUSE_FEEDS:
        table = loading.stored(spark, store, name)
        write_table(table.withColumn("entity_id", F.col("id")) if name == "objects" else table, folder, name)
    return folder


def measures(name: str, report: DataFrame) -> DataFrame:
    """``(report, year, label, measure, value)``: one row per report row and numeric column other than ``year``.

    ``label`` is the first text column. Lists of entities give one row per entity, without a measure.
    """
    numbers = [] if name in NAMED_ROWS else [f.name for f in report.schema if isinstance(f.dataType, T.NumericType) and f.name != "year"]
    texts = [f.name for f in report.schema if isinstance(f.dataType, T.StringType)]
    pairs = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers]
    pairs = pairs or [F.struct(F.lit(None).cast("string").alias("measure"), F.lit(None).cast("double").alias("value"))]
    year = F.col("year").cast("int") if "year" in report.columns else F.lit(None).cast("int")
    label = F.col(texts[0]) if texts else F.lit(None).cast("string")
    return report.select(F.lit(name).alias("report"), year.alias("year"), label.alias("label"), F.inline(F.array(*pairs)))


def curated_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the feeds, run every warehouse report on the curated tables, and write each one whole under its name.

    ``out_dir`` gets ``store``, ``tables`` and ``reports``. The result lists every number of every report.
    """
    out = out_dir or new_work_dir(spark, "curated")
    loading.load_warehouse_into(spark, data_dir, f"{out}/store", key="id")
    tables = publish_curated(spark, f"{out}/store", f"{out}/tables")
    written = {}
    for name, job in CURATED_REPORTS.items():
        job(spark, tables).write.parquet(f"{out}/reports/{name}")
        written[name] = spark.read.parquet(f"{out}/reports/{name}")
    return reduce(DataFrame.union, [measures(name, report) for name, report in written.items()])
