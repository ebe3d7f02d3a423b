"""Standard exports: three CSV reports and the bundle of chart datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.plans import charts, reports
from fundscope.plans.views import company_funding_frame, raised_by_year_frame, top_investors_frame
from fundscope.session import new_work_dir
from fundscope.sources.csv import export_csv
from fundscope.sources.tables import Tables


def report_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write company_funding_top100.csv, top_investors_top100.csv and raised_by_year.csv,
    one file each, rows in report order; output ``(file_name, row_count)``."""
    t = Tables(spark, data_dir)
    out = out_dir or new_work_dir(spark, "exports")
    funding = reports.top_funded_frame(company_funding_frame(t.objects, t.funding_rounds), 100).select("name", "total_raised_usd")
    investors = reports.leaderboard_frame(top_investors_frame(t.investments, t.objects), 100)
    years = raised_by_year_frame(t.funding_rounds)
    files = {
        "company_funding_top100.csv": funding,
        "top_investors_top100.csv": investors,
        "raised_by_year.csv": years,
    }
    rows = []
    for name, df in files.items():
        path = export_csv(df, f"{out}/{name}")
        written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
        rows.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("file_name"), "row_count"))
    return reduce(DataFrame.unionByName, rows)


CHART_DATASETS = {
    "investor_type_share": charts.investor_type_share,
    "top_buyers": reports.top_buyers,
    "countries_raised": reports.countries_raised,
    "top_investors_by_year": reports.top_investors_by_year,
    "round_sizes": reports.round_sizes,
    "funding_vs_acquisitions": reports.funding_vs_acquisitions,
    "country_year_leaders": reports.country_year_leaders,
}


def export_bundle(named: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each DataFrame as a named Parquet dataset under ``out_dir`` plus a
    ``_manifest`` of (dataset, row_count) counted from what was written; returns it."""
    spark = next(iter(named.values())).sparkSession
    counts = []
    for name, df in named.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count"))
    manifest = reduce(DataFrame.unionByName, counts)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/_manifest")
    return spark.read.parquet(f"{out_dir}/_manifest")


def chart_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the seven chart datasets (default parameters) as named Parquet outputs and
    a manifest of their row counts; the manifest is returned."""
    named = {name: job(spark, data_dir) for name, job in CHART_DATASETS.items()}
    return export_bundle(named, out_dir or new_work_dir(spark, "charts"))
