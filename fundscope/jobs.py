"""The named jobs: every public function of the job modules that takes ``(spark, data_dir, ...)``."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from fundscope.plans import charts, checks, companies, curated, exports, incidents, loading, meshes, monitoring, reports, views
from fundscope.sources import folder, jdbc
from fundscope.streaming import samples

MODULES = [views, reports, companies, curated, checks, monitoring, incidents, loading, folder, jdbc, exports, charts, samples, meshes]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if isfunction(job) and job.__module__ == module.__name__ and name[0] != "_" and list(signature(job).parameters)[:2] == ["spark", "data_dir"]
}


def run(spark: SparkSession, job: str, data_dir: str, **params) -> DataFrame:
    """Run one job by name on a data folder."""
    return JOBS[job](spark, data_dir, **params)
