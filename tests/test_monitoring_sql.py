"""Monitoring jobs against plain-SQL statements (range-join as-of lookups) run by DuckDB."""

import os

import pytest

from fundscope.plans import monitoring as m
from tests.helpers import assert_same_rows, duck

CASES = [
    ("instant_values", m.instant_values, m.INSTANT_VALUES_SQL),
    ("latest_value", m.latest_value, m.LATEST_VALUE_SQL),
    ("label_values", m.label_values, m.LABEL_VALUES_SQL),
    ("select_series", m.usd_rate_samples, m.SELECT_SERIES_SQL),
    ("database_status", m.database_status, m.DATABASE_STATUS_SQL),
    ("exporter_uptime", m.exporter_uptime, m.EXPORTER_UPTIME_SQL),
    ("memory_used_percent", m.memory_used_percent, m.MEMORY_USED_PERCENT_SQL),
    ("threshold_bands", m.threshold_bands, m.THRESHOLD_BANDS_SQL),
    ("disk_used_percent", m.disk_used_percent, m.DISK_USED_PERCENT_SQL),
    ("fx_feed_health", m.fx_feed_health, m.FX_FEED_HEALTH_SQL),
    ("fx_cross_rate", m.fx_cross_rate, m.FX_CROSS_RATE_SQL),
    ("counter_rate", m.counter_rate, m.COUNTER_RATE_SQL),
    ("host_cpu_percent", m.host_cpu_percent, m.HOST_CPU_PERCENT_SQL),
    ("cache_hit_percent", m.cache_hit_percent, m.CACHE_HIT_PERCENT_SQL),
    ("host_io_rates", m.host_io_rates, m.HOST_IO_RATES_SQL),
    ("database_throughput", m.database_throughput, m.DATABASE_THROUGHPUT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_monitoring_matches_sql(spark, folder, name, job, sql):
    got = job(spark, folder).collect()
    exp = duck(folder).execute(sql).fetchall()
    assert len(got) > 0
    assert_same_rows(got, exp)
