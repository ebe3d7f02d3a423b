"""Named jobs through their public functions, on small tables that the tests write."""

import datetime as dt
import os

import pytest

from fundscope.operators.timeseries import grid, label
from fundscope.plans import checks, exports, monitoring, reports
from fundscope.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_warehouse_checks_list_every_check_once(spark, odd, tmp_path):
    got = {r.check_name: r.value for r in checks.warehouse_checks(spark, odd, str(tmp_path / "checks")).collect()}
    assert spark.read.parquet(str(tmp_path / "checks")).count() == len(got) == 11
    t = Tables(spark, odd)
    assert all(got[f"rows_{n}"] == t.table(n).count() for n in ("objects", "funding_rounds", "investments", "acquisitions"))
    for job in (checks.join_coverage, checks.orphan_counts, checks.blank_investor_names, checks.null_counts):
        row = job(spark, odd).first().asDict()
        assert {k: got[k] for k in row} == row


def test_recent_objects_by_creation_with_all_columns(spark, odd):
    rows = reports.recent_objects(spark, odd, country=None, k=10, by="created_at", columns=["*"])
    assert rows.columns == Tables(spark, odd).objects.columns
    dates = [r.created_at for r in rows.collect()]
    filled = [d for d in dates if d is not None]
    assert len(dates) == 10 and filled == sorted(filled, reverse=True) and dates[len(dates) - len(filled) :] == filled


def test_labels_inside_values_do_not_match(spark):
    texts = ['{device="x,mode=",mode="idle"}', '{mode="a\\"b\\\\"}', '{xmode="no"}', '{a="mode=\\"q\\""}', "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "labels string").select(label("mode").alias("v")).collect()
    assert [r.v for r in rows] == ["idle", 'a"b\\', None, None, None]


def samples(spark, tmp_path, rows):
    spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double").write.parquet(str(tmp_path / "samples.parquet"))
    return str(tmp_path)


def test_grid_without_a_whole_minute_has_no_steps(spark, tmp_path):
    folder = samples(spark, tmp_path, [("pg_up", '{instance="a"}', T0 + dt.timedelta(seconds=s), 1.0) for s in (5, 20, 35)])
    table = Tables(spark, folder).samples
    assert grid(table).steps(table).count() == 0
    assert monitoring.database_status(spark, folder).count() == 0


def test_spot_rates_need_no_euro_rate(spark, tmp_path):
    series = '{instance="fx",job="fx_exporter"}'
    rows = [("fx_rate_usd_gbp", series, T0 + dt.timedelta(seconds=30 * k), 0.5 + k) for k in range(5)]
    folder = samples(spark, tmp_path, [*rows, ("fx_rate_count", series, T0, 1.0)])
    got = [r for r in monitoring.fx_kpis(spark, folder).collect() if r.kpi == "spot"]
    assert sorted(r.value for r in got) == [0.5, 2.5, 4.5] and all('currency="gbp"' in r.labels for r in got)
    assert not [r for r in monitoring.fx_kpis(spark, folder).collect() if r.kpi == "cross_rate"]


def test_series_are_selected_by_the_given_filters_only(spark, small_dir):
    table = Tables(spark, small_dir).samples
    want = table.where("metric = 'node_load1'").select("metric", "labels", "ts", "value").distinct()
    assert monitoring.select_series_job(spark, small_dir, name="node_load1").count() == want.count() > 0
    assert {r.value for r in monitoring.label_values(spark, small_dir, metric="node_load1", label="instance").collect()}


def test_kpi_sets_repeat_the_single_measures(spark, small_dir):
    kpis = monitoring.host_kpis(spark, small_dir).collect()
    assert len({r.kpi for r in kpis}) == 12
    cpu = {(r.ts, round(r.cpu_pct, 6)) for r in monitoring.host_cpu_percent(spark, small_dir).collect()}
    assert {(r.ts, round(r.value, 6)) for r in kpis if r.kpi == "cpu_pct"} == cpu
    kpis = monitoring.database_kpis(spark, small_dir).collect()
    status = {(r.ts, r.status) for r in monitoring.database_status(spark, small_dir).collect()}
    assert len({r.kpi for r in kpis}) == 13 and status <= {(r.ts, r.value) for r in kpis}


def test_report_exports_hold_the_reports(spark, odd):
    listed = exports.report_exports(spark, odd)
    assert listed.count() == 3
