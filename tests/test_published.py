"""Published views, table counts and chart inputs, recomputed in plain Python or SQL."""

import os

import numpy as np
import pyarrow.parquet as pq

from fundscope.plans import charts, checks, reports


def test_row_counts_equal_the_files(spark, small_dir):
    for name, count in checks.row_counts(spark, small_dir).collect():
        assert count == pq.read_metadata(os.path.join(small_dir, f"{name}.parquet")).num_rows, name


def test_bubble_sizes_are_capped(spark, mid_dir):
    rows = charts.winsorized_country_year(spark, mid_dir).collect()
    raised = np.array([float(r.raised_usd) for r in rows if r.raised_usd is not None])
    cap = np.percentile(raised, 95)
    assert (raised > cap).any()
    for r in rows:
        if r.raised_usd is not None:
            assert np.isclose(float(r.size_val), min(float(r.raised_usd), cap))


def test_series_hold_the_report_in_order_of_years(spark, mid_dir):
    series = charts.investor_year_series(spark, mid_dir).collect()
    report = reports.top_investors_by_year(spark, mid_dir).collect()
    points = {r[0]: [tuple(p) for p in r[1]] for r in series} if len(series[0]) == 2 else {r[0]: list(zip(r[1], r[2])) for r in series}
    want = {}
    for r in report:
        want.setdefault(r.investor, []).append((r.year, r.raised_usd))
    assert points == {k: sorted(v, key=lambda p: (p[0] is None, p[0] or 0)) for k, v in want.items()}


def test_previews_are_whole_rows_of_the_table(spark, small_dir):
    for table, n in (("objects", 7), ("ipos", 1_000_000)):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        shown = reports.preview_tables(spark, small_dir, table, n)
        assert shown.columns == rows.columns and shown.count() == min(n, rows.count())
        assert shown.exceptAll(rows).isEmpty()
