"""Chart, listing and mesh jobs against plain-SQL statements run by DuckDB."""

import os

import pytest

from fundscope.plans import charts, meshes, reports
from tests.helpers import assert_same_rows, duck

CASES = [
    ("round_amount_quantiles", charts.round_amount_quantiles, charts.ROUND_AMOUNT_QUANTILES_SQL),
    ("parse_flags", charts.parse_flags, charts.PARSE_FLAGS_SQL),
    ("normalize_ids", charts.normalize_ids, charts.NORMALIZE_IDS_SQL),
    ("parse_public_dates", reports.parse_public_dates, reports.PARSE_PUBLIC_DATES_SQL),
    ("investor_type_share", charts.investor_type_share, reports.INVESTOR_TYPE_SHARE_SQL),
    ("geometry_stats", meshes.geometry_stats, meshes.GEOMETRY_STATS_SQL),
    ("axis_extrema", meshes.axis_extrema, meshes.AXIS_EXTREMA_SQL),
    ("axis_gradient", meshes.axis_gradient, meshes.AXIS_GRADIENT_SQL),
    ("normalize_scale", meshes.normalize_scale, meshes.NORMALIZE_SCALE_SQL),
    ("dedup_faces", meshes.dedup_faces, meshes.DEDUP_FACES_SQL),
    ("voxelize", meshes.voxelize, meshes.VOXELIZE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    got = job(spark, folder).collect()
    exp = duck(folder).execute(sql).fetchall()
    assert len(got) > 0
    assert_same_rows(got, exp)
