"""Company profiles, owners and funding steps, outages, quarantine and curated reports."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from fundscope.operators.chains import chain_ends
from fundscope.plans import companies, curated, incidents, reports
from tests.helpers import assert_same_rows, duck


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def slow_ends(links):
    out = {}
    for start in links:
        path = [start]
        while path[-1] in links and links[path[-1]] not in path:
            path.append(links[path[-1]])
        if path[-1] in links:  # the way out leads back into the path
            end = min(path[path.index(links[path[-1]]) :])
            out[start] = (end, path.index(end))
        else:
            out[start] = (path[-1], len(path) - 1)
    return out


def ends(spark, links):
    rows = chain_ends(spark.createDataFrame(list(links.items()), "node string, next string")).collect()
    assert len(rows) == len(links)
    return {r.node: (r.end, r.steps) for r in rows}


def test_chains_and_circles_end_where_walking_ends(spark):
    links = {"a": "b", "b": "c", "x": "y", "y": "x", "tail": "far", "far": "y", "self1": "x"}
    links |= {f"r{i:02}": f"r{(i + 1) % 13:02}" for i in range(13)} | {f"t{i:02}": f"t{i + 1:02}" for i in range(30)} | {"t30": "r05"}
    assert ends(spark, links) == slow_ends(links)


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    from fundscope.operators import chains

    rounds, jump = [], chains._jump
    monkeypatch.setattr(chains, "_jump", lambda paths: rounds.append(1) or jump(paths))
    got = ends(spark, {f"{i:05}": f"{i + 1:05}" for i in range(10_000)})
    assert got["00000"] == ("10000", 10_000) and len(rounds) <= 15


def test_latest_deal_names_the_owner(spark):
    day = dt.date(2020, 1, 1)
    deals = [(1, None, "1", "c:2"), (2, day, " C:1", "3"), (3, day, "c:1", "c:4"), (3, day, "c:1", "c:4"), (4, day, "4", "c:4"), (5, None, "c:4", "5"), (6, day, "", "c:1"), (7, day, "c:9", None)]
    frame = spark.createDataFrame(deals, "id long, acquired_at date, acquired_object_id string, acquiring_object_id string")
    got = {tuple(r) for r in companies.ultimate_owners_frame(frame).collect()}
    assert got == {("c:1", "c:4", "c:5", 2), ("c:4", "c:5", "c:5", 1)}


def test_progression_counts_rounds_from_the_first_series_a(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    rows = [
        ("1", "series-a", 10), ("c:1", "Series_B", 5), ("c:1", "series b", 40), ("c:1", "SERIES-B", 20), ("c:2", "series-a", 0), ("c:2", "series-b", 0),
        ("c:2", "series-c+", 0), ("c:3", "series-a", 400), ("c:3", "series-c+", 401), ("c:4", "series-b", 1), ("", "series-a", 1), ("c:5", " series-a", 1),
    ]
    rounds = spark.createDataFrame([(i, o, t, day(n)) for i, (o, t, n) in enumerate(rows)], "id long, object_id string, funding_round_type string, funded_at date")
    got = {tuple(r) for r in companies.round_progression_frame(rounds.union(rounds)).collect()}
    assert got == {(2020, 2, 2, 1, 1.0, 5.0), (2021, 1, 0, 1, 0.0, None)}


def slow_incidents(rows):
    series, out = defaultdict(dict), set()
    for metric, labels, ts, value in rows:
        series[metric, labels][ts] = value
    for (metric, labels), points in series.items():
        points, start, previous = sorted(points.items()), None, None
        for ts, value in points:
            if metric == "pg_up":
                if value == 0 and start is None:
                    start = ts
                elif value != 0 and start is not None:
                    out.add((metric, labels, "down", start, ts))
                    start = None
            elif previous and previous[1] != value:
                out.add((metric, labels, "restart", previous[0], ts))
            previous = (ts, value)
        if start is not None:
            out.add((metric, labels, "down", start, None))
    return out


@pytest.mark.parametrize("chunk", [1, 40, 100_000])
def test_incidents_are_whole_at_any_chunk_size(spark, chunk):
    t0 = dt.datetime(2024, 1, 1)
    values = [1, 0, 0, 1, 0, 0, 0, 0, 0, 1, 1, 0, 1, 0]
    rows = [("pg_up", s, t0 + dt.timedelta(seconds=15 * i), float(v)) for s in "ab" for i, v in enumerate(values[: 14 if s == "a" else 9])]
    rows += [("node_boot_time_seconds", "a", t0 + dt.timedelta(seconds=50 * i), v) for i, v in enumerate([5.0, 5.0, 7.0, 7.0, 9.0])]
    rows += rows[::2] + [("other", "a", t0, 0.0)]
    frame = spark.createDataFrame([(m, s, t.replace(tzinfo=dt.timezone.utc), v) for m, s, t, v in rows], "metric string, labels string, ts timestamp, value double")
    got = incidents.incidents(frame, chunk).selectExpr("metric", "labels", "kind", "cast(started_at as timestamp_ntz)", "cast(ended_at as timestamp_ntz)").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == slow_incidents(rows[:-1])


def test_incident_log_equals_its_sql(spark, mid_dir):
    got = incidents.incident_log(spark, mid_dir)
    assert got.count() > 0
    assert_same_rows(got.selectExpr("metric", "labels", "kind", "cast(started_at as string)", "cast(ended_at as string)").collect(),
                     duck(mid_dir).execute(f"SELECT metric, labels, kind, rtrim(rtrim(strftime(started_at, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.'), rtrim(rtrim(strftime(ended_at, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') FROM ({incidents.INCIDENT_LOG_SQL})").fetchall())
