"""Distribution operators against numpy."""

import numpy as np
import pytest

from fundscope.operators import stats


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g, n in (("a", 500), ("b", 3), (None, 40), ("one", 1)):
        vals = rng.integers(0, 50, size=n).astype(float)  # many repeated values
        rows += [(g, float(v)) for v in vals]
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.05, 0.25, 0.5, 0.75, 0.95, 0.98]
    got = {(r.g, r.p): r.q for r in stats.grouped_quantiles(df, "g", "v", probs, blocks=8).collect()}
    for g in ("a", "b", None, "one"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.quantile(vals, p, method="linear"))


def test_huge_groups_are_narrowed_until_few_values_are_ranked(spark, monkeypatch):
    values = np.random.default_rng(8).integers(0, 900, 4000).astype(float)
    rows = [("big", v) for v in values.tolist()] + [("small", 1.0), ("small", 2.0), (None, 7.0)]
    cuts, narrow = [], stats._target_blocks

    def counted(*args):
        found = narrow(*args)
        cuts.append(found[0].groupBy("g", "blk").count().agg({"count": "max"}).first()[0])
        return found

    monkeypatch.setattr(stats, "_target_blocks", counted)
    probs = [0.0, 0.02, 0.5, 0.77, 1.0]
    got = {(r.g, r.p): r.q for r in stats.grouped_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", probs, blocks=4, most_ranked=20).collect()}
    assert len(cuts) > 2 and cuts == sorted(cuts, reverse=True) and cuts[-1] <= 20
    for p in probs:
        assert got["big", p] == pytest.approx(np.quantile(values, p))
        assert got["small", p] == pytest.approx(1 + p) and got[None, p] == 7


def test_quantile_example(spark):
    df = spark.createDataFrame([("t", 1.0), ("t", 2.0), ("t", 10.0)], "g string, v double")
    got = {r.p: r.q for r in stats.grouped_quantiles(df, "g", "v", [0.05, 0.98]).collect()}
    assert got[0.05] == pytest.approx(1.1) and got[0.98] == pytest.approx(9.68)


def test_approx_quantiles_within_rank_error(spark):
    vals = list(np.random.default_rng(1).normal(size=2000))
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double")
    s = sorted(vals)
    n = len(s)
    for r in stats.approx_grouped_quantiles(df, "g", "v", [0.05, 0.5, 0.95]).collect():
        ranks = [i + 1 for i, v in enumerate(s) if v == r.q]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10, 10]], "v double")
    h = stats.histogram(df, "v", bins=5).collect()
    assert [r["count"] for r in h] == [2, 2, 0, 0, 2]
    assert h[0].bin_start == 0 and h[-1].bin_end == pytest.approx(10)
    const = stats.histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", bins=2).collect()
    assert [(r.bin_start, r.bin_end, r["count"]) for r in const] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    assert stats.histogram(spark.createDataFrame([], "v double"), "v").count() == 0


def test_score_extremes(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 4.0)], "k int, a double")
    r = {x.k: x for x in stats.score_extremes(df, ["k"], ["a"]).collect()}
    assert r[1].score == 0.0 and r[1].is_min and r[3].is_max and r[4].is_max
    assert r[2].score == pytest.approx(0.5 * (2 - 1) / (3 - 1))
    assert r[3].score == pytest.approx(1.0)


def test_profile_columns(spark):
    # made-up values, including text numbers with thousands separators
    df = spark.createDataFrame([("1,000", "abc", None), (" nan ", "a" * 80, 5)], "t string, u string, n int")
    rows = {r.column_name: r for r in stats.profile_columns(df).collect()}
    assert rows["t"].numeric and not rows["u"].numeric and rows["n"].numeric
    assert rows["u"].max_len == 80 and rows["u"].width == 60 and rows["t"].width == 10
    assert [rows[c].ordinal for c in ("t", "u", "n")] == [1, 2, 3]
