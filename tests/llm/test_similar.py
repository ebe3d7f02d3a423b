from itertools import combinations

import numpy as np

from fundscope.llm import similar
from fundscope.llm.similar import shingle_set, similar_groups, sketch_keys


def runs(text, size=4):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def slow_groups(texts, percent=85):
    sets, group = {i: runs(t) for i, t in texts.items()}, {i: i for i in texts}
    for i, j in combinations(texts, 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def made_up_texts(seed):
    """Random words; copies with a few words replaced, so that pairs lie on both sides of the threshold."""
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(4000)]
    notice = " ".join(rng.choice(words, 60))
    texts = {i: " ".join(rng.choice(words, int(rng.choice([3, 8, 9, 30, 90, 400])))) for i in range(40)}
    for i in range(40, 200):
        parts = texts[int(rng.integers(i))].split(" ")
        for _ in range(int(rng.integers(0, 1 + len(parts) // 40 + 1))):
            parts[int(rng.integers(len(parts)))] = str(rng.choice(words))
        texts[i] = "  ".join(parts[int(rng.integers(2)) :])
    texts |= {200 + i: notice + " " + " ".join(rng.choice(words, 20 + i)) for i in range(30)}
    return texts | {300: "", 301: None, 302: " \t\n", 303: "One", 304: "one", 305: "a b\tc", 306: "a b c É é", 307: "One"}


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id long, text string, set int, band int")


def found(rows):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows.collect()}


def test_groups_equal_brute_force(spark):
    texts = made_up_texts(1)
    assert found(similar_groups(frame(spark, texts))) == slow_groups(texts)


def test_groups_equal_brute_force_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "GROUP_SETS", 3)
    texts = made_up_texts(2)
    assert found(similar_groups(frame(spark, texts))) == slow_groups(texts)


def test_chain_of_small_changes_is_one_group(spark):
    words = [f"w{i}" for i in range(130)]
    texts = {i: " ".join(words[i : i + 60]) for i in range(70)}
    got = found(similar_groups(frame(spark, texts)))
    assert got == slow_groups(texts) and {g for _, g in got.values()} == {0}


def test_similar_sets_share_keys_at_every_size():
    rng = np.random.default_rng(3)
    firsts = similar.bands(85)[0]
    for n in [*range(1, 60), 100, 333, 1000, 5000, 20000]:
        whole = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
        apart = (100 - 85) * len(whole) // 100  # as many items fewer as the threshold allows
        part = np.delete(whole, rng.choice(len(whole), apart, replace=False))
        band = int(np.searchsorted(firsts, len(whole), "right")) - 1
        keys = [set(sketch_keys(x, band, 85).tolist()) for x in (whole, part)]
        assert len(keys[0] & keys[1]) >= (similar.SHARED if n > 2 else 1), n


def test_very_long_text_and_bytes_that_are_not_text(spark):
    long = " ".join(map(str, range(200_000)))
    texts = spark.createDataFrame([(1, long), (2, long + " end"), (3, "x y")], "doc_id long, text string")
    broken = spark.range(4, 6).selectExpr("id as doc_id", "cast(x'61FF20620A' as string) as text")
    assert found(similar_groups(texts.union(broken))) == {1: (199_997, 1), 2: (199_998, 1), 3: (1, 3), 4: (1, 4), 5: (1, 4)}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "only here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, similar_groups(docs).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 1, None), (None, 0, None)], key=str)
    assert similar_groups(docs.limit(0)).count() == 0


def test_sets_keep_the_order_of_words():
    assert len(np.intersect1d(shingle_set(b"a b c d", 4), shingle_set(b"b a c d", 4))) == 0
    assert shingle_set(b"A  b\tC d", 4).tolist() == shingle_set(b"a b c D\n", 4).tolist()


def test_sketch_words_are_dealt_out_once(spark, monkeypatch, capsys):
    plans, keep = [], similar.stored

    def seen(df, name):
        df.explain()
        plans.append(capsys.readouterr().out)
        return keep(df, name)

    monkeypatch.setattr(similar, "stored", seen)
    # sets 1 and 2 meet in four buckets, set 3 meets them in one, set 4 (twice) meets none
    rows = [(s, 0, b) for s in (1, 2) for b in range(4)] + [(3, 0, 0), (3, 0, 8), (4, 0, 9), (4, 0, 9)]
    members = similar._members(spark.createDataFrame(rows, "set long, band int, bucket long"))
    assert sorted(map(tuple, members.collect())) == sorted((b, s, 0, 1) for s in (1, 2) for b in range(4))
    assert plans[0].count("Exchange hashpartitioning") == 1


def test_only_texts_with_a_partner_are_shuffled_and_once(spark, monkeypatch, capsys):
    plans, keep = {}, similar.stored

    def seen(df, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        return keep(df, name)

    monkeypatch.setattr(similar, "stored", seen)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        texts = {1: "a b c d e", 2: "A b c d e", 3: "a b c d e", 4: "f g h i j", 5: None}
        similar_groups(frame(spark, texts))
    finally:
        spark.conf.set(limit, before)
    assert plans["sets"].count("Exchange hashpartitioning") == 2  # the texts, and the places where they stand
    assert "might_contain" in plans["sets"]  # Spark's Bloom filter


def test_equal_large_buckets_of_two_bands_keep_their_sets(spark, monkeypatch):
    monkeypatch.setattr(similar, "GROUP_SETS", 2)
    # three sets meet in one bucket of the first band, and in four of the second
    members = spark.createDataFrame([(b, int(b > 0), s) for b in range(5) for s in (1, 2, 3)], "bucket long, band int, set long")
    jobs = similar._jobs(members, spark.createDataFrame([], "node long, root long"))
    assert {r.set for r in jobs.collect()} == {1, 2, 3}
    assert len({r.job for r in jobs.collect()}) == 1
