import numpy as np
import pytest
import xxhash

from fundscope.llm.simhash import bucket_links, keep_one_of_each, simhash_groups


def slow_fingerprint(text, shingle):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(fps, bits):
    group = {i: {i} for i in fps}
    for i in fps:
        for j in fps:
            if (fps[i] ^ fps[j]).bit_count() <= bits and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    return {i: min(g) for i, g in group.items()}


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    texts = {i: " ".join(rng.choice(words, 80)) for i in range(40)}
    for i in range(40, 90):  # near copies: a word or two replaced
        parts = texts[int(rng.integers(40))].split(" ")
        parts[int(rng.integers(80))] = "other"
        texts[i] = "  ".join(parts) + "\n" * (i % 3)
    texts |= {100: "", 101: None, 102: " \t\n", 103: "One", 104: "one", 105: "a b\tc", 106: "Ünï çode É é wörd"}
    rows = [(i, t, 1) for i, t in texts.items()]
    got = {r.doc_id: r for r in simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, fp int"), 4, 4).collect()}
    fps = {i: slow_fingerprint(t, 4) for i, t in texts.items()}
    assert {i: r.fp % (1 << 64) for i, r in got.items()} == fps
    assert {i: r.component_id for i, r in got.items()} == slow_groups(fps, 4)


@pytest.mark.parametrize("spread", [2, 6, 64])
def test_index_finds_every_link(spread):
    rng = np.random.default_rng(spread)
    base = rng.integers(0, 1 << 63, 5, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, spread, (600, 3), np.uint64), axis=1)
    fps = np.unique(base[rng.integers(0, 5, 600)] ^ flips)
    a, b = bucket_links(fps, np.zeros(len(fps)), 4)
    label = {int(f): int(f) for f in fps}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        label[root(x)] = root(y)
    want = slow_groups(dict(enumerate(fps.tolist())), 4)
    got = {}
    for i, f in enumerate(fps.tolist()):
        got.setdefault(root(f), []).append(i)
    assert {i: min(g) for g in got.values() for i in g} == want
    assert len(a) < len(fps)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "same text here now", "x"), (1, "same text here now", "y"), (1, "same text here now", "y"),
            (None, "quite another line of words", "z"), (None, "quite another line of words", "z"), (5, None, "n"), (6, "", "m")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    kept = keep_one_of_each(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(1, "same text here now", "y"), (None, "quite another line of words", "z"), (5, None, "n")], key=str)
    assert keep_one_of_each(docs.limit(0), 4, 4).count() == 0
    mixed = spark.createDataFrame([(1, "one text of its own"), (1, "and quite another one")], "doc_id long, text string")
    assert keep_one_of_each(mixed, 4, 4).count() == 2
