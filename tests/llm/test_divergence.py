import re
from collections import Counter, defaultdict

import numpy as np

from fundscope.llm import divergence
from fundscope.llm.divergence import source_divergence


def slow_audit(docs, min_docs, top):
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    out = set()
    for lang in {k[0] for k in counts}:
        kept = sorted((t for t, n in spread[lang].items() if n >= min_docs), key=str.encode)
        columns = {s: [c[t] for t in kept] for (x, s), c in counts.items() if x == lang}
        share = lambda column: [1 + 10**9 * (n + 5) // (sum(column) + 5 * len(kept)) for n in column]
        whole = share([sum(x) for x in zip(*columns.values())])
        shares = {s: share(c) for s, c in columns.items()}
        for s, p in shares.items():
            pairs = [(o, sum(abs(x - y) for x, y in zip(p, q))) for o, q in shares.items() if o != s]
            terms = [(t, x - y) for t, x, y, n in zip(kept, p, whole, columns[s]) if n and x > y]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1) if part == "pair" or rank <= top}
    return out


def made_up_docs():
    rng = np.random.default_rng(8)
    words = ["The", "the", "of", "É", "ünï", "a1b", "x-y", "zz", "　wide", "🙂"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for i in range(300):
        source = f"s{int(rng.integers(5)) if i % 3 else 0}"  # one source has a third of all rows, and more
        weights = rng.dirichlet(np.full(len(words), 0.3))
        rows.append((" ".join(rng.choice(words, int(rng.integers(0, 60)), p=weights)), ["en", "de", None][i % 7 % 3], source))
    return rows + [(None, "en", "blank"), ("", "en", None), ("12 34", "fr", "a"), (None, "fr", "b"), ("the of", "xx", "alone")]


def frame(spark, rows):
    return spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, n int")


def test_audit_equals_brute_force(spark):
    rows = made_up_docs()
    got = source_divergence(frame(spark, rows), min_docs=10, top=4).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == slow_audit(rows, 10, 4)


def test_slices_and_flushes_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_CELLS", 20)
    monkeypatch.setattr(divergence, "FLUSH_TERMS", 10)
    rows = made_up_docs() * 2
    assert {tuple(r) for r in source_divergence(frame(spark, rows), min_docs=5, top=50).collect()} == slow_audit(rows, 5, 50)


def test_counts_beyond_64_bits_stay_exact():
    ends, shares = divergence._column(np.array([10**13, 10**13, 3]), np.array([2, 5, 6]), 5 * 10**13 + 3, 6)
    assert ends.tolist() == [5, 6]
    assert shares.tolist() == [1 + 10**9 * (n + 5) // (5 * 10**13 + 33) for n in (10**13, 3)]


def test_long_text_and_empty_table(spark):
    docs = frame(spark, [("word " * 400_000, "en", "a"), ("word other", "en", "b")])
    assert {tuple(r) for r in source_divergence(docs, min_docs=1).collect()} == slow_audit([("word " * 400_000, "en", "a"), ("word other", "en", "b")], 1, 50)
    assert source_divergence(docs.limit(0)).count() == 0
