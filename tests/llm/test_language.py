import math
import os
import re
import zlib
from collections import Counter

import numpy as np

from fundscope.llm import language
from fundscope.llm.eliasfano import encode, find, get


def test_coded_numbers_are_found():
    rng = np.random.default_rng(1)
    for count, top in ((0, 1), (1, 1), (5, 9), (1000, 1200), (1000, (1 << 64) - 1), (5000, 1 << 40)):
        dense = np.arange(1 << 33, (1 << 33) + 4 * (count > 1000) * count, dtype=np.uint64)
        values = np.unique(np.r_[rng.integers(0, top, count, np.uint64), dense])
        asked = np.r_[values, values + np.uint64(1), np.array([0, 1, (1 << 64) - 1], np.uint64)]
        place = {v: i for i, v in enumerate(values.tolist())}
        assert find(encode(values), asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_coded_numbers_come_back():
    rng = np.random.default_rng(2)
    for count, top in ((1, 1), (7, 3), (3000, 900), (3000, 1 << 50)):  # repeats included
        values = np.sort(rng.integers(0, top, count, np.uint64))
        assert get(encode(values), np.arange(count)).tolist() == values.tolist()


def test_pairs_are_searched_among_the_successors_of_their_word():
    rng = np.random.default_rng(3)
    pairs = {(int(u), int(w)) for u, w in rng.integers(0, 60, (900, 2)) if u % 7} | {(0, 0), (59, 59)}  # some words have no successor
    before, after = np.array(sorted((u + 100, w) for u, w in pairs)).T
    place = {(u, w): i for i, (u, w) in enumerate(zip(before.tolist(), after.tolist()))}
    asked = np.array([(u, w) for u in range(95, 170) for w in range(62)])
    found = language._find_successors(language._successor_arrays(before, after), *asked.T)
    assert found.tolist() == [place.get(tuple(pair), -1) for pair in asked.tolist()]


def tokens(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return ["".join(c.lower() if c < "\x80" else c for c in w) for w in words] + [None]


def slow_scores(train, texts, prior):
    """The same smoothing over plain counters."""
    word, pair = Counter(), Counter()
    for text in train:
        seen = tokens(text)
        word.update(seen)
        pair.update(zip([None, *seen], seen))
    total, kinds = sum(word.values()), len(word)
    once, twice = (sum(c == k for c in word.values()) for k in (1, 2))
    discount = min(0.99, max(0.01, once / max(1, once + 2 * twice)))
    unseen = discount * kinds / total / max(1, once**2 / (2 * max(1, twice)))
    own = lambda w: (word[w] - discount) / total if word[w] else unseen
    out = []
    for text in texts:
        seen = tokens(text)
        base = sum(math.log10((word[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in seen)
        score = sum(math.log10((pair[u, w] + prior * own(w)) / (word[u] + prior)) for u, w in zip([None, *seen], seen))
        out.append((len(seen), sum(word[w] > 0 for w in seen), base, score))
    return out


def test_scores_equal_plain_counts_on_odd_rows(spark, monkeypatch):
    for name in ("PIECE_WORDS", "PIECE_TOKENS"):
        monkeypatch.setattr(language, name, 40)
    train = ["The cat sat on the mat", "the CAT ran\n\nto  the É mat", None, "", " \t", "a b a b a b " * 20, "the cat sat on the mat"]
    train += [f"word{i} and word{i % 7} or word{i % 3}" for i in range(60)]
    texts = [*train, "unheard of cat sat", "É", "mat the on sat cat the"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "the cat", "x")], "doc_id long, text string, score string")
    model = language.train(docs.where(f"doc_id < {len(train)}").repartition(3))
    rows = {r.doc_id: tuple(r)[1:] for r in language.score_texts(docs, model).collect()}
    assert len(rows) == len(texts) + 1
    for i, want in enumerate(slow_scores(train, texts, language.PRIOR)):
        assert rows[i][:2] == want[:2] and np.allclose(rows[i][2:], want[2:], rtol=1e-3), texts[i]
    nothing = language.train(docs.limit(0))
    assert nothing.tokens == 0 and language.score_texts(docs, nothing).count() == len(rows)


def test_held_out_texts_are_likelier_than_by_words_alone(spark, data_root):
    rows = language.language_scores(spark, os.path.join(data_root, "sf0.01")).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) and all(r.score < 0 for r in rows)
