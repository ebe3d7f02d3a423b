import random

import numpy as np

from fundscope.llm import decontaminate
from fundscope.llm.decontaminate import benchmark_leaks, drop_leaks, tiled_words


def slow_tiles(item, doc, least):
    """The textbook form: search all pairs of places for the longest unmarked match, mark it, repeat."""
    used_i, used_d, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and i + n not in used_i and d + n not in used_d:
                    n += 1
                if n > best[0]:
                    best = (n, i, d)
        n, i, d = best
        if n < least:
            return covered
        used_i |= set(range(i, i + n))
        used_d |= set(range(d, d + n))
        covered += n


def test_tiles_equal_brute_force():
    rng = random.Random(3)
    for _ in range(150):
        item = [rng.randint(1, 6) for _ in range(rng.randint(3, 25))]
        doc = [rng.randint(1, 6) for _ in range(10)] + item[len(item) // 2 :] + [9] + item[: len(item) // 2] + item[3:9]
        assert tiled_words(item, doc, 3) == slow_tiles(item, doc, 3)


ITEM = "Which of the seven rivers runs north, past the old mill and the market town?"


def docs_and_items(spark):
    first, second = ITEM.split(",")
    rows = [(1, f"Intro.\n{ITEM} Outro."), (2, f"{second} and so on; {first.upper()} more"), (3, "nothing to see in this text at all"),
            (4, None), (5, ""), (None, ITEM), (6, f"{first} only"), (6, "x " * 5000 + ITEM), (7, f"{ITEM} {ITEM}")]
    docs = spark.createDataFrame([(*r, "c") for r in rows], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(10, ITEM), (10, ITEM), (11, None), (12, ""), (13, "seven rivers"), (None, "another item of six words here")], "item_id long, text string")
    return docs, items


def test_leaks_and_odd_rows(spark, monkeypatch):
    docs, items = docs_and_items(spark)
    want = [(None, 10, 15, 15), (1, 10, 15, 15), (2, 10, 15, 15), (6, 10, 15, 15), (7, 10, 15, 15)]
    want += [(i, 13, 2, 2) for i in (None, 1, 2, 6, 6, 7)]  # too short for a tile, but there as a whole
    for block in (decontaminate.BLOCK_BYTES, 40):  # one pass over the documents, then several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        assert sorted(map(tuple, benchmark_leaks(docs, items).collect()), key=str) == sorted(want, key=str)
        kept = drop_leaks(docs, items)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]
    assert drop_leaks(docs, items.limit(0)).count() == 9
    assert benchmark_leaks(docs.limit(0), items).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    texts = [(1, "It was the Seven rivers, again."), (2, "seven of the rivers"), (3, "他说：今天天气很好我们去公园散步吧。然后"), (4, "今天天气不好"), (5, "วันนี้อากาศดีมาก ok")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = [(1, "seven rivers again"), (2, "今天天气很好，我们去公园散步吧"), (3, "อากาศดี"), (4, "天气")]
    got = {tuple(r)[:2] for r in benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(1, 1), (3, 2), (3, 4), (4, 4), (5, 3)}


def test_items_of_one_template_are_told_apart():
    # made-up benchmark items that share most phrases but not enough of them
    rng = np.random.default_rng(4)
    phrase = "which of the following is the best answer to"
    items = [(i, f"{phrase} " + " ".join(f"w{x}" for x in rng.integers(0, 5000, 14))) for i in range(3000)]
    index = decontaminate.ItemIndex(items)
    texts = [phrase, f"so {phrase} this {phrase}", f"{items[7][1]} and {items[2900][1]}", items[5][1].replace(phrase, "") + phrase]
    number = {}
    numbered = lambda text: [number.setdefault(w, len(number) + 1) for w in decontaminate.split_words(text.encode())]
    for text in texts:
        doc, want = numbered(text), {}
        for item_id, item in items:
            words = numbered(item)
            if (n := decontaminate.tiled_words(words, doc)) >= 0.8 * len(words):
                want[item_id] = n
        assert {m["item_id"]: m["n_matched"] for m in index.matches(text.encode(), 0.8)} == want
