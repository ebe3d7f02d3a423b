import random
import re
import time
from collections import Counter

from fundscope.llm.rules import judge


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    seen, repeats = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered), failed


PLAIN = "the old mill by the river was the first of its kind and it is still in use as a home for the people of the town "


def test_counts_equal_brute_force_on_odd_rows(spark):
    texts = {1: PLAIN * 2, 2: "a b c d e f a b c d e\n x \n x \n\n\t\nx", 3: None, 4: "", 5: " \n\t ", 6: "a a a a a a a", 7: "é ü # | é\nÜ 漢字 😀", 8: "x\ty\x0bz\rq\x0c" * 9,
             9: " ".join(f"w{i % 37} v{i % 11}" for i in range(600)), 10: "one two three four five"}
    rows = [(i, t, None if i % 3 == 0 else "en", "c") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], (None, PLAIN, "xx", "c")], "doc_id long, text string, lang string, common string")
    got = judge(docs).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: tuple(r)[1:7] for r in got if r.doc_id} == {i: slow_counts(t) for i, t in texts.items()}
    assert judge(docs.limit(0)).count() == 0


def test_texts_unlike_their_language_go(spark):
    words = PLAIN.split()
    plain = [" ".join(words[(i + k * (i % 7 + 1)) % len(words)] + (f"{k}" if k % 9 == 0 else "") for k in range(80)) for i in range(60)]
    strange = [" ".join(f"{i}#{k}|$" for k in range(80)) for i in range(3)]  # made-up junk
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(plain + strange)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in judge(docs).collect() if not r.base_failed}
    assert all(kept[i] == (i < 60) for i in kept) and {60, 61, 62} <= set(kept)


def test_small_languages_have_their_own_reference(spark):
    schema = "doc_id long, text string, lang string"
    mixed = lambda words, i: " ".join(random.Random(i).choices(words, k=80))
    small = [(i, mixed("ja se on ei oli kun mutta vanha mylly joen rannalla kaupungin vieressä aina niin kuin ennen".split(), i), "fi") for i in range(30)]
    small.append((30, " ".join(f"sana{k}" for k in range(80)), "fi"))  # made-up junk: none of the language's common words
    large = [(1000 + i, " ".join([mixed(PLAIN.split(), i)] * 40), "en") for i in range(100)]
    columns = ("doc_id", "kept", "character_distance", "word_distance")
    alone = {r.doc_id: r for r in judge(spark.createDataFrame(small, schema)).select(*columns).collect()}
    among = {r.doc_id: r for r in judge(spark.createDataFrame(small + large, schema)).select(*columns).collect()}
    assert all(among[i] == alone[i] for i in range(31)) and [i for i in range(31) if not among[i].kept] == [30]


def test_texts_without_a_language_are_compared_with_all(spark):
    words = PLAIN.split() * 4
    docs = spark.createDataFrame([(i, " ".join(words), "en") for i in range(30)] + [(30, " ".join(words), None), (31, "x9 " * 100, None)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in judge(docs).collect()}
    assert rows[30].word_distance < 0.1 < 0.4 < rows[31].word_distance and rows[30].character_distance < 0.1


def test_long_texts_take_linear_time(spark):
    text = " ".join(f"word{i % 50_000}" for i in range(200_000))
    began = time.time()
    row = judge(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string")).first()
    assert row.n_repeat_words == 200_000 and time.time() - began < 60
