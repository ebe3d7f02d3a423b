import hashlib
import re

import numpy as np
import pytest

from fundscope.llm.infill import BoundarySet, fill_in_middle, line_ends, original_text


def slow_infill(doc_id, text, rate=100, spm=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    spm = h4 % 100 < spm
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), out


def made_up_texts():
    rng = np.random.default_rng(5)
    texts = ["", None, "\n", "\n\n\n", "one line", "a\nb", "a\r\nb\n", "has <S> in it\nx", "x<\nP>\n<", "ünï\n🙂🙂\nçode same line\n"]
    return texts + ["".join(rng.choice(list("ab é\n\n"), int(rng.integers(1, 300)))) for _ in range(120)]


@pytest.mark.parametrize(("rate", "spm"), [(100, 50), (30, 0), (100, 100)])
def test_examples_equal_brute_force_and_give_the_text_back(spark, rate, spm):
    texts = [*enumerate(made_up_texts()), (None, "no\nid"), (3, "same\nid\n")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, form string")
    made = fill_in_middle(docs, rate=rate, spm=spm)
    assert made.columns == ["doc_id", "text", "n_lines", "form", "prefix_chars", "middle_chars"]
    got = made.withColumn("back", original_text(made["text"].cast("binary"), "form").cast("string")).collect()
    want = sorted(((i, *slow_infill(i, t, rate, spm), t or "") for i, t in texts), key=str)
    assert sorted(((r.doc_id, r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.text, r.back) for r in got), key=str) == want
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.0001, 0.02, 0.5, 0.999, 1.0])
def test_every_container_selects_by_rank(share):
    rng = np.random.default_rng(6)
    offsets = np.flatnonzero(rng.random(200_000) < share)
    offsets = offsets[(offsets < 65536) | (offsets >= 131072)]  # one container is missing
    found = BoundarySet(offsets)
    assert len(found) == len(offsets)
    ranks = range(0, len(offsets), max(1, len(offsets) // 500))
    assert [found.select(r) for r in ranks] == offsets[list(ranks)].tolist()


def test_containers_take_the_smallest_form():
    kinds = [type(BoundarySet(np.array(x)).containers[0]).__name__ for x in ([1, 5, 9], range(500), range(0, 60000, 2))]
    assert kinds == ["_Array", "_Runs", "_Bitmap"]


def test_very_long_text_and_bytes_that_are_not_text(spark):
    text = "0123456789\n" * 300_000 + "end"
    assert len(line_ends(text.encode())) == 300_001
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string").union(spark.sql("select 2L, cast(x'61FF0A62' as string)"))
    rows = fill_in_middle(docs).selectExpr("*", "hex(cast(text as binary)) as raw").collect()
    assert (rows[0].n_lines, rows[0].form, rows[0].prefix_chars, rows[0].middle_chars, rows[0].text) == slow_infill(1, text)
    assert rows[1].n_lines == 2 and "61FF0A" in rows[1].raw
