import time

from fundscope.llm.lines import remove_repeated_lines


def slow_dedup(texts, size=3):
    """Windows in document order; a window seen before loses its lines."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        filled = [k for k, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for at in range(len(filled) - size + 1):
            window = tuple(lines[k].strip(" ") for k in filled[at : at + size])
            if window in seen:
                gone |= set(filled[at : at + size])
            seen.add(window)
        out[i] = (text if not gone else "\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone))
    return out


def test_equal_to_brute_force_on_odd_rows(spark):
    texts = {1: "a\nb\nc\nd\ne", 2: "x\n b \n\nc\nd\ny", 3: "a\nb\nc\nd\ne", 4: "r\nr\nr\nr\nr", 5: None, 6: "", 7: "a\nb", 8: "b\nc\nd\nq\nb\nc\nd", 9: "\n\n\n\n"}
    rows = [(i, "k", t, 5) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[2], (None, "k", "a\nb\nc", 5)], "doc_id long, lines string, text string, n_removed int")
    out = remove_repeated_lines(docs)
    assert out.columns == ["doc_id", "lines", "text", "n_lines", "n_removed"]
    got = out.collect()
    assert len(got) == len(rows) + 2 and all(r.lines == "k" for r in got)
    assert {r.doc_id: (r.text, r.n_removed) for r in got if r.doc_id} == slow_dedup(texts)
    assert [r.text for r in got if r.doc_id is None] == ["a\nb\nc"]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_do_not_mix(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc\n1"), (1, "z\nz\ny\nx"), (2, "a\nb\nc\n2")], "doc_id long, text string")
    assert {r.text for r in remove_repeated_lines(docs).collect()} == {"a\nb\nc\n1", "z\nz\ny\nx", "2"}


def test_long_texts_take_linear_time(spark):
    text = "\n".join(f"line {i}" for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, text + "\nlast")], "doc_id long, text string")
    began = time.time()
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {1: text, 2: "last"}
    assert time.time() - began < 60
