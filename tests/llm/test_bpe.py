import hashlib
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundscope.llm.bpe import WordBpe, bpe_round_trip, default_tokenizer, encode_and_decode, encode_documents
from fundscope.llm.lexicon import compile_words, numbers


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


ODD = ["", "It's the cat's ΣΑΣ, isn't it? I'LL we've'd", "a<|endoftext|>b <|startoftext|><|endoftext", "İstanbul ﬁne é Å naïve 漢字かな 😀👍🏽",
       "x\x00y \x1c\x1f    tab\tnl\n\r\x0b", "12345 ½ ² ٣ 3.14 $$$###", "q" * 5000, "﻿​''''s", "don''t 's'S", "aͅᾼ ǅ Ω"]


def test_words_equal_the_library(library):
    rules = WordBpe(default_tokenizer())
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("abcde'st 1é.\n<|Σß") for _ in range(200)) for _ in range(50)]
    for text in texts:
        ids, counts = rules.merge(rules.words(text))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids and counts.sum() == len(ids), text


def test_lexicon_numbers_words_in_order():
    rng = random.Random(2)
    words = sorted({bytes(rng.choice(b"abcing") for _ in range(rng.randint(1, 9))) for _ in range(3000)})
    automaton = compile_words(words)
    assert numbers(automaton, words).tolist() == list(range(len(words)))
    others = [b"", b"zzz", b"a" * 50, words[5] + b"\x00", words[7] + b"q"]
    assert numbers(automaton, others).tolist() == [-1] * 5
    assert len(automaton["final"]) < sum(map(len, words)) / 4
    assert numbers(compile_words([]), words[:3]).tolist() == [-1] * 3


def test_documents_equal_the_library(spark, small_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        want[i] = (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert {r[0]: tuple(r)[1:] for r in bpe_round_trip(spark, small_dir).collect()} == want


def test_odd_rows(spark, library):
    docs = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(ODD)), (None, None, None), (1, ODD[1], "x")], "doc_id long, text string, ids string")
    for r in encode_documents(docs, default_tokenizer()).collect():
        assert r.ids in ("x", None) and r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
    rows = encode_and_decode(docs, default_tokenizer()).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        assert r.token_ids == library.encode("" if r.doc_id is None else ODD[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == library.decode(r.token_ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_bytes_that_are_not_utf8(spark, library):
    """A made-up row with a stray byte FF, which is read as the replacement character."""
    docs = spark.createDataFrame([(1, b"caf\xff the end")], "doc_id long, text binary").withColumn("text", F.col("text").cast("string"))
    want = library.encode("caf\ufffd the end", add_special_tokens=False).ids
    assert encode_documents(docs, default_tokenizer()).select("token_ids").first()[0] == want
    assert encode_and_decode(docs, default_tokenizer()).first().token_ids == want
