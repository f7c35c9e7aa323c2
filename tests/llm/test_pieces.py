"""Piece ids against the SentencePiece library."""

import os
import random

import pytest
import sentencepiece

from crawlkit.llm.pieces import encode_pieces


def odd_texts() -> list[str]:
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz  ETAOIN.,;:-'\"0123456789éüßñçЖяλ漢字かな🙂\n\t"
    words = "the quick tokeniser isn't splitting unbelievably long compound words, Straßenbahnhaltestelle or déjà vu".split()
    made = ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(150)]
    made += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return [*made, "a", " ", "  two  spaces  ", "x" * 3000, "́", "é", "👩‍👩‍👧", "ab" * 5000, "Hello world " * 2000]


def test_ids_equal_those_of_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = odd_texts()
    got = encode_pieces(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.pieces for r in got} == {i: library.encode(x) for i, x in enumerate(texts)}
    assert all(r.restored and r.n_pieces == len(r.pieces) for r in got)


def test_null_empty_and_repeated_rows(spark):
    rows = [(1, None, "own"), (2, "", "own"), (3, "same text", None), (3, "same text", None), (None, "same text", "x")]
    got = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, pieces string")).collect()
    assert len(got) == 5 and [r.n_pieces for r in got if r.doc_id in (1, 2)] == [0, 0]
    assert len({tuple(r.pieces) for r in got if r.n_pieces}) == 1
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_missing_model_is_named(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        encode_pieces(spark.createDataFrame([(1, "x")], "doc_id long, text string"))
