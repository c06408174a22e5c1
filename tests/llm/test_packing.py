"""Packed sequences against direct tokenization and against every capacity.  All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from palate.llm import packing
from palate.llm.packing import DOT_PRODUCT, RESIDUAL_NORM, Capacities

DOCS = "doc_id long, text string, length string, sequence_id string, n_chars long"
ODD = [None, "", " \n\t ", "one", "It's 2024, isn't it?", "Ångström İstanbul  wide space", "<|endoftext|> <|startoftext|>x",
       "é" * 40 + " ́alone", "ΟΔΟΣ ΟΔΟΣ.", "日本語のテキスト 混在 text", "\U0001F37A‍\U0001F37A!!", "tab\x0bfeed\x0cend\x1cfile\x85next",
       "a" * 5000, "word " * 4000, "ẞﬁ ﬁne"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def made_texts(n, seed=3):
    draw = random.Random(seed)
    return [" ".join(draw.choice(["Malt", "hop-py", "ale,", "céleste", "12", "ÅL"]) for _ in range(draw.randrange(1, 90))) for _ in range(n)]


def test_pieces_hold_the_ids_of_whole_texts(spark, tokenizer):
    texts = ODD + made_texts(30)
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    rows = packing.cut_documents(docs, 100, with_ids=True).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        want, got = ids_of(tokenizer, text), [r for r in rows if r["doc_id"] == i]
        assert [x for r in got for x in r["ids"]] == want, repr(text)[:60]
        assert [(r["piece"], r["start"], r["length"]) for r in got] == [
            (k, k * 100, min(100, len(want) - k * 100)) for k in range(-(-len(want) // 100))]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in got)


def test_forgotten_words_are_encoded_again(tokenizer, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    encoder = packing.WordEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)).read())
    for text in ["one two three four", "four two five", "five"]:
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(tokenizer, text)[:-1]


@pytest.mark.parametrize("score", [RESIDUAL_NORM, DOT_PRODUCT])
def test_best_fit_keeps_every_capacity(score):
    lengths = np.random.default_rng(5).integers(1, 101, 3000)
    capacities = Capacities(tokens=200, documents=5, attention=17_000)
    sequence, offset = packing.best_fit(lengths, capacities, (1.0, 0.5, 0.5), score)
    used = np.stack([np.bincount(sequence, lengths), np.bincount(sequence), np.bincount(sequence, lengths ** 2)])
    assert (used.max(axis=1) <= capacities).all()
    least = max(lengths.sum() / 200, len(lengths) / 5, (lengths ** 2).sum() / 17_000)
    assert len(used[0]) <= 1.1 * least
    order = np.lexsort((offset, sequence))
    starts = np.concatenate([[True], np.diff(sequence[order]) != 0])
    assert (np.where(starts, 0, np.roll(offset[order] + lengths[order], 1)) == offset[order]).all()


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset = packing.best_fit(np.array([60, 30, 70, 40]), Capacities(100, 9, 10 ** 6), (1.0, 0.0, 0.0))
    assert sequence.tolist() == [1, 0, 0, 1] and offset.tolist() == [0, 70, 0, 60]


def test_sequences_give_back_all_documents(spark, tokenizer):
    texts = ODD + made_texts(400, seed=8) + [None, "one"]
    docs = spark.createDataFrame([(i if i % 50 else None, t, "x", "y", 1) for i, t in enumerate(texts)], DOCS).repartition(4)
    pieces = packing.cut_documents(docs, 256, with_ids=True)
    packed = packing.pack_pieces(pieces, Capacities(256, 256, 256 ** 2), group_pieces=150)
    rows = packing.sequences(packed).collect()
    want = sorted(ids_of(tokenizer, t) for t in texts)
    assert sum(len(r["ids"]) for r in rows) == sum(map(len, want)) and max(len(r["ids"]) for r in rows) <= 256
    assert len(rows) <= sum(map(len, want)) / 256 + 5
    assert sum(r["ids"].count(0) for r in rows) >= len(texts)


def test_no_documents_give_no_pieces(spark):
    pieces = packing.cut_documents(spark.createDataFrame([], DOCS), 100)
    assert packing.pack_pieces(pieces, Capacities(100, 9, 10 ** 4)).count() == 0
