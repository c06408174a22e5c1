"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths, which is what attention within documents costs).  Pieces are placed from the
longest to the shortest, each into the open sequence that it fits best: the one with the
smallest weighted norm of what would be left of the capacities, or the smallest weighted
dot product of the piece's needs with what is left.

Pieces are dealt at random into groups of bounded size, and each group is packed by one
task.  A group leaves about one sequence partly filled, so with thousands of pieces to a
group the total is close to that of packing all of them together.
"""

from __future__ import annotations

import math
import os
import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from palate.llm.store import stored
from palate.llm.words import slices
from palate.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
GROUP_PIECES = 16384
KNOWN_WORDS = 1_000_000  # that a task remembers the ids of, at most
LONG_WORD = 1 << 16  # bytes of a word too long to be remembered
RESIDUAL_NORM, DOT_PRODUCT = "residual norm", "dot product"


class Capacities(NamedTuple):
    """What one sequence can hold."""
    tokens: int
    documents: int
    attention: int

    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.attention))


class WordEncoder:
    """Token ids of texts under a vocabulary whose tokens never span white space.

    Words are looked up, and only those not seen before are encoded."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[bytes, bytes] = {}

    def _encode_new(self, words: list[bytes]) -> None:
        """Encodes `words` as one text, which takes half the time of one call for each."""
        lines = [word.decode("utf-8", "replace") for word in words]
        starts = np.cumsum([0] + [len(line) + 1 for line in lines])
        found = self.tokenizer.encode("\n".join(lines), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        at = 4 * np.searchsorted(np.array([start for start, _ in found.offsets]), starts)
        self.known.update((word, ids[a:b]) for word, a, b in zip(words, at[:-1].tolist(), at[1:].tolist()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and the number of each text's.  A null text has none."""
        words = pc.ascii_split_whitespace(texts)
        found = words.flatten().dictionary_encode()
        different = found.dictionary.cast(pa.binary()).to_pylist()
        if new := [word for word in different if word not in self.known]:
            self._encode_new(new)
        each = [self.known[word] for word in different]
        if len(self.known) > KNOWN_WORDS or max(map(len, new), default=0) > LONG_WORD:
            self.known = {}
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        firsts = np.cumsum(sizes) - sizes
        word = found.indices.to_numpy()
        counts = sizes[word]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = np.frombuffer(b"".join(each), "<u4")[np.repeat(firsts[word] - ends[:-1], counts) + np.arange(ends[-1])]
        in_text = pc.fill_null(pc.list_value_length(words), 0).to_numpy()
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(in_text)])])


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder per worker process, kept from task to task."""
    return WordEncoder(vocabulary)


def _cut_batches(vocabulary: str, longest: int, end_id: int, with_ids: bool):
    def run(batches):
        encoder = _encoder(vocabulary)
        for batch in batches:
            for first, last in slices(batch["text"]):
                texts = batch["text"].slice(first, last - first).cast(pa.string(), safe=False)
                ids, lengths = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), np.uint32(end_id))
                lengths += 1
                pieces = -(-lengths // longest)
                number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(np.repeat(lengths, pieces) - number * longest, longest)
                ends = np.cumsum(length)
                crcs = [zlib.crc32(ids[end - n:end]) for end, n in zip(ends.tolist(), length.tolist())]
                columns = {"doc_id": batch["doc_id"].take(pa.array(np.repeat(np.arange(first, last), pieces))),
                           "piece": pa.array(number.astype(np.int32)), "start": pa.array(number * longest),
                           "length": pa.array(length), "ids_crc32": pa.array(crcs, pa.int64())}
                if with_ids:
                    offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                    columns["ids"] = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)
    return run


def cut_documents(docs: DataFrame, longest: int, vocabulary: str | None = None, end_id: int = 0, with_ids: bool = False,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token pieces of every whole text: `doc_id, piece, start, length, ids_crc32`.

    A document is its token ids, then `end_id`; a null or empty text has only that.  One of
    more than `longest` ids is cut into pieces of that length, the last one shorter.
    `with_ids` adds the `ids` themselves.  `vocabulary` is a tokenizer file, by default the
    word vocabulary in the folder that `TOKENIZER_DIR` names; it is read here and sent to the
    tasks (a few MB)."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        run = _cut_batches(file.read(), longest, end_id, with_ids)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacities: Capacities, weights: tuple[float, float, float],
             score: str = RESIDUAL_NORM) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; ties go to the sequence opened first."""
    full = np.array(capacities, np.int64)
    scale = np.array(weights) / full.astype(float) ** 2
    left = np.zeros((3, 1024), np.int64)  # of each open sequence
    names = np.zeros(1024, np.int64)
    n_open = n_sequences = 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = np.array([lengths[i], 1, lengths[i] ** 2])
        rest = left[:, :n_open] - need[:, None]
        fits = np.flatnonzero((rest >= 0).all(axis=0))
        if len(fits):
            rest = rest[:, fits].astype(float)
            costs = scale @ rest ** 2 if score == RESIDUAL_NORM else (scale * need) @ rest
            at = fits[costs.argmin()]
        else:
            if n_open == left.shape[1]:
                left, names = np.hstack([left, np.zeros_like(left)]), np.concatenate([names, names])
            at, n_open = n_open, n_open + 1
            left[:, at], names[at] = full, n_sequences
            n_sequences += 1
        sequence[i], offset[i] = names[at], full[0] - left[0, at]
        left[:, at] -= need
        if (left[:, at] <= 0).any():  # nothing more fits: close it, keeping the others in order
            left[:, at:n_open - 1], names[at:n_open - 1] = left[:, at + 1:n_open].copy(), names[at + 1:n_open].copy()
            n_open -= 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacities: Capacities, weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3),
                score: str = RESIDUAL_NORM, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, in place of columns of those names.

    No sequence exceeds any of the capacities; offsets run from 0 without gaps.  Each row is
    a piece of its own, repeated rows too.  `length` must be at least 1 and at most
    `capacities.longest_piece()`.  `weights` are those of tokens, documents and attention."""
    dealt = stored(pieces.drop("sequence_id", "offset").withColumn("__draw", F.xxhash64(F.monotonically_increasing_id())), "pieces")
    n_groups = max(1, -(-dealt.count() // group_pieces))

    def pack(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit(group["length"].to_numpy(), capacities, weights, score)
        number = group["__draw"][0].as_py()
        return group.drop_columns("__draw").append_column("sequence_id", pa.array(sequence + (number << 32))).append_column("offset", pa.array(offset))

    out = dealt.drop("__draw").schema.add("sequence_id", "long").add("offset", "long")
    return dealt.withColumn("__draw", F.pmod("__draw", F.lit(n_groups))).groupBy("__draw").applyInArrow(pack, out)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces with `ids`: `sequence_id, ids, doc_ids`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every stored document goes in sequences of 2,048 tokens.  Only
    tokens are scarce: the other capacities are what such a sequence can reach."""
    capacities = Capacities(tokens=2048, documents=2048, attention=2048 ** 2)
    pieces = cut_documents(read_table(spark, folder, "documents"), capacities.longest_piece())
    return pack_pieces(pieces, capacities)
