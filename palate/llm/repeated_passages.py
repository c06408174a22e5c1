"""Removal of passages that an earlier document holds, by sorting suffixes.

A document whose whole text an earlier one has loses all of it, and needs no sorting.  For
the others, only strings of `LENGTH` bytes that can repeat do.  Every such string has an
anchor: the 20 bytes inside it with the smallest hash.  Equal strings have equal anchors, so

1. each document lists its anchors, about one for every twenty bytes, and those that
   no other document has are dropped;
2. around the others, the documents are cut into pieces, each with all strings of one
   anchor, and the pieces of an anchor meet in one task;
3. there the suffixes of the pieces are sorted, and equal starts of `LENGTH` bytes are
   charged to all documents but the one with the smallest id;
4. the ranges found are cut out of the texts.

An anchor that very many documents share is settled inside each batch first, so that a
batch sends one row or piece for it instead of one for every document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palate.llm.store import stored
from palate.llm.suffix_sort import smallest_owner, words_at
from palate.llm.words import grouped, mix
from palate.sources.tables import read_table

LENGTH = 50
ANCHOR_BYTES = 20
BATCH_BYTES = 16 << 20  # documents whose equal pieces are joined before the shuffle
BLOCK_BYTES = 1 << 20  # pieces sorted together
_KEY_BITS = 48  # of an anchor's hash; two anchors taken for one only cost a comparison
_POSITION_BITS = 26
_SLICE = 1 << (_POSITION_BITS - 1)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`keys, starts, ends`: each anchor's hash and the range of string starts it stands for."""
    parts = [_anchors(text[at:at + _SLICE + LENGTH - 1], at) for at in range(0, max(len(text) - LENGTH + 1, 1), _SLICE)]
    return tuple(np.concatenate(column) for column in zip(*parts))


def _anchors(text: bytes, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(text) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    words = words_at(np.frombuffer(text, np.uint8))
    count = len(text) - ANCHOR_BYTES + 1
    keys = np.zeros(count, np.uint64)
    for i in (0, 8, ANCHOR_BYTES - 8):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    keys = mix(keys)
    position = np.uint64((1 << _POSITION_BITS) - 1)
    best = (keys & ~position) | np.arange(len(keys), dtype=np.uint64)
    span, width = LENGTH - ANCHOR_BYTES + 1, 1
    while 2 * width <= span:
        best, width = np.minimum(best[:-width], best[width:]), 2 * width
    if span > width:
        best = np.minimum(best[:width - span], best[span - width:])
    starts = np.flatnonzero(np.diff(best, prepend=~best[:1]))
    chosen = keys[best[starts] & position] >> np.uint64(64 - _KEY_BITS)
    return chosen.view(np.int64), starts + at, np.append(starts[1:], len(best)) + at


def _anchor_batches(batches):
    """Each document's distinct anchors.  Of an anchor that several documents of a group
    share, all rows are marked `several`, and all but the first are settled: those need not
    meet the rows of other groups, so their own id in `apart` spreads them.  Rows stay in
    the order of documents, which packs best."""
    for batch in batches:
        batch = batch.filter(batch["first"].is_valid())
        ids = np.asarray(batch["id"])
        for first, texts in grouped(batch["text"].to_pylist(), BATCH_BYTES):
            keys = [np.unique(anchors(text or b"")[0]) for text in texts]
            owner = np.repeat(ids[first:first + len(texts)], [len(k) for k in keys])
            key = np.concatenate(keys)
            if not len(key):
                continue
            order = np.lexsort([owner, key])
            same = key[order[1:]] == key[order[:-1]]
            settled = np.zeros(len(key), bool)
            settled[order[1:]] = same
            several = settled.copy()
            several[order[:-1]] |= same
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(owner), pa.array(owner, mask=~settled), pa.array(several)],
                ["anchor", "id", "apart", "several"])


def _piece_batches(batches):
    """The pieces around shared anchors.  Of equal pieces in a group of documents, only the
    one with the smallest id is sent; the others are settled as ranges without a piece,
    joined where they touch."""
    for batch in batches:
        ids, shared = batch["id"].to_pylist(), batch["anchors"].to_pylist()
        for first, texts in grouped(batch["text"].to_pylist(), BATCH_BYTES):
            rows, smallest = [], {}
            for i, text in enumerate(texts, first):
                if not shared[i]:
                    continue
                keys, starts, ends = anchors(text)
                wanted = np.isin(keys, np.array(shared[i], np.int64))
                for key, start, end in zip(keys[wanted].tolist(), starts[wanted].tolist(), ends[wanted].tolist()):
                    piece = text[start:end + LENGTH - 1]
                    rows.append((key, ids[i], start, piece))
                    smallest[piece] = min(smallest.get(piece, ids[i]), ids[i])
            settled, out = [], []
            for key, owner, start, piece in rows:
                if smallest[piece] == owner:
                    out.append((owner, None, key, start, piece))
                elif settled and settled[-1][0] == owner and settled[-1][1] <= start <= settled[-1][2]:
                    settled[-1][2] = max(settled[-1][2], start + len(piece))
                else:
                    settled.append([owner, start, start + len(piece)])
            out += [(owner, end, mixed(owner, start), start, None) for owner, start, end in settled]
            columns = zip(*out) if out else [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["id", "end", "anchor", "start", "piece"])


def mixed(owner: int, start: int) -> int:
    """A key that spreads settled ranges over all tasks."""
    return (owner * 1_000_003 + start) * 0x9E3779B97F4A7C15 % (1 << 63)


def _sort_pieces(known: list[tuple], rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Ranges of `rows` (anchor, id, start, piece) that a smaller id holds, and the pieces that
    later rows of the last anchor must still be compared with."""
    classes = {}
    for row in known + rows:
        classes.setdefault(row[3], row)  # rows come by id, so this is the smallest
    firsts = list(classes.values())
    text = b"".join(row[3] for row in firsts)
    counts = np.array([len(row[3]) - LENGTH + 1 for row in firsts])
    offsets = np.cumsum([0] + [len(row[3]) for row in firsts])[:-1]
    which = np.repeat(np.arange(len(firsts)), counts)
    starts = np.arange(len(which)) + np.repeat(offsets - (np.cumsum(counts) - counts), counts)
    owners = np.array([row[1] for row in firsts])[which]
    held = smallest_owner(text, starts, owners, LENGTH) < owners
    piece_first = np.cumsum(counts) - counts
    opens, closes = held.copy(), held.copy()
    opens[1:] &= ~held[:-1] | (which[1:] != which[:-1])
    closes[:-1] &= ~held[1:] | (which[1:] != which[:-1])
    runs = {}
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
    for i, low, high in zip(which[opens].tolist(), (opens - piece_first[which[opens]]).tolist(),
                            (closes - piece_first[which[closes]]).tolist()):
        runs.setdefault(firsts[i][3], []).append((low, high + LENGTH))
    found = []
    for _, owner, start, piece in rows:
        if classes[piece][1] < owner:
            found.append((owner, start, start + len(piece)))
        elif piece in runs:
            found += [(owner, start + low, start + high) for low, high in runs[piece]]
    last, whole = rows[-1][0], {piece for piece, parts in runs.items() if parts == [(0, len(piece))]}
    return found, [row for row in firsts if row[0] == last and row[3] not in whole]


def _sort_batches(batches):
    """Takes pieces by anchor and id; a block may end inside an anchor's pieces."""
    known, rows, size = [], [], 0
    as_batch = lambda found: pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)], ["id", "start", "end"])
    for batch in batches:
        settled = []
        for anchor, owner, start, end, piece in zip(*(batch[c].to_pylist() for c in ("anchor", "id", "start", "end", "piece"))):
            if piece is None:
                settled.append((owner, start, end))
                continue
            rows.append((anchor, owner, start, piece))
            size += len(piece)
            if size >= BLOCK_BYTES:
                found, known = _sort_pieces(known, rows)
                rows, size = [], 0
                settled += found
        yield as_batch(settled)
    if rows:
        yield as_batch(_sort_pieces(known, rows)[0])


def _cut_batches(batches):
    for batch in batches:
        out = []
        for owner, text, ranges, first in zip(*(batch[c].to_pylist() for c in ("id", "text", "ranges", "first"))):
            text, kept, end, spans, last = text or b"", [], 0, 0, -1
            if owner is not None and first is None and len(text) >= LENGTH:
                ranges = [{"start": 0, "end": len(text)}]
            for r in sorted(ranges or [], key=lambda r: (r["start"], r["end"])):
                if r["start"] > last:
                    kept.append(text[end:r["start"]])
                    spans += 1
                end = last = max(end, r["end"])
            kept = b"".join([*kept, text[end:]])
            out.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds))],
                                         ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every byte covered by a string of 50 bytes that also starts in a document with a
    smaller id: `id, n_bytes, n_removed, n_spans, kept_sha256, kept` per row.

    Texts are UTF-8 bytes and `kept` what stays of them, which can cut a character; matches
    never cross documents and are judged on the input.  A null text is empty.  Rows with a
    null id stay whole and count for no other row.  Rows that share an id must share their text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    # The smallest id of each different text.
    firsts = stored(texts.where("id is not null").groupBy(F.md5("text")).agg(F.min("id").alias("id"))
                    .select("id", F.lit(True).alias("first")), "first-texts")
    # All joins with the texts are left joins, so that the texts are shuffled once for all.
    listed = texts.join(firsts, "id", "left").select("id", "text", "first").mapInArrow(
        _anchor_batches, "anchor long, id long, apart long, several boolean")
    group = Window.partitionBy("anchor", "apart")
    shared = (listed.withColumn("several", F.col("several") | (F.min("id").over(group) < F.max("id").over(group)))
              .where("several").groupBy("id").agg(F.collect_set("anchor").alias("anchors")))
    pieces = texts.join(shared, "id", "left").select("id", "text", "anchors").mapInArrow(
        _piece_batches, "id long, end long, anchor long, start long, piece binary")
    ranges = (pieces.repartition("anchor").sortWithinPartitions("anchor", "id", "start")
              .mapInArrow(_sort_batches, "id long, start long, end long")
              .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")))
    return texts.join(ranges, "id", "left").join(firsts, "id", "left").select("id", "text", "ranges", "first").mapInArrow(
        _cut_batches, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every stored document keeps once passages of earlier documents are cut."""
    return drop_repeated_passages(read_table(spark, folder, "documents")).drop("kept").withColumnRenamed("id", "doc_id")
