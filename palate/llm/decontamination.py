"""Search for short test items inside long documents.

Test items are grouped by size.  For the items of up to S shingles, every document is cut
into overlapping windows of 1.5 S shingles, a window every S / 2, so an item that stands in
a document fills a good part of one window and shares MinHash minima with it, however long
the document is.  Window minima come from the minima of half-size blocks, so each shingle is
ranked once for all sizes.  A shared minimum makes a candidate; the share of the item's
shingles found in the document decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.words import MinHasher, grouped, shingle_hashes
from palate.sources.tables import read_table

MINIMA = 48  # an item found at the threshold shares none of them once in a million times
SMALLEST = 8
ITEMS_PER_SCAN = 20_000  # test items held in memory by one scan of the documents


class ItemIndex:
    """Minima and shingle sets of a block of test items, by size class."""

    def __init__(self, items: list[tuple[int, bytes]], width: int):
        self.hasher = MinHasher(MINIMA)
        self.ids, self.sets, by_size = [], [], {}
        hashes, at = shingle_hashes([text for _, text in items], width)
        for (item_id, _), start, end in zip(items, at[:-1], at[1:]):
            if end > start:
                size = max(SMALLEST, 1 << int(end - start - 1).bit_length())
                by_size.setdefault(size, []).append(len(self.ids))
                self.ids.append(item_id)
                self.sets.append(np.unique(hashes[start:end]))
        self.classes = []
        for size, members in sorted(by_size.items()):
            minima = np.array([self.hasher.minima(self.sets[i]) for i in members])
            known = np.zeros((MINIMA, 1 << 16), bool)
            known[np.arange(MINIMA), minima >> 16] = True
            self.classes.append((size, np.array(members), minima, known))

    def _candidates(self, minima: np.ndarray, members: np.ndarray, known: np.ndarray,
                    windows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a window and an item that share a minimum."""
        at, order = np.nonzero(known[np.arange(MINIMA), windows >> 16])
        for column in np.unique(order):
            rows = at[order == column]
            values = windows[rows, column]
            sort = np.argsort(minima[:, column], kind="stable")
            first = np.searchsorted(minima[sort, column], values, "left")
            last = np.searchsorted(minima[sort, column], values, "right")
            for row, a, b in zip(rows, first, last):
                for i in sort[a:b]:
                    yield int(row), int(members[i])

    def search(self, texts: list, width: int, percent: int) -> Iterator[tuple[int, int, int, int]]:
        """`text index, item id, shared shingles, item shingles` of each item found."""
        hashes, at = shingle_hashes(texts, width)
        if not len(hashes):
            return
        blocks = np.concatenate([self.hasher.ranks(hashes[i:i + 4096]).reshape(-1, 4, MINIMA).min(axis=1)
                                 for i in range(0, len(hashes) - 4095, 4096)] or [np.empty((0, MINIMA), np.uint32)])
        rest = hashes[len(blocks) * 4:]
        if len(rest):
            padded = np.concatenate([rest, np.repeat(rest[-1:], -len(rest) % 4)])
            blocks = np.concatenate([blocks, self.hasher.ranks(padded).reshape(-1, 4, MINIMA).min(axis=1)])
        found, block = set(), 4
        for size, members, minima, known in self.classes:
            while block < size // 2:
                if len(blocks) % 2:
                    blocks = np.concatenate([blocks, blocks[-1:]])
                blocks, block = np.minimum(blocks[::2], blocks[1::2]), block * 2
            windows = blocks.copy()
            for step in (1, 2):
                np.minimum(windows[:-step], blocks[step:], out=windows[:-step])
            for window, item in self._candidates(minima, members, known, windows):
                start = window * block
                first = np.searchsorted(at, start, "right") - 1
                last = np.searchsorted(at, start + 3 * block, "left")
                found.update((text, item) for text in range(first, min(last, len(texts))))
        for text, item in sorted(found):
            wanted = self.sets[item]
            shared = int(np.isin(wanted, hashes[at[text]:at[text + 1]]).sum())
            if 100 * shared >= percent * len(wanted):
                yield text, self.ids[item], shared, len(wanted)


def _search_batches(index: ItemIndex, width: int, percent: int):
    def run(batches):
        for batch in batches:
            ids, rows = batch["id"], []
            for start, texts in grouped(batch["text"].to_pylist()):
                rows += [(start + text, *found) for text, *found in index.search(texts, width, percent)]
            at, *columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(at, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "item_id", "n_shared", "n_shingles"])
    return run


def find_test_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Every pair of a document and a test item of whose distinct `width`-word shingles the
    document holds at least `percent` hundredths: `doc_id, item_id, n_shared, n_shingles`.

    Items are read in blocks of `ITEMS_PER_SCAN`, and each block scans all documents without
    a shuffle.  A text of fewer than `width` words is a single shingle, found only where it
    is a whole document.  Null texts, and texts without words, match nothing.  Repeated rows
    give repeated pairs; no other columns are read.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = items.select(F.col(item_id_col).cast("long"), F.col(item_text_col).cast("binary")).toLocalIterator()
    found = None
    while block := [(item, bytes(text or b"")) for item, text in islice(rows, ITEMS_PER_SCAN)]:
        part = source.mapInArrow(_search_batches(ItemIndex(block, width), width, percent),
                                 "doc_id long, item_id long, n_shared long, n_shingles long")
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, n_shared long, n_shingles long")
    return found


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document that holds a benchmark item, with the item."""
    found = find_test_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
