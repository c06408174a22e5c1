"""License scan: exact license names, and short notices found despite small edits.

A notice with at most k edits, cut into k + 1 pieces, keeps at least one piece unchanged.
So the pieces are searched as plain strings, and only around a hit does the regular
expression library match the whole notice with a bounded number of errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.sources.tables import read_table

# Names that label a text wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening sentences of common short notices, in words as the scan sees them.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "released under the mit license": "mit",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
}
# Words that tell a license from similar ones, and so must stand in its notice without edits.
TELLING_WORDS = {
    "gpl": "gnu general",
    "agpl": "affero",
    "lgpl": "lesser",
    "cc-by-nc": "by nc",
    "cc-by-sa": "by sa",
    "cc-by-nd": "by nd",
    "cc-by-nc-sa": "nc sa",
    "cc-by-nc-nd": "nc nd",
}
CHARS_PER_EDIT = 30  # a notice may hold one edit for each so many characters, at least one

# Bytes of words: digits, letters, and all bytes of characters beyond ASCII.
_TO_WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def word_text(text: bytes) -> bytes:
    """The words of a text, lower-cased, each with one space before and after it."""
    return b" " + b" ".join(text.translate(_TO_WORDS).split()) + b" "


def _places(words: bytes, phrase: bytes) -> Iterator[int]:
    """Byte positions where the words of `phrase` stand in a row."""
    at = words.find(phrase)
    while at >= 0:
        yield at
        at = words.find(phrase, at + 1)


class NoticeSearch:
    """Seeds and error-tolerant patterns of a set of notices."""

    def __init__(self, notices: dict[str, str], telling: dict[str, str]):
        self.telling = {label: f" {words} ".encode() for label, words in telling.items()}
        self.notices = []
        for notice, label in notices.items():
            edits = max(1, len(notice) // CHARS_PER_EDIT)
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            seeds = [(start, notice[start:end].encode()) for start, end in zip(cuts, cuts[1:])]
            pattern = regex.compile(b"(?b)(?:" + regex.escape(notice.encode(), special_only=True, literal_spaces=True)
                                    + b"){e<=%d}" % edits)
            self.notices.append((label, len(notice), edits, seeds, pattern))

    def spans(self, words: bytes) -> list[tuple[int, int, str, int]]:
        """`start, end, label, edits` of each notice found, as byte positions in `words`."""
        found = set()
        for label, length, edits, seeds, pattern in self.notices:
            windows = sorted({(max(0, at - offset - edits), at - offset + length + edits)
                              for offset, seed in seeds for at in _places(words, seed)})
            end = -1
            for low, high in windows:
                if high <= end:
                    continue
                match = pattern.search(words, max(low, end, 0), min(len(words), high))
                if match and self.telling.get(label, b"") in words[max(0, match.start() - 1):match.end() + 1]:
                    found.add((match.start(), match.end(), label, sum(match.fuzzy_counts)))
                    end = match.end()
        return sorted(found)


def _scan_batches(phrases: dict[str, str], notices: dict[str, str], telling: dict[str, str]):
    padded = [(b" " + phrase.encode() + b" ", label) for phrase, label in phrases.items()]

    def run(batches):
        search = NoticeSearch(notices, telling)
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                words = word_text(text or b"")
                spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
                word_at = lambda position: int(np.searchsorted(spaces, position))
                exact = [(word_at(at), label) for phrase, label in padded for at in _places(words, phrase)]
                spans = [{"label": label, "first_word": word_at(start + 1) - 1, "last_word": word_at(end) - 1, "edits": edits}
                         for start, end, label, edits in search.spans(words)]
                base = {label for _, label in exact}
                rows.append((
                    len(words.split()), len(exact), min(exact)[0] if exact else None, max(exact)[0] if exact else None,
                    ",".join(sorted(base)), ",".join(sorted(base | {span["label"] for span in spans})),
                    1.0 if exact else max((1 / (1 + span["edits"]) for span in spans), default=0.0), spans))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct(
                [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int64())]))]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             [part.split()[0] for part in _SCHEMA.split(", ", 8)])
    return run


_SCHEMA = ("id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double, notices array<struct<label:string,first_word:bigint,last_word:bigint,edits:bigint>>")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  telling: dict[str, str] = TELLING_WORDS) -> DataFrame:
    """One row per document: the places of license names, and the notices found.

    `n_base`, `first_word` and `last_word` count and place the exact `phrases`;  `labels`
    adds those of `notices`, whose spans (in words) and edits are in `notices`; the `telling`
    words of a label must stand in its notice as they are.  `score` is 1
    for an exact name, falls with the edits of the best notice, and is 0 without either.
    Null and empty texts have no words; each row is scanned on its own, and no other columns
    are read.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(_scan_batches(phrases, notices, telling), _SCHEMA)


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every stored document."""
    return scan_licenses(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
