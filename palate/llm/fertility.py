"""Document quality by how a public tokenizer splits the text.

Clean prose of a language gives a narrow range of characters per token, few tokens that
hold only part of a character, and a typical spread of token frequencies.  Shouted,
garbled or repeated text falls outside.  The bands come from the corpus itself: the median
of each measure over all different texts of one language and similar length, widened by a
multiple of the median distance from it.  Copies of a text count once, so that a text
copied often does not narrow the band around itself.
"""

from __future__ import annotations

import base64
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.store import stored
from palate.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary's makers split text before merging bytes into tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16  # longer texts are encoded piece by piece

BAND_WIDTH = 5.0  # median distances that a document may lie from its group's median
LEAST_SPREAD = {"chars_per_token": 0.0375, "token_entropy": 0.015}
PARTIAL_MARGIN = 0.05  # share of partial characters above the language's median
PARTIAL_TOKENS = 64  # texts of fewer tokens are not judged by that share
LEAST_TEXTS = 10  # different texts that a band can be taken from
MOST_LENGTH_CLASS = 12  # texts of 2**12 tokens or more form one length class

_MEASURES = ("chars_per_token", "partial_share", "token_entropy")
_SCHEMA = ("id long, language string, text_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, n_tokens long, " + ", ".join(f"{m} double" for m in _MEASURES))
_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"


def read_ranks(path: str) -> dict[bytes, int]:
    """A `.tiktoken` vocabulary file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _is_partial(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return True
    return False


def repeated_words(words: list) -> int:
    """How many words stand in a run of three that the text holds twice or more."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    covered = np.zeros(len(words), bool)
    at = np.flatnonzero(np.fromiter((counts[run] > 1 for run in runs), bool, len(runs)))
    for shift in range(3):
        covered[at + shift] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _measure_batches(ranks: dict[bytes, int]):
    def run(batches):
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        partial = np.zeros(max(ranks.values()) + 1, bool)
        partial[[rank for token, rank in ranks.items() if _is_partial(token)]] = True
        for batch in batches:
            rows = []
            for raw in batch["text"].to_pylist():
                raw = raw or b""
                text, words = raw.decode("utf-8", "replace"), raw.split()
                tokens = np.array([t for i in range(0, len(text), PIECE_CHARS)
                                   for t in encoding.encode_ordinary(text[i:i + PIECE_CHARS])], np.int64)
                n = len(tokens)
                shares = np.unique(tokens, return_counts=True)[1] / max(n, 1)
                rows.append((
                    len(words), len(text) - len(raw) + len(raw.translate(None, _SPACES)),
                    len(raw) - len(raw.translate(None, _SYMBOLS)), repeated_lines(raw), repeated_words(words), n,
                    len(text) / n if n else None, float(partial[tokens].mean()) if n else None,
                    float(-(shares * np.log2(shares)).sum() / np.log2(n)) if n > 1 else None))
            columns = zip(*rows) if rows else [[]] * 9
            kinds = [pa.int64()] * 6 + [pa.float64()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["language"], batch["text_key"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                [part.split()[0] for part in _SCHEMA.split(", ")])
    return run


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
            vocabulary: str | None = None) -> DataFrame:
    """Word, line and token measures of every whole text.

    `vocabulary` is a `.tiktoken` file; by default the multilingual one in the folder that
    `TOKENIZER_DIR` names.  It is read once here and sent to the tasks (under 1 MB)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(language_col).cast("string").alias("language"),
                         F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(_measure_batches(read_ranks(path)), _SCHEMA)


def _bands(measures: DataFrame, groups: list[str]) -> DataFrame:
    """Size, median and spread of each measure by `groups`, one row each."""
    medians = measures.groupBy(groups).agg(
        *[F.percentile_approx(m, 0.5, 1000).alias(f"{m}_mid") for m in LEAST_SPREAD])
    return _same_group(measures, medians, groups).groupBy(groups).agg(
        F.count(F.lit(1)).alias("n_texts"), *[F.first(f"{m}_mid").alias(f"{m}_mid") for m in LEAST_SPREAD],
        *[F.greatest(F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_mid")), 0.5, 1000), F.lit(least)).alias(f"{m}_spread")
          for m, least in LEAST_SPREAD.items()])


def _usable_bands(texts: DataFrame) -> DataFrame:
    """The bands of every language and length class.

    A class of few texts says little about what is usual: it takes the bands of its whole
    language, and a language of few texts those of all."""
    edges = [f"{m}_{edge}" for m in LEAST_SPREAD for edge in ("mid", "spread")]
    wider = lambda groups, name: _bands(texts, groups).select(*groups, F.struct("n_texts", *edges).alias(name))
    bands = _same_group(wider(["language", "length_class"], "own"), wider(["language"], "language_wide"), ["language"])
    bands = _same_group(bands, wider([], "overall"), [])
    chosen = (F.when(F.col("own.n_texts") >= LEAST_TEXTS, F.col("own"))
              .when(F.col("language_wide.n_texts") >= LEAST_TEXTS, F.col("language_wide")).otherwise(F.col("overall")))
    return stored(bands.select("language", "length_class", chosen.alias("band")).select("language", "length_class", *[F.col(f"band.{e}").alias(e) for e in edges]), "bands")


def _same_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Adds the columns of `groups` to each row; null keys form a group of their own."""
    groups = groups.withColumnsRenamed({k: f"group_{k}" for k in keys})
    if not keys:
        return rows.join(F.broadcast(groups))  # one row
    same = [F.col(k).eqNullSafe(F.col(f"group_{k}")) for k in keys]
    return rows.join(groups, same, "left").drop(*[f"group_{k}" for k in keys])


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
          vocabulary: str | None = None, min_words: int = 50, most_repeated_percent: int = 50) -> DataFrame:
    """One row per document with its measures and verdict.

    `base_failed`: fewer than `min_words` words, or more than `most_repeated_percent`
    percent of them in repeated runs of three.  `kept`: passed that, and every token
    measure lies within its band.  Null and empty texts have no words and fail; a null
    language is a language of its own; repeated rows are judged each.
    """
    measures = stored(
        measure(docs, id_col, text_col, language_col, vocabulary)
        .withColumn("length_class", F.least(F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))), F.lit(MOST_LENGTH_CLASS)).cast("int"))
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))), "measures")
    texts = stored(measures.where("not base_failed").select("language", "length_class", "text_key", *_MEASURES).distinct(), "different-texts")
    partial = texts.groupBy("language").agg(F.percentile_approx("partial_share", 0.5, 1000).alias("partial_mid"))
    judged = _same_group(_same_group(measures, _usable_bands(texts), ["language", "length_class"]), partial, ["language"])
    outside = (F.col("n_tokens") >= PARTIAL_TOKENS) & (F.col("partial_share") > F.col("partial_mid") + PARTIAL_MARGIN)
    for m in LEAST_SPREAD:
        outside |= F.abs(F.col(m) - F.col(f"{m}_mid")) > BAND_WIDTH * F.col(f"{m}_spread")
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))).select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_tokens", *_MEASURES)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on every stored document."""
    return judge(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
