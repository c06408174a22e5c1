"""How the sources of each language differ in their words.

Every source gives each term a smoothed share, a whole number of billionths, and two
sources are compared by the chi-square distance of their shares.  All pairs of sources and
all terms form a cube.  It is cut into cells of a block of sources, another block of
sources and a block of terms.  Each cell is one group of bounded size, made of the shares of
its blocks, which are copied to all cells that need them.  The cells' partial sums are then
added up along the terms.

All arithmetic is on whole numbers, so the result does not depend on the order of the sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palate.llm.store import stored
from palate.llm.words import slices
from palate.sources.tables import read_table

SHARE_UNITS = 1_000_000_000
SOURCE_BLOCK = 32
TERM_BLOCK = 4096

# Each byte of a text as the counter reads it: A-Z lower-cased, other ASCII but a-z blank.
_LETTERS = np.full(256, ord(" "), np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _terms(texts: pa.Array) -> pa.Array:
    """The words of each text of a binary array without nulls; blank ones are possible."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    letters = _LETTERS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    return pc.ascii_split_whitespace(pa.Array.from_buffers(
        pa.string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(letters)]))


def _count_batches(batches):
    """`lang, source, term, n, n_docs` of every slice of texts, and one row without a term
    for each group in it."""
    for batch in batches:
        for first, last in slices(batch["text"]):
            part = batch.slice(first, last - first)
            groups = {}
            group = np.array([groups.setdefault(g, len(groups)) for g in zip(part["lang"].to_pylist(), part["source"].to_pylist())])
            words = _terms(part["text"])
            found = words.flatten().dictionary_encode()
            terms, code = found.dictionary.cast(pa.binary()), found.indices.to_numpy()
            doc = np.repeat(np.arange(len(part)), pc.list_value_length(words).to_numpy())
            real = pc.binary_length(terms).to_numpy()[code] > 0
            in_doc, times = np.unique(doc[real] * len(terms) + code[real], return_counts=True)
            keys, at = np.unique(group[in_doc // max(len(terms), 1)] * len(terms) + in_doc % max(len(terms), 1), return_inverse=True)
            owner = np.concatenate([keys // max(len(terms), 1), np.arange(len(groups))])
            blank, zero = pa.nulls(len(groups), pa.binary()), np.zeros(len(groups), np.int64)
            names = [pa.array(column, pa.binary()).take(pa.array(owner)) for column in zip(*groups)]
            yield pa.RecordBatch.from_arrays([
                *names, pa.concat_arrays([terms.take(pa.array(keys % max(len(terms), 1))), blank]),
                pa.array(np.concatenate([np.bincount(at, times, len(keys)).astype(np.int64), zero])),
                pa.array(np.concatenate([np.bincount(at, minlength=len(keys)), zero]))], ["lang", "source", "term", "n", "n_docs"])


def count_terms(docs: DataFrame, min_docs: int, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """`lang, source, term, n, lang_n, is_first`: how often each source and its language use
    each term that at least `min_docs` of the language's documents hold.

    A term is a run of letters, with A-Z lower-cased and every character beyond ASCII
    counted as a letter.  Null texts, languages and sources are empty ones.  `is_first`
    marks one row of each term of a language.  Each source also has a row without a term."""
    binary = [F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(name)
              for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    partial = docs.select(*binary).mapInArrow(_count_batches, "lang binary, source binary, term binary, n long, n_docs long")
    counts = partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    same_term = Window.partitionBy("lang", "term")
    return (counts.withColumn("lang_n", F.sum("n").over(same_term)).withColumn("lang_docs", F.sum("n_docs").over(same_term))
            .withColumn("is_first", F.col("term").isNotNull() & (F.row_number().over(same_term.orderBy("source")) == 1))
            .where(F.col("term").isNull() | (F.col("lang_docs") >= min_docs))
            .select(*[F.col(c).cast("string").alias(c) for c in ("lang", "source", "term")], "n", "lang_n", "is_first"))


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term used `n` times of `total`, in billionths, at least 1."""
    return 1 + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SHARE_UNITS).cast("decimal(10,0)"),
                               F.greatest(total + n_terms, F.lit(1)).cast("decimal(20,0)"))


def distance(p: Column, q: Column) -> Column:
    """One term's part of the chi-square distance of shares `p` from shares `q`, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def number_sources(counts: DataFrame) -> DataFrame:
    """`lang, source, total, lang_total, n_terms, number, n_sources`: one row per source, the
    sources of a language numbered from 0."""
    lang = Window.partitionBy("lang")
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("is_first").alias("firsts"))
    return sources.select(
        "lang", "source", "total", F.sum("total").over(lang).alias("lang_total"), F.sum("firsts").over(lang).alias("n_terms"),
        (F.row_number().over(lang.orderBy("source")) - 1).alias("number"), F.count(F.lit(1)).over(lang).alias("n_sources"))


def _cell_comparer(source_block: int):
    def compare(key: tuple, cell: pa.Table) -> pa.Table:
        """Sums the distances of all ordered pairs between a cell's two blocks of sources."""
        lang, row_block, column_block = (k.as_py() for k in key[:3])
        named = cell["term"].combine_chunks().dictionary_encode()
        n_found = len(named.dictionary)
        at = pc.fill_null(named.indices, n_found).to_numpy()  # the last column: terms that no source here uses
        sources, row = np.unique(cell["number"].to_numpy(), return_inverse=True)
        value, unused = cell["share"].to_numpy(), at == n_found
        shares = np.empty((len(sources), n_found + 1), np.int64)
        shares[row[unused]] = value[unused][:, None]
        shares[row, at] = value
        times = np.ones(n_found + 1, np.int64)
        times[-1] = cell["block_terms"][0].as_py() - n_found
        found = []
        for mine, others in {(row_block, column_block), (column_block, row_block)}:
            theirs = np.flatnonzero(sources // source_block == others)
            for i in np.flatnonzero(sources // source_block == mine):
                apart = shares[i] - shares[theirs]
                found.append((np.full(len(theirs), sources[i]), sources[theirs], (apart * apart // shares[theirs]) @ times))
        left, right, total = map(np.concatenate, zip(*found))
        pairs = left != right
        return pa.table({"lang": pa.array([lang] * int(pairs.sum()), pa.string()),
                         "a": left[pairs], "b": right[pairs], "value": total[pairs]})
    return compare


def compare_pairs(counts: DataFrame, sources: DataFrame, source_block: int = SOURCE_BLOCK, term_block: int = TERM_BLOCK) -> DataFrame:
    """`lang, source, item, value`: the distance of each source from every other one of its language."""
    n_blocks = F.greatest(F.ceil(F.col("n_terms") / term_block), F.lit(1)).cast("int")
    of_term = F.pmod(F.xxhash64("term"), n_blocks).cast("int").alias("term_block")
    used = counts.where("term is not null").join(sources, ["lang", "source"])
    sizes = used.where("is_first").groupBy("lang", of_term).agg(F.count(F.lit(1)).alias("block_terms"))
    columns = ["lang", "term_block", "number", "n_sources", "term", "share"]
    shares = used.select("lang", of_term, "number", "n_sources", "term", share(F.col("n"), F.col("total"), F.col("n_terms")).alias("share"))
    unused = sources.select("lang", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("term_block"), "number", "n_sources",
                            F.lit(None).cast("string").alias("term"), share(F.lit(0), F.col("total"), F.col("n_terms")).alias("share"))
    block = F.floor(F.col("number") / source_block).cast("int")
    others = F.sequence(F.lit(0), F.floor((F.col("n_sources") - 1) / source_block).cast("int"))
    cells = (shares.select(columns).union(unused.select(columns)).withColumn("other", F.explode(others))
             .select("lang", F.least(block, "other").alias("row_block"), F.greatest(block, "other").alias("column_block"),
                     "term_block", "number", "term", "share")
             .join(sizes, ["lang", "term_block"], "left").fillna(0, ["block_terms"]))
    partial = cells.groupBy("lang", "row_block", "column_block", "term_block").applyInArrow(
        _cell_comparer(source_block), "lang string, a int, b int, value long")
    names = sources.select("lang", "number", "source")
    return (partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
            .join(names.withColumnRenamed("number", "a"), ["lang", "a"])
            .join(names.toDF("lang", "b", "item"), ["lang", "b"]).select("lang", "source", "item", "value"))


def telling_terms(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """`lang, source, item, value`: the terms that a source uses more than its language does."""
    used = counts.where("n > 0").join(sources, ["lang", "source"])
    p, q = share(F.col("n"), F.col("total"), F.col("n_terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    return (used.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
            .select("lang", "source", "item", distance(F.col("p"), F.col("q")).alias("value")))


def _ranked(items: DataFrame, part: str, most: int | None = None) -> DataFrame:
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    ranked = items.withColumn("rank", F.row_number().over(best_first))
    ranked = ranked if most is None else ranked.where(F.col("rank") <= most)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def audit_sources(docs: DataFrame, min_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """`lang, source, part, item, value, rank` of documents with `lang`, `source` and `text`.

    Part `pair` ranks the other sources of the language by how far the source is from them,
    part `term` up to `most_terms` terms that set it apart from the whole language.  A source
    without terms is compared like any other; in a language without terms all distances are
    0.  Repeated rows count each, and a table without rows gives none."""
    counts = stored(count_terms(docs, min_docs), "term-counts")
    sources = stored(number_sources(counts), "sources")
    return _ranked(compare_pairs(counts, sources), "pair").union(_ranked(telling_terms(counts, sources), "term", most_terms))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the stored documents differ, by language."""
    return audit_sources(read_table(spark, folder, "documents"))


COMPARE_SOURCES_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS w FROM documents),
words AS (SELECT d, lang, source, unnest(w) AS term FROM texts),
terms AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 3),
langs AS (SELECT l.lang, count(term) AS v, coalesce(sum(n), 0) AS total FROM (SELECT DISTINCT lang FROM texts) l LEFT JOIN terms USING (lang) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM texts),
used AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN terms USING (lang, term) GROUP BY ALL),
totals AS (SELECT s.lang, s.source, coalesce(sum(n), 0) AS total FROM sources s LEFT JOIN used USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT s.lang, s.source, t.term, coalesce(u.n, 0) AS n,
         1 + 1000000000::HUGEINT * (coalesce(u.n, 0) + 1) // (s.total + l.v)::HUGEINT AS p,
         1 + 1000000000::HUGEINT * (t.n + 1) // (l.total + l.v)::HUGEINT AS q
  FROM totals s JOIN langs l USING (lang) JOIN terms t USING (lang) LEFT JOIN used u ON (u.lang, u.source, u.term) = (s.lang, s.source, t.term)),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(v.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // y.p) AS value
             FROM shares x JOIN shares y ON (x.lang, x.term) = (y.lang, y.term) GROUP BY ALL) v
    ON (v.lang, v.source, v.item) = (a.lang, a.source, b.source)
  UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200"""
