"""Mixing sources to target sizes by repeating and thinning documents.

A source's rate is its target over its size.  Every document is emitted floor(rate) times,
and once more if a hash of its id falls below the fraction, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.store import stored
from palate.operators.positions import with_positions
from palate.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def fill_targets(sources: DataFrame, total_share: float, most_repeats: float) -> DataFrame:
    """Adds `target` to `sources(source, source_size, weight)`.

    The targets share `total_share` times all sizes by weight.  None is above
    `most_repeats` times its source's size; what a full source leaves over goes to the
    others by weight, until none is above.  Each round is one aggregate over the sources.
    """
    limit = F.col("source_size") * float(most_repeats)
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    unit, full = None, -1
    while True:
        over = F.lit(False) if unit is None else F.col("weight") * F.lit(unit) >= limit
        n, taken, weight = sources.agg(
            F.count(F.when(over, 1)), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))).first()
        if n == full or not weight:
            break
        unit, full = (total - float(taken or 0)) / float(weight), n
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(float(unit or 0)), limit).cast("double"))


def copies_to_take(docs: DataFrame, targets: DataFrame, id_col: str, source_col: str, seed: int = 1) -> DataFrame:
    """Adds `source_size`, `target` and `copies` (how often the mix takes the row) to `docs`."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) / F.lit(float(1 << 53))
    targets = targets.select(F.col("source").alias("__source"), "source_size", "target")
    return (docs.drop("source_size", "target", "copies")
            .join(targets, F.col(source_col).eqNullSafe(F.col("__source")), "left").drop("__source")
            .withColumn("copies", (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")))


def plan_mix(docs: DataFrame, weights: list[float], total_share: float, most_repeats: float,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """`docs` with `size` (its words), `source_size`, `target` and `copies`.

    Sources in code point order, null last, take `weights` in turn; see `fill_targets`.  A
    null text has size 0.  Columns of the added names are replaced."""
    sized = docs.withColumn("size", F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long"))
    sources = stored(sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size")), "sources")
    ranked = with_positions(sources, [F.col("source").isNull(), F.col("source")], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    targets = stored(fill_targets(stored(ranked.withColumn("weight", weight), "weights"), total_share, most_repeats), "targets")
    return copies_to_take(sized, targets, id_col, source_col)


def emit_copies(planned: DataFrame) -> DataFrame:
    """Every row as often as its `copies` says."""
    return planned.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("__copy")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every stored document: sources weigh 5, 2, 1 in
    turn and fill one and a half times the corpus, none more than doubled."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return plan_mix(docs, [5, 2, 1], 1.5, 2).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
