"""Near-duplicate documents by b-bit MinHash.

1. One pass over the texts gives each document the size and fingerprint of its shingle
   set, band hashes of its minima, and the low bits of all minima packed into longs.
2. Documents with equal sets form a class; only its smallest id goes on, so thousands of
   copies cost one row.
3. Documents that share a band hash are candidates.  Each is first compared with the
   most central document of its band.  Where the documents around one centre still lie in
   different components, those that share one of their rarest shingles are compared: two
   sets without any such shingle in common are too different.  So no link is lost, and a
   group of similar documents is not expanded into all its pairs.
4. A candidate pair goes on if the similarity estimated from the packed bits, corrected
   for chance agreement, comes within five standard deviations of the threshold; the full
   shingle sets decide.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palate.llm.components import connected_components
from palate.llm.store import stored
from palate.llm.words import MinHasher, mix, shingle_sets
from palate.sources.tables import read_table

MINIMA = 128
LOW_BITS = 2
MISS_RATE = 1e-6  # highest chance that a pair at the threshold shares no band
_PACKED = MINIMA * LOW_BITS // 64


def rows_per_band(threshold: float) -> int:
    """The longest bands that still find pairs at `threshold` but for `MISS_RATE`."""
    fits = [r for r in range(1, 17) if (1 - threshold ** r) ** (MINIMA // r) <= MISS_RATE]
    return max(fits, default=1)


def _pack(minima: np.ndarray) -> np.ndarray:
    bits = (minima[:, None] >> np.arange(LOW_BITS, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8).ravel()).view(np.int64)


def _sketch_batches(width: int, band_rows: int):
    hasher = MinHasher(MINIMA)
    bands = MINIMA // band_rows

    def run(batches):
        for batch in batches:
            sizes, keys, band_hashes, packed = [], [], [], []
            for shingles in shingle_sets(batch["_text"].to_pylist(), width):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), band_hashes.append(None), packed.append(None)
                    continue
                order = np.arange(1, len(shingles) + 1, dtype=np.uint64)
                keys.append(np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ mix(order)).sum(dtype=np.uint64)]).tobytes())
                minima = hasher.minima(shingles)
                total = np.arange(bands, dtype=np.uint64)
                for row in minima[:bands * band_rows].reshape(bands, band_rows).T:
                    total = mix(total * np.uint64(31) + row)
                band_hashes.append(total.view(np.int64))
                packed.append(_pack(minima))
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(band_hashes, pa.list_(pa.int64())), pa.array(packed, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "bands", "packed"])
    return run


def sketch(docs: DataFrame, id_col: str, text_col: str, width: int, band_rows: int) -> DataFrame:
    """One row per document: `id, n_shingles, set_key, bands, packed`."""
    source = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    return source.mapInArrow(_sketch_batches(width, band_rows),
                             "id long, n_shingles long, set_key binary, bands array<long>, packed array<long>")


def estimated_similarity(left: str, right: str) -> Column:
    """Jaccard similarity from the packed low bits of two documents' minima.

    Minima agree in all `LOW_BITS` bits if they are equal, or else by chance once in
    2**LOW_BITS; the estimate takes that share out."""
    low_mask = int("01" * 32, 2)
    differing = F.lit(0)
    for i in range(_PACKED):
        x = F.col(left)[i].bitwiseXOR(F.col(right)[i])
        differing = differing + F.bit_count((x.bitwiseOR(F.shiftrightunsigned(x, 1))).bitwiseAND(F.lit(low_mask)))
    chance = 1 / 2 ** LOW_BITS
    return ((1 - differing / F.lit(float(MINIMA))) - chance) / (1 - chance)


def _lowest_estimate(threshold: float) -> float:
    chance = 1 / 2 ** LOW_BITS
    agree = threshold + (1 - threshold) * chance
    return threshold - 5 * math.sqrt(agree * (1 - agree) / MINIMA) / (1 - chance)


def _set_batches(width: int):
    def run(batches):
        for batch in batches:
            texts = batch["_text"].to_pylist()
            for i, shingles in enumerate(shingle_sets(texts, width)):
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"].slice(i, 1), pa.array([shingles.tobytes()], pa.binary())], ["id", "shingles"])
    return run


def _measure_batches(batches):
    """The number of shingles that only one side of each pair has."""
    for batch in batches:
        differing = []
        for pair in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
            left, right = (np.frombuffer(x, np.uint64) for x in pair)
            differing.append(len(left) + len(right) - 2 * len(np.intersect1d(left, right, assume_unique=True)))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], batch["n"], pa.array(differing, pa.int64())],
                                         ["a", "b", "n", "differing"])


def _near(differing: Column, sizes: Column, percent: int) -> Column:
    """Whether sets of `sizes` shingles together, of which `differing` are on one side only,
    have a Jaccard similarity of `percent` hundredths."""
    return differing * (100 + percent) <= sizes * (100 - percent)


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """`pairs(a, b)` with the sizes of their full shingle sets and how far these differ."""
    size = (F.octet_length("left") + F.octet_length("right")) / 8
    return stored(
        pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        .select("a", "b", size.cast("long").alias("n"), "left", "right")
        .mapInArrow(_measure_batches, "a long, b long, n long, differing long"), "measured")


def _shingle_batches(batches):
    for batch in batches:
        for i, shingles in enumerate(batch["shingles"].to_pylist()):
            values = np.frombuffer(shingles, np.int64)
            for start in range(0, len(values), 1 << 16):
                part = values[start:start + (1 << 16)]
                same = lambda value: pa.array(np.full(len(part), value, np.int64))
                yield pa.RecordBatch.from_arrays([same(batch["id"][i].as_py()), same(batch["component"][i].as_py()),
                                                  same(len(values)), pa.array(part)], ["id", "component", "n", "shingle"])


def _rare_matches(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs `a, b` of different components of `apart(id, component)` that may be similar enough.

    All shingles are put in one order, the rarest first.  Of two sets that are similar enough,
    each has a shingle of the other among so many of its first ones that the rest alone
    could not make up the overlap."""
    rows = stored(apart.join(sets, "id").mapInArrow(_shingle_batches, "id long, component long, n long, shingle long"), "shingles")
    found = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("found"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("found", "shingle"))
    first = rows.join(found, "shingle").withColumn("rank", rank).where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
    first = stored(first.where("found > 1").select("shingle", "id", "component", "n", (F.col("n") - F.col("rank") + 1).alias("rest")), "rare-shingles")
    left, right = (first.withColumnsRenamed({c: f"{c}_{x}" for c in first.columns if c != "shingle"}) for x in "ab")
    enough = F.least("rest_a", "rest_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    return (left.join(right, "shingle").where((F.col("component_a") != F.col("component_b")) & (F.col("id_a") < F.col("id_b")) & enough)
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())


def _hubs(shared: DataFrame) -> DataFrame:
    """The most central document of each band: `band, hub`.

    The hub is the document whose bands hold the most documents in all.  Of a text and its
    edited copies that is the text itself, which is closer to every copy than two copies
    are to each other."""
    weight = shared.groupBy("id").agg(F.sum("n").alias("weight"))
    return (shared.select("id", "band").join(weight, "id").groupBy("band")
            .agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top"))
            .select("band", (-F.col("top.id")).alias("hub")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of `width`-word shingles have a Jaccard similarity of at
    least `percent` hundredths, directly or through others.

    Returns `id, n_shingles, component_id, kept` for every row: the component is the
    smallest id reachable, and only the document that bears it is kept.  A text of fewer
    words is one shingle; a null text, or one without words, has none and is linked with
    nothing.  Rows with a null id are kept on their own.  Rows that share an id count as
    the same document.  Other columns are not read.
    """
    band_rows = rows_per_band(percent / 100)
    sketches = stored(sketch(docs, id_col, text_col, width, band_rows), "sketches")
    classes = stored(
        sketches.where("id is not null and set_key is not null").groupBy("set_key", "n_shingles")
        .agg(F.min("id").alias("first")), "classes")
    firsts = classes.select(F.col("first").alias("id")).distinct()
    banded = sketches.join(firsts, "id", "left_semi").dropDuplicates(["id"]).select("id", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(banded.join(sizes, "band"), "bands")
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    # The documents with a candidate grow with the corpus, so this is a shuffle join at every size.
    wanted = shared.select(F.col("id").alias("_id")).distinct().hint("merge")
    sets = stored(texts.join(wanted, "_id", "left_semi").mapInArrow(_set_batches(width), "id long, shingles binary"), "sets")
    packed = stored(sketches.select("id", "packed").join(shared.select("id").distinct(), "id", "left_semi"), "packed")
    likely = estimated_similarity("packed_a", "packed_b") >= _lowest_estimate(percent / 100)

    members = stored(shared.select("id", "band").join(_hubs(shared), "band").select("id", "hub").distinct(), "members")
    pair = [F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")]
    sides = [packed.select(F.col("id").alias(x), F.col("packed").alias(f"packed_{x}")) for x in "ab"]
    by_hub = members.where("id <> hub").select(*pair).distinct().join(sides[0], "a").join(sides[1], "b").where(likely)
    measured = _measured(by_hub.select("a", "b"), sets)
    links = measured.where(_near(F.col("differing"), F.col("n"), percent)).select("a", "b")
    components = connected_components(links)

    placed = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = (placed.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("hub"))
    apart = placed.join(split, "hub").select("id", "component").distinct()
    across = _rare_matches(apart, sets, percent).join(sides[0], "a").join(sides[1], "b").where(likely)
    more = _measured(across.select("a", "b"), sets).where(_near(F.col("differing"), F.col("n"), percent)).select("a", "b")
    if not more.isEmpty():
        components = connected_components(links.union(more))

    placed_classes = (classes.join(components, classes["first"] == components["id"], "left")
                      .select("set_key", "n_shingles", F.coalesce("component", "first").alias("component_id")))
    return (sketches.join(placed_classes, ["set_key", "n_shingles"], "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document with its group of near copies: 3-word shingles, 85% alike."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85).withColumnRenamed("id", "doc_id")
