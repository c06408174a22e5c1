"""Aspect lines such as ``look: 4 | smell: 4.25`` as a map of aspect to score text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from palate.functions.values import strip_ws


def parse_aspect_scores(line: Column) -> Column:
    """Split on ``|`` then on ``:``; keys and values trimmed; later repeats win.

    A part without a colon (an empty part included) makes the whole line invalid: null.
    """
    parts = F.split(line, F.lit("\\|"), -1)
    valid = F.forall(parts, lambda p: F.instr(p, ":") > 0)
    pairs = F.transform(parts, lambda p: F.struct(
        strip_ws(F.get(F.split(p, F.lit(":"), -1), 0)).alias("key"),
        strip_ws(F.get(F.split(p, F.lit(":"), -1), 1)).alias("value")))
    # keep an entry only when no later entry has the same key
    last_wins = F.filter(pairs, lambda e, i: ~F.exists(
        F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(0))),
        lambda x: x["key"] == e["key"]))
    return F.when(line.isNotNull() & valid, F.map_from_entries(last_wins))
