"""Labels shown by the search box and their display helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_label(beer_name: Column, brewery_name: Column) -> Column:
    """``name - maker``; ``error`` when either part is missing."""
    return F.when(beer_name.isNull() | brewery_name.isNull(), F.lit("error")).otherwise(
        F.concat(beer_name, F.lit(" - "), brewery_name))


def literal_pattern(text: Column) -> Column:
    """A Java regex that matches `text` literally (regex characters have no meaning)."""
    escaped = F.replace(text, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    return F.concat(F.lit("\\Q"), escaped, F.lit("\\E"))


def highlight_match(label: Column, query: Column) -> Column:
    """Wraps each literal, any-case occurrence of `query` in ``<strong>``, left to right."""
    pattern = F.concat(F.lit("(?iu)"), literal_pattern(query))
    return F.regexp_replace(label, pattern, F.lit("<strong>$0</strong>"))


def sanitize_utf8(text: Column) -> Column:
    """Valid UTF-8 with invalid byte sequences removed; valid strings are unchanged."""
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.regexp_replace(F.make_valid_utf8(text), F.lit("�"), F.lit("")))
