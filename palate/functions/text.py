"""Review text to tokens, as JVM-side column expressions (no Python in the hot path).

The steps follow the model's text preparation: ASCII punctuation becomes spaces, the
text is split on white space (the no-break space included), the trailing length, user
and date tokens are dropped, and tokens are lower-cased.  Stop-word removal and lemmas
need lookup tables and live in ``palate.operators.tokens``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCTUATION_CLASS = "[!-/:-@\\[-`{-~]"

# White space for splitting: space, tab, line feed, vertical tab, form feed, carriage
# return and the no-break space U+00A0 (which separates a review from its trailer).
WHITE_SPACE = " \t\n\x0b\f\r\u00a0"
TOKEN_PATTERN = "[^ \\t\\n\\x0B\\f\\r\\u00A0]+"

# Tokens of the trailer "<length> characters<user>, Mon DD, YYYY" removed from each text.
TRAILER_TOKENS = 5


def strip_punctuation(text: Column) -> Column:
    """Each ASCII punctuation mark becomes one space; length in characters is kept."""
    return F.regexp_replace(text, F.lit(PUNCTUATION_CLASS), F.lit(" "))


def tokenize(text: Column) -> Column:
    """Maximal runs of non-white-space characters; null or blank text gives []."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def drop_trailer(tokens: Column, n: int = TRAILER_TOKENS) -> Column:
    """All but the last `n` tokens; `n` or fewer tokens give []."""
    return F.slice(tokens, 1, F.greatest(F.size(tokens) - n, F.lit(0)))


def lower_tokens(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.lower(t))

