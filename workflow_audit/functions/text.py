"""String expressions with no built-in Spark equivalent."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters. The highest is the ideographic space, U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so that non-ASCII letters are never mapped to ASCII ones."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))
