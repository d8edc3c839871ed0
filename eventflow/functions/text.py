"""Text helpers: UTF-8 decoding and the word tokenizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column) -> Column:
    """Decode BINARY as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def tokens(line: Column) -> Column:
    """Lower-cased word tokens of a line, the way Java's ``split(" ")`` gives them.

    Lower-casing is Unicode's default full case mapping (final sigma included,
    no locale).  An empty line gives one empty token, a line of only spaces
    gives none; otherwise the line is split on every single space and trailing
    empty tokens are dropped, so leading and inner empty tokens stay.  Tabs,
    commas, periods and newlines belong to words.
    """
    lowered = F.lower(line)
    stripped = F.rtrim(lowered)
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )
