"""Words of a text as a Spark array, without Python."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of digits, letters A-Z and a-z, and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str | Column) -> Column:
    """The words of a text as they are written; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def lower_ascii(text: str | Column) -> Column:
    """A text with A-Z, and nothing else, in lower case.

    ``lower`` is several times faster and maps equal results to equal ones, so
    it serves to find candidates that this function then confirms.
    """
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
