"""Column expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: White space as the corpus rules define it: space and the controls 0x09 to 0x0D.
SPACES = " \t\n\x0b\x0c\r"
#: A word is a longest run of other characters.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other scripts keep their case."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    bare = F.btrim(text, F.lit(SPACES))
    words = F.size(F.split(bare, r"[\x20\x09-\x0D]+", -1))
    return F.when(F.char_length(bare) > 0, words).otherwise(0).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def root_groups(df: DataFrame) -> int:
    """The square root of the row count, at least 1.

    Dealing N rows into sqrt(N) groups keeps both the rows of one group and the
    table of groups at sqrt(N), so neither outgrows a task.
    """
    return max(1, math.isqrt(df.count()))
