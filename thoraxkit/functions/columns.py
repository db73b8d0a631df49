"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from thoraxkit.functions.vocab import LABELS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def vocab_array(vocab: Sequence[str] = LABELS) -> Column:
    return F.array(*[F.lit(v) for v in vocab])


def parse_label_names(c: str | Column) -> Column:
    """Split a pipe-separated label string into trimmed, non-empty names.

    Order and repeats are kept; null stays null and '' gives [].
    """
    parts = F.split(col(c), r"\|", -1)
    stripped = F.transform(parts, lambda x: F.regexp_replace(x, r"^[ \t]+|[ \t]+$", ""))
    return F.filter(stripped, lambda x: x != F.lit(""))


def distinct_names(c: str | Column) -> Column:
    """Drop repeated names, keeping the first occurrence order."""
    return F.array_distinct(col(c))


def label_ids(labels: str | Column, vocab: Sequence[str] = LABELS) -> Column:
    """0-based vocabulary ids of the names in order; null if any name is unknown."""
    v = vocab_array(vocab)
    ids = F.transform(col(labels), lambda x: F.array_position(v, x).cast("int") - 1)
    return F.when(F.exists(ids, lambda i: i < 0), F.lit(None)).otherwise(ids)


def unknown_names(labels: str | Column, vocab: Sequence[str] = LABELS) -> Column:
    v = vocab_array(vocab)
    return F.filter(col(labels), lambda x: ~F.array_contains(v, x))


def known_names(labels: str | Column, vocab: Sequence[str] = LABELS) -> Column:
    v = vocab_array(vocab)
    return F.filter(col(labels), lambda x: F.array_contains(v, x))


def multi_hot(labels: str | Column, vocab: Sequence[str] = LABELS) -> Column:
    """Fixed-width 0/1 vector in vocabulary order; null labels give null.

    The labels go through an array of one element, so that an expression that parses
    them runs once a row and not once for every name of the vocabulary.
    """

    def vector(lab: Column) -> Column:
        vec = F.array(*[F.array_contains(lab, F.lit(v)).cast("int") for v in vocab])
        return F.when(lab.isNull(), F.lit(None)).otherwise(vec)

    return F.transform(F.array(col(labels)), vector)[0]


def int_or_null(c: str | Column) -> Column:
    """Whole-number text (optional minus, digits, surrounding white space) as int."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast("int"))


def norm_gender(c: str | Column) -> Column:
    """Trimmed, upper-cased gender when it is M or F, else null."""
    g = F.upper(strip_ws(c))
    return F.when(g.isin("M", "F"), g)


def seeded_hash(seed: int | str, *keys: str | Column) -> Column:
    """Deterministic 60-bit non-negative hash of (seed, keys...).

    Replaces every random draw, so samples and splits are reproducible under
    any partitioning. Equals CAST('0x' || substr(md5(s), 1, 15) AS BIGINT) in
    engines without ``conv``.
    """
    parts = [F.lit(str(seed))] + [col(k).cast("string") for k in keys]
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def sigmoid(c: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(c)))


def sigmoid_array(c: str | Column) -> Column:
    return F.transform(col(c), lambda x: F.lit(1.0) / (F.lit(1.0) + F.exp(-x)))


def threshold_array(probs: str | Column, threshold: float = 0.3, inclusive: bool = True) -> Column:
    """0/1 predictions; NaN never passes the cut-off."""
    t = F.lit(float(threshold))

    def one(p: Column) -> Column:
        hit = (p >= t) if inclusive else (p > t)
        return F.when(F.isnan(p) | p.isNull(), F.lit(0)).when(hit, F.lit(1)).otherwise(F.lit(0))

    return F.transform(col(probs), one)


def has_nan(c: str | Column) -> Column:
    return F.exists(col(c), lambda x: F.isnan(x))


def finite_vector(c: str | Column, width: int = len(LABELS)) -> Column:
    """Whether an array has ``width`` values and all of them are finite numbers."""
    unusable = F.exists(col(c), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(col(c)) == width) & ~unusable, F.lit(False))


def age_group(z: str | Column) -> Column:
    """Right-closed bins at -1, 0, 1: Younger, Middle-Aged, Older, Senior."""
    zc = col(z)
    return (
        F.when(zc.isNull(), F.lit(None))
        .when(zc <= -1.0, F.lit("Younger"))
        .when(zc <= 0.0, F.lit("Middle-Aged"))
        .when(zc <= 1.0, F.lit("Older"))
        .otherwise(F.lit("Senior"))
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def array_as_literal(c: str | Column) -> Column:
    """Write an array as a JSON list literal, e.g. [0, 1] or ["Mass"]."""
    return F.regexp_replace(F.to_json(col(c)), ",", ", ")
