"""Drop lines that many documents share, keeping each in one of them.

Boilerplate such as navigation, licence and signature lines repeats across a
crawl. Every line is normalised and hashed, documents are counted per hash, and
a repeated line stays only in the smallest document id that holds it.

Only hashes and positions are exchanged to find the lines. A line found in a
large share of the corpus is combined inside each task before the exchange, and
the join that marks its occurrences carries rows of a few bytes which adaptive
execution can split. Texts move once, to meet the positions to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thoraxkit.llm.text import SPACES, ascii_lower, let


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the positions ``dropped``."""
    lines = F.split(text, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    parts = F.struct(lines.alias("lines"), kept.alias("kept"))
    return let(parts, lambda p: F.array_join(F.transform(p.kept, lambda i: F.get(p.lines, i)), "\n"))


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 2,
    min_chars: int = 10,
) -> DataFrame:
    """``docs`` with repeated lines removed, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z. Lines shorter than ``min_chars`` after that always stay.
    A line found in ``min_documents`` or more documents loses every occurrence
    outside the smallest id that holds it; there, repetitions stay too.

    A null text counts as one empty line and comes back as an empty text. Rows
    with the same id are one document. Rows without an id are returned whole and
    are not counted. Columns named like the two counts are replaced.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("body"),
    )
    rows = rows.withColumn("version", F.xxhash64("body"))
    lines = (
        rows.where(F.col("id").isNotNull())
        .select("id", "version", F.posexplode(F.split("body", "\n", -1)).alias("position", "line"))
        .select("id", "version", "position", F.btrim("line", F.lit(SPACES)).alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("id", "version", "position", ascii_lower(F.col("line")).alias("key"))
        # Two independent 64-bit hashes: one alone would collide among 10^11 lines.
        .select("id", "version", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    repeated = (
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("id").alias("documents"), F.min("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("h1", "h2", "keeper")
    )
    drops = (
        lines.join(repeated, ["h1", "h2"])
        .where(F.col("id") != F.col("keeper"))
        .groupBy("id", "version")
        .agg(F.collect_set("position").alias("dropped"))
    )
    marked = rows.join(drops, ["id", "version"], "left")
    text = F.when(F.col("dropped").isNull(), F.col("body")).otherwise(_without(F.col("body"), F.col("dropped")))
    counts = {
        "n_lines": F.size(F.split("body", "\n", -1)).cast("long"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
    }
    columns = [
        text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c not in counts
    ]
    return marked.select(*columns, *[value.alias(name) for name, value in counts.items()])
