"""Mix sources to target weights by apportioning blocks of equally many words.

Sources get shares of the mix by weight, but none more than a number of repeats
of its own words; what is over goes to the others. The mix is then counted in
blocks of equally many words, and the blocks are seats that sources win by the
highest quotients of target / 1, 3, 5, ... (Sainte-Lague). The seats of a source
are dealt out over its shards in the same way. What a source's blocks then lack to
its target, or exceed it by, is settled in single words over its shards. Inside a
shard, documents lie end to end in a seeded order and the shard's words are taken
from the front, going round again when more are asked for than there are.

Windows run over groups of about sqrt(N) documents and over tables of sources
and groups, so a source that holds most of the corpus is no special case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thoraxkit.llm.text import let, root_groups, word_count

RESULTS = ("size", "source_size", "target", "taken")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Add ``rank`` and ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, get ``weights`` in turn. Together the
    targets are ``share`` times all sizes. A source whose part by weight exceeds
    ``repeats`` times its size stops there and the rest is shared by the others
    again, until none is above. Taken in the order of limit per weight, a source
    is stopped exactly if the level at which it stops is within reach of all.
    """
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        ranked.withColumn("weight", F.element_at(cycle, ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(repeats))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("mix", F.sum("source_size").over(everything) * float(share))
    )
    order = everything.orderBy("level", "rank")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    needed = F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)) + F.col("level") * F.sum("weight").over(later)
    stopped = ranked.withColumn("stopped", needed <= F.col("mix"))
    spent = F.sum(F.when(F.col("stopped"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("stopped"), 0.0).otherwise(F.col("weight"))).over(everything)
    by_weight = F.try_divide((F.col("mix") - spent) * F.col("weight"), open_weight)
    target = F.when(F.col("stopped"), F.col("limit")).otherwise(F.least("limit", by_weight))
    return stopped.select("source", "source_size", "rank", target.alias("target"))


def apportion(parts: DataFrame, within: Sequence[str], name: str, votes: str, seats: str, quota: str) -> DataFrame:
    """Add to ``parts`` the seats each wins by the highest quotients votes / (2k - 1).

    ``seats`` are to be given among the rows that share ``within``; equal
    quotients go to the smaller ``name``. The quotients of all seats are never
    listed: with n parts, the rounding of n results moves the common divisor by
    so little that every part is sure of its exact share less a margin, and only
    about 3n quotients around those shares have to be ranked.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    exact = F.coalesce(F.try_divide(F.col(votes) * F.col(seats), F.sum(votes).over(group)), F.lit(0.0))
    shares = parts.withColumn("_exact", exact).withColumn(
        "_slack", F.coalesce(F.try_divide(F.col("_exact") * F.count(F.lit(1)).over(group), 2.0 * F.col(seats)), F.lit(0.0))
    )
    sure = F.greatest(F.lit(0.0), F.floor(F.col("_exact") - F.col("_slack") - 0.5)).cast("long")
    shares = shares.withColumn("_sure", sure)
    shares = shares.withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    last = F.ceil(F.col("_exact") + F.col("_slack") + 1.5).cast("long")
    bids = (
        shares.where(F.col(votes) > 0)
        .select(*within, name, "_open", votes, F.explode(F.sequence(F.col("_sure") + 1, last)).alias("_seat"))
        .withColumn("_place", F.row_number().over(group.orderBy((F.col(votes) / (2 * F.col("_seat") - 1)).desc(), name)))
        .where(F.col("_place") <= F.col("_open"))
        .groupBy(*within, name)
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    total = F.col("_sure") + F.coalesce("_won", F.lit(0))
    return shares.join(bids, [*within, name], "left").select(*parts.columns, total.alias(quota))


def _settled(quotas: DataFrame, block: int, repeats: int) -> DataFrame:
    """``quotas`` with ``words_taken`` per shard, which add up to the source's target.

    No shard gives more than ``repeats`` times its words; what its blocks hold above
    that goes to the shards of the source that have room.
    """
    source = Window.partitionBy("source_key")
    before = source.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    most = F.col("shard_size") * repeats
    dealt = quotas.withColumn("dealt", F.least(F.col("shard_blocks") * block, most)).withColumn("room", most - F.col("dealt"))
    dealt = dealt.withColumn("lacking", F.round("target").cast("long") - F.sum("dealt").over(source))
    more = F.least("room", F.col("lacking") - F.coalesce(F.sum("room").over(before), F.lit(0)))
    less = F.least("dealt", -F.col("lacking") - F.coalesce(F.sum("dealt").over(before), F.lit(0)))
    return dealt.withColumn("words_taken", F.col("dealt") + F.greatest(F.lit(0), more) - F.greatest(F.lit(0), less))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    block: int = 64,
    shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` in words.

    ``taken`` is how many words of the document the mix takes, repetitions
    counted: whole passes over the document and then words from its start. It is
    at most ``repeats`` times its size. The choice depends on ids and ``seed``.

    A null or blank text has size 0 and nothing of it is taken. A null source is
    a source of its own. Rows with equal ids are separate documents; where they
    are equal in all else, it is open which is taken first. An empty table gives
    an empty result. Columns named like the results are replaced.
    """
    groups = -(-root_groups(docs) // shards) * shards
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in RESULTS or c in (text_col, source_col, id_col)]).alias("row"),
        # Null and empty sources need different keys that plain equality can join.
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source_key"),
        F.pmod(order, F.lit(groups)).alias("group"),
        order.alias("order"),
        word_count(F.col(text_col)).alias("size"),
    )
    cells = rows.groupBy("source_key", "group").agg(F.sum("size").alias("words"))
    cells = cells.withColumn("shard", F.col("group") % shards)

    source = F.when(F.col("source_key") != "", F.substring("source_key", 2, 1 << 30)).alias("source")
    sizes = cells.groupBy("source_key").agg(F.sum("words").alias("source_size")).select(source, "source_size")
    targets = source_targets(sizes, weights, share, repeats).withColumn(
        "blocks", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block).cast("long")
    )
    targets = apportion(targets, [], "rank", "target", "blocks", "source_blocks").withColumn(
        "source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    by_shard = (
        cells.groupBy("source_key", "shard")
        .agg(F.sum("words").alias("shard_size"))
        .join(targets.select("source_key", "source_size", "target", "source_blocks"), "source_key")
    )
    quotas = _settled(apportion(by_shard, ["source_key"], "shard", "shard_size", "source_blocks", "shard_blocks"), block, repeats)

    before = Window.partitionBy("source_key", "shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    plan = starts.join(quotas, ["source_key", "shard"]).select(
        "source_key",
        "group",
        "start",
        "source_size",
        "target",
        "shard_size",
        "words_taken",
    )
    in_order = Window.partitionBy("source_key", "group").orderBy("order", F.col("row").getField(id_col), "size")
    first = F.col("start") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = rows.join(plan, ["source_key", "group"]).withColumn("first", first)
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("words_taken") / F.col("shard_size"))).otherwise(0).cast("long")
    rest = F.col("words_taken") - passes * F.col("shard_size")
    partly = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("first")))
    results = {
        "size": F.col("size"),
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "taken": (passes * F.col("size") + partly).cast("long"),
    }
    return placed.select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c not in results],
        *[value.alias(name) for name, value in results.items()],
    )


def _first_words(text: Column, words: Column) -> Column:
    """The start of ``text`` up to the end of its ``words``-th word."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", -1)
    blank_start = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = let(pieces, lambda p: F.array_join(F.slice(p, F.lit(1), (words + blank_start).cast("int")), ""))
    return F.regexp_replace(cut, r"[\x20\x09-\x0D]+$", "")


def take_mix(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of the mix itself: each document as often as it is taken.

    The last copy of a document of which only a part is taken ends after that
    many words. Documents of which nothing is taken go.
    """
    copies = mixed.where(F.col("taken") > 0).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("long") - 1))
    )
    left = F.col("taken") - F.col("_copy") * F.col("size")
    text = F.when(left >= F.col("size"), F.col(text_col)).otherwise(_first_words(F.col(text_col), left))
    return copies.withColumn(text_col, text).drop("_copy")
