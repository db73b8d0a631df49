"""Rebuild conversations from messages that quote what they answer.

Mail and forum archives often lack reply links, but replies carry the text they
answer behind ``>`` marks, nested once more for each earlier reply. Messages are
parsed into paragraphs with a quote level, quoted paragraphs are normalised and
hashed, and a join finds the earliest message that wrote them itself. Taking the
quotes away leaves each message's own words, placed in its conversation.

A passage has one origin, so the join gives at most one row per quotation, however
common its text is. Conversations are never gathered: each message gets the one it
answers, the one that began it all, and its position in between.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from thoraxkit.session import checkpoint_root

MARKS = re.compile(r"(?:>[ \t]?)*")
#: The line that mail programs put before a quotation.
INTRODUCTION = re.compile(r"^(On\b.*\bwrote|Am\b.*\bschrieb.*|Le\b.*\ba écrit|El\b.*\bescribió)\s?:\s*$")
RESULTS = ("conversation_id", "parent_id", "position")

Paragraph = tuple[int, str]


def parse(text: str) -> tuple[str, list[Paragraph]]:
    """A message's own words, and its paragraphs with their quote levels.

    Only line feeds end a line: other signs of that kind don't get quote marks after them.
    Paragraphs are compared by their words alone, so their line breaks, white space
    and the case of letters may differ.
    """
    own: list[str] = []
    paragraphs: list[Paragraph] = []
    level, words = 0, []
    for line in text.split("\n"):
        marks = MARKS.match(line).group()
        depth, body = marks.count(">"), line[len(marks) :]
        introduces = INTRODUCTION.match(body)
        if depth == 0 and not introduces:
            own.append(line)
        if words and (depth != level or introduces or not body.strip()):
            paragraphs.append((level, " ".join(words).lower()))
            words = []
        level = depth
        if not introduces:
            words += body.split()
    if words:
        paragraphs.append((level, " ".join(words).lower()))
    return "\n".join(own).strip(), paragraphs


def _key(*parts: object) -> str:
    return hashlib.blake2b(repr(parts).encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def _cuts(paragraphs: list[Paragraph]) -> list[str]:
    """Keys of a message as it reads with its quotes cut off at each depth, the whole one last.

    The paragraphs of a level count as one: without a deeper quote between them they
    may run together.
    """
    levels: dict[int, list[str]] = {}
    for level, words in paragraphs:
        levels.setdefault(level, []).append(words)
    keys = [""]
    for level in sorted(levels):
        keys.append(_key(keys[-1], level, " ".join(levels[level])))
    return keys[1:]


def _own_words(rows: DataFrame) -> DataFrame:
    """``rows`` with the quotations taken out of ``text``."""
    own = F.pandas_udf(lambda texts: texts.map(lambda t: parse(t or "")[0]), StringType())
    return rows.withColumn("text", own("text"))


def _parsed(messages: DataFrame) -> DataFrame:
    """``id``, ``sent``, the keys that others may quote and those quoted here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written, quoted = [], []
            for text in batch.column(2).to_pylist():
                paragraphs = parse(text or "")[1]
                # What a message quotes tells apart equal answers to different questions. Replies may
                # quote less of it, so each depth has a key, and the end of the message one more.
                cuts = _cuts(paragraphs)
                written.append(list({_key(words) for level, words in paragraphs if level == 0} | {*cuts, *(_key(k, "end") for k in cuts[-1:])}))
                inner = _cuts([(level - 1, words) for level, words in paragraphs if level])
                # Levels below 0 put the deepest agreement first, and there a message that ends with it.
                found = [{"key": _key(k, "end"), "level": -2 * len(inner), "size": 0} for k in inner[-1:]]
                found += [{"key": k, "level": 1 - 2 * depth, "size": 0} for depth, k in enumerate(inner, 1)]
                found += [{"key": _key(words), "level": level, "size": len(words)} for level, words in paragraphs if level]
                quoted.append(found)
            kind = pa.list_(pa.struct([("key", pa.string()), ("level", pa.int32()), ("size", pa.int32())]))
            columns = [pa.array(written, pa.list_(pa.string())), pa.array(quoted, kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["id", "sent", "written", "quoted"])

    quote = StructType([StructField("key", StringType()), StructField("level", IntegerType()), StructField("size", IntegerType())])
    schema = StructType(
        [
            messages.schema["id"],
            messages.schema["sent"],
            StructField("written", ArrayType(StringType())),
            StructField("quoted", ArrayType(quote)),
        ]
    )
    return messages.select("id", "sent", "text").mapInArrow(run, schema)


def _places(parents: DataFrame) -> DataFrame:
    """``id``, ``parent``, the ``root`` of the conversation and the ``position`` in it.

    Every message knows an earlier one, ``root``, and how far it is away. In each round it
    goes on by what that one knows, so the distance doubles. Messages that have reached
    their root are set aside, and a round costs as much as there are others.
    """
    first = F.col("parent").isNull()
    known = parents.select("id", "parent", F.coalesce("parent", "id").alias("root"), F.when(first, 0).otherwise(1).cast("long").alias("position"), first.alias("done")).checkpoint()
    done, open_ones = known.where("done"), known.where("not done")
    while not open_ones.isEmpty():
        upper = done.unionByName(open_ones).select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("position").alias("further"), F.col("done").alias("ended"))
        stepped = open_ones.join(upper, "root").select("id", "parent", F.col("next").alias("root"), (F.col("position") + F.col("further")).alias("position"), F.col("ended").alias("done"))
        known = stepped.checkpoint()
        done, open_ones = done.unionByName(known.where("done")), known.where("not done")
    return done.drop("done")


def link_quotations(
    messages: DataFrame, id_col: str = "message_id", text_col: str = "text", sent_col: str = "sent_at"
) -> DataFrame:
    """``messages`` without quotations, with ``conversation_id``, ``parent_id`` and ``position``.

    A message answers the earlier one that it quotes whole. Quotes inside the quotation
    may be cut off at any depth; the message that agrees with it to the greatest depth
    counts. Else it is the one whose words are quoted at the lowest level, and of those
    the one quoted most. If the
    answered message is missing, deeper quotes lead to the one before it. Of several
    messages with the same words the earliest is the original. A conversation has the id
    of its first message, and ``position`` counts the messages that lead from there to this
    one: sorted by it, replies follow what they answer.

    Messages that quote nothing known start a conversation. Null texts become empty.
    Messages without an id or time can't be linked and start conversations too; an id
    that repeats is one message, represented by its earliest row. Columns named like
    the results are replaced.
    """
    checkpoint_root(messages.sparkSession)
    kept = [c for c in messages.columns if c not in RESULTS]
    rows = messages.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.col(id_col).alias("id"),
        F.col(sent_col).alias("sent"),
        F.col(text_col).alias("text"),
    )
    parsed = _parsed(rows).checkpoint()
    known = parsed.where(F.col("id").isNotNull() & F.col("sent").isNotNull())
    known = known.groupBy("id").agg(F.min_by(F.struct("sent", "written", "quoted"), "sent").alias("m")).select("id", "m.*")
    origins = (
        known.select("id", "sent", F.explode("written").alias("key"))
        .groupBy("key")
        .agg(F.min(F.struct("sent", "id")).alias("origin"))
    )
    quotes = known.select("id", "sent", F.explode("quoted").alias("quote")).select("id", "sent", "quote.*")
    parents = (
        quotes.join(origins, "key")
        .where(F.col("origin.sent") < F.col("sent"))
        .groupBy("id", "level", F.col("origin.id").alias("parent"), F.col("origin.sent").alias("parent_sent"))
        .agg(F.sum("size").alias("size"))
        .groupBy("id")
        .agg(F.min_by("parent", F.struct("level", -F.col("size"), "parent_sent", "parent")).alias("parent"))
    )
    places = _places(known.select("id").join(parents, "id", "left"))
    results = {"conversation_id": F.coalesce("root", "id"), "parent_id": F.col("parent"), "position": F.coalesce("position", F.lit(0))}
    return (
        _own_words(rows)
        .join(places, "id", "left")
        .select(
            *[F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in kept],
            *[value.alias(name) for name, value in results.items()],
        )
    )
