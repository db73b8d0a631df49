"""Ranked lexical search with Block-Max MaxScore over an index in shards.

Every task indexes the documents it reads, a few megabytes at a time. Such a shard has
a list of postings for each term, in compressed blocks. A block also keeps its peaks:
the pairs of occurrences and document length that no other posting of the block beats.
From these follows the highest score that a block can add, whatever the averages of the
whole corpus turn out to be.

A search ranks the lists of a query by the most they can add. Lists whose sum stays
below the score that a result needs are not essential: a document found only there can't
win. So the essential lists are read whole, and the others are only asked about the
documents found so far. There the peaks of a block reject most documents before the
block is decompressed. Each task keeps its best results per query from shard to shard,
which raises the score needed, and a last ranking merges those of all tasks.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from thoraxkit.llm.text import root_groups
from thoraxkit.session import job_dir

#: Terms are runs of ASCII letters and digits and of all other scripts; only A-Z get lower case.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SHARD_BYTES = 1 << 23
BLOCK = 128
#: Slots of the table of hashes that tells which terms are asked for.
ASKED = 1 << 18
#: Terms of all queries that are searched together.
QUERY_TERMS = 50_000
#: Queries whose best results a task keeps between shards.
KEPT = 1 << 16

INDEX = StructType(
    [
        StructField("documents", LongType()),
        StructField("words", LongType()),
        StructField("terms", ArrayType(BinaryType())),
        StructField("found_in", ArrayType(IntegerType())),
        *(StructField(c, BinaryType()) for c in ("ids", "lengths", "firsts", "widths", "narrow", "middle", "wide", "peaks", "peak_counts")),
    ]
)


def _positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def index_shard(ids: np.ndarray, texts: pa.Array, asked: np.ndarray | None) -> dict[str, object]:
    """The index of some documents as a row of ``INDEX``, with the terms that may be ``asked`` for."""
    folded = pa.array([(t or b"").translate(FOLD) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())
    parts = pc.split_pattern(folded, b" ")
    numbered = parts.flatten().dictionary_encode()
    terms, term = numbered.dictionary.to_pylist(), numbered.indices.to_numpy()
    document = np.repeat(np.arange(len(ids)), np.diff(parts.offsets.to_numpy()))
    real = np.fromiter((t != b"" for t in terms), bool, len(terms))
    lengths = np.bincount(document[real[term]], minlength=len(ids))
    if asked is not None:
        real &= asked[np.fromiter(map(zlib.crc32, terms), np.int64, len(terms)) % ASKED]
    chosen = np.flatnonzero(real)
    rank = np.zeros(len(terms), np.int64)
    rank[chosen] = np.arange(len(chosen))
    of_term = real[term]
    pairs, times = np.unique(rank[term[of_term]] * len(ids) + document[of_term], return_counts=True)
    term, document = pairs // len(ids), pairs % len(ids)

    # Blocks never span two terms, and hold documents as distances from their first.
    found_in = np.bincount(term, minlength=len(chosen))
    place = np.arange(len(term)) - np.repeat(np.cumsum(found_in) - found_in, found_in)
    begins = np.flatnonzero(place % BLOCK == 0)
    sizes = np.diff(begins, append=len(term))
    firsts = document[begins]
    distance = document - np.repeat(firsts, sizes)
    largest = np.maximum.reduceat(np.maximum(distance, times), begins) if len(begins) else firsts
    widths = np.where(largest < 1 << 8, 1, np.where(largest < 1 << 16, 2, 4))
    posting = np.stack([distance, times], axis=1)
    packed = [posting[np.repeat(widths, sizes) == w].astype(f"<u{w}").tobytes() for w in (1, 2, 4)]

    # Shorter documents first: a posting is a peak if its term occurs more often than in all before it.
    block = np.repeat(np.arange(len(begins)), sizes)
    order = np.lexsort((-times, lengths[document], block))
    highest = np.maximum.accumulate((block << 32) + times[order])
    peak = order[np.diff(highest, prepend=-1) > 0]
    return {
        "documents": int((lengths > 0).sum()),
        "words": int(lengths.sum()),
        "terms": [terms[i] for i in chosen],
        "found_in": found_in.tolist(),
        "ids": ids.astype("<i8").tobytes(),
        "lengths": lengths.astype("<u4").tobytes(),
        "firsts": firsts.astype("<u4").tobytes(),
        "widths": widths.astype("u1").tobytes(),
        **dict(zip(("narrow", "middle", "wide"), packed)),
        "peaks": np.stack([times[peak], lengths[document[peak]]], axis=1).astype("<u4").tobytes(),
        "peak_counts": np.bincount(block[peak], minlength=len(begins)).astype("u1").tobytes(),
    }


class Shard:
    """An indexed shard, with what its postings add in a corpus of ``documents`` and ``words``."""

    def __init__(self, row: dict[str, object], documents: int, words: int) -> None:
        self.ids = np.frombuffer(row["ids"], "<i8")
        lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
        self.number = {t: i for i, t in enumerate(row["terms"])}
        self.average = documents, max(1, words)
        self.penalty = self._penalty(lengths)
        found_in = np.array(row["found_in"], dtype=np.int64)
        blocks = -(-found_in // BLOCK)
        self.bounds = np.concatenate([[0], np.cumsum(blocks)])
        self.firsts = np.frombuffer(row["firsts"], "<u4").astype(np.int64)
        self.widths = np.frombuffer(row["widths"], "u1")
        self.sizes = np.full(len(self.firsts), BLOCK)
        self.sizes[self.bounds[1:] - 1] = found_in - (blocks - 1) * BLOCK
        self.starts = np.zeros(len(self.firsts), np.int64)
        self.postings = {}
        for width, name in ((1, "narrow"), (2, "middle"), (4, "wide")):
            same = self.widths == width
            self.starts[same] = np.cumsum(self.sizes[same]) - self.sizes[same]
            self.postings[width] = np.frombuffer(row[name], f"<u{width}").reshape(-1, 2)
        times, lengths = np.frombuffer(row["peaks"], "<u4").reshape(-1, 2).astype(np.int64).T
        ends = np.cumsum(np.frombuffer(row["peak_counts"], "u1"), dtype=np.int64)
        added = self._added(times, self._penalty(lengths))
        self.most = np.maximum.reduceat(added, np.concatenate([[0], ends[:-1]])) if len(ends) else ends
        self.most_of_term = np.maximum.reduceat(self.most, self.bounds[:-1]) if len(ends) else ends

    def _penalty(self, lengths: np.ndarray) -> np.ndarray:
        documents, words = self.average
        return 75 + 25 * lengths * documents // words

    @staticmethod
    def _added(times: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        """What a term adds to a document per unit of its weight."""
        return 1_000_000_000 * times // (1000 * times + 12 * penalty)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in ``blocks``, decompressed, and what the term adds to each."""
        documents, times = [], []
        for width, postings in self.postings.items():
            same = blocks[self.widths[blocks] == width]
            if len(same):
                found = postings[_positions(self.starts[same], self.sizes[same])]
                documents.append(np.repeat(self.firsts[same], self.sizes[same]) + found[:, 0])
                times.append(found[:, 1])
        documents, times = np.concatenate(documents), np.concatenate(times).astype(np.int64)
        return documents, self._added(times, self.penalty[documents])

    def search(self, query: dict[bytes, int], k: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents that may be among the ``k`` best for a query of weighted terms.

        ``needed`` is a score that a result must reach; none that reaches it is missing but
        for those that ``k`` others beat.
        """
        lists = [(weight * self.most_of_term[i], weight, i) for t, weight in query.items() if (i := self.number.get(t)) is not None]
        lists.sort(reverse=True)
        rest = np.cumsum([0, *(most for most, _, _ in reversed(lists))])[::-1]
        scores = np.zeros(len(self.ids), np.int64)
        done = 0
        while done < len(lists) and rest[done] >= needed:
            _, weight, i = lists[done]
            documents, added = self.read(np.arange(self.bounds[i], self.bounds[i + 1]))
            scores[documents] += weight * added
            needed = max(needed, _kth(scores, k))
            done += 1
        found = np.flatnonzero(scores + rest[done] >= needed) if done else np.zeros(0, np.int64)
        for (_, weight, i), below, after in zip(lists[done:], rest[done:], rest[done + 1 :]):
            found = found[scores[found] + below >= needed]
            if not len(found):
                break
            first, last = self.bounds[i], self.bounds[i + 1]
            block = first + np.maximum(np.searchsorted(self.firsts[first:last], found, side="right") - 1, 0)
            possible = scores[found] + weight * self.most[block] + after >= needed
            found, block = found[possible], block[possible]
            # Documents that can do without this term need no look at their block.
            if len(found):
                documents, added = self.read(np.unique(block))
                scores[documents] += weight * added
                needed = max(needed, _kth(scores[found], k))
        found = found[scores[found] >= needed]
        return self.ids[found], scores[found]


def _kth(scores: np.ndarray, k: int) -> int:
    """The ``k``-th highest of the ``scores``, 0 if there are fewer."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", asked: np.ndarray | None = None) -> DataFrame:
    """One row per shard of documents, as ``INDEX`` describes, written to the job's folder.

    ``asked`` limits it to terms whose CRC-32 modulo ``ASKED`` is marked there.
    Documents without an id can't be found and aren't indexed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1)
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
            at = 0
            while at < len(batch):
                upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SHARD_BYTES, side="right")))
                row = index_shard(ids[at:upto], texts.slice(at, upto - at), asked)
                if schema is None:
                    kinds = {"documents": pa.int64(), "words": pa.int64(), "terms": pa.list_(pa.binary()), "found_in": pa.list_(pa.int32())}
                    schema = pa.schema([(name, kinds.get(name, pa.binary())) for name in INDEX.names])
                yield pa.RecordBatch.from_pylist([row], schema)
                at = upto

    spark = docs.sparkSession
    path = job_dir(spark, "corpus/search_index") + "/shards"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())
    rows.mapInArrow(run, INDEX).write.parquet(path)
    return spark.read.parquet(path)


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item``, ``term`` and how often it ``occurs`` in the query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, t, n) for i, text in enumerate(batch.column(1).to_pylist()) for t, n in Counter((text or "").encode().translate(FOLD).split()).items()]
            place, terms, times = zip(*rows) if rows else ((), (), ())
            columns = [batch.column(0).take(pa.array(place, pa.int64())), pa.array(terms, pa.binary()), pa.array(times, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item", "term", "occurs"])

    chosen = queries.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
    schema = StructType([chosen.schema["item"], StructField("term", BinaryType()), StructField("occurs", LongType())])
    return chosen.mapInArrow(run, schema).groupBy("item", "term").agg(F.sum("occurs").alias("occurs"))


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    k: int = 20,
) -> DataFrame:
    """``item_col``, ``rank``, ``id_col`` and ``score`` of the ``k`` documents that match each query best.

    A term in n of N documents weighs floor(1000 ln((2N + 2) / (2n + 1))). It adds this times
    10^9 f / (1000 f + 12 m) to a document that has it f times, rounded down, where m is 75
    plus 25 times the document's length over the average. Terms count as often as the query
    has them. Equal scores rank by the smaller id, and scores of 0 are left out.

    Null and empty texts have no terms: such documents are never found and such queries
    find nothing. Rows with equal document ids are documents of their own; those with
    equal query ids are one query. Other columns don't matter. Empty tables give no rows.
    """
    terms = _query_terms(queries, item_col, text_col).checkpoint()
    slots = terms.select((F.crc32("term") % ASKED).alias("slot")).distinct().collect()
    asked = np.zeros(ASKED, bool)
    asked[[r.slot for r in slots]] = True
    index = build_index(docs, id_col, text_col, asked)
    documents, words = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    found_in = index.select(F.explode(F.arrays_zip("terms", "found_in")).alias("t")).groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.found_in").alias("n"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("n") + 1))).cast("long")
    weighted = terms.join(found_in, "term").select("item", "term", (weight * F.col("occurs")).alias("weight"))
    parts = max(1, -(-terms.count() // QUERY_TERMS))
    blocks = (
        weighted.groupBy("item")
        .agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
        .groupBy(F.pmod(F.xxhash64("item"), F.lit(parts)).alias("part"))
        .agg(F.collect_list(F.struct("item", "terms", "weights")).alias("queries"))
    )
    # Shards and blocks of queries meet in a grid. A single block is small enough to go everywhere.
    spread = 1 if parts == 1 else root_groups(index)
    shards = index.select(
        *INDEX.names,
        F.pmod(F.xxhash64("ids"), F.lit(spread)).alias("spread"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    blocks = blocks.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    searches = shards.join(F.broadcast(blocks) if parts == 1 else blocks, ["part", "spread"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[object, tuple[np.ndarray, np.ndarray]] = {}
        part, asked_here, kind = None, [], None
        for batch in batches:
            kind = batch.schema.field("queries").type.value_type.field("item").type
            for place in range(len(batch)):
                row = {name: batch.column(name)[place].as_py() for name in INDEX.names}
                if part != (part := batch.column("part")[place].as_py()) or not asked_here:
                    asked_here = [(q["item"], dict(zip(q["terms"], q["weights"]))) for q in batch.column("queries")[place].as_py()]
                shard = Shard(row, documents, words)
                for item, query in asked_here:
                    ids, scores = best.get(item, (np.zeros(0, np.int64),) * 2)
                    found = shard.search(query, k, max(1, _kth(scores, k)))
                    best[item] = _best(np.concatenate([ids, found[0]]), np.concatenate([scores, found[1]]), k)
                if len(best) > KEPT:
                    yield results(best, kind)
                    best = {}
        if best:
            yield results(best, kind)

    def results(best: dict[object, tuple[np.ndarray, np.ndarray]], kind: pa.DataType) -> pa.RecordBatch:
        items = [item for item, (ids, _) in best.items() for _ in ids]
        ids, scores = (np.concatenate([b[side] for b in best.values()]) for side in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(items, kind), pa.array(ids), pa.array(scores)], ["item", "id", "score"])

    schema = StructType([terms.schema["item"], StructField("id", LongType()), StructField("score", LongType())])
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "id")
    return (
        searches.select(*INDEX.names, "part", "queries")
        .mapInArrow(run, schema)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
    )
