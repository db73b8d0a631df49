"""Group the spelling variants of a corpus by searches in bidirectional FM-indexes.

A rare word that differs by one letter from a much commoner one is most likely a
misspelling of it. Of two words one edit apart, either the first or the second half of
one stands unchanged in the other. So a search matches one half exactly and extends it
across the other half, where it may spend one error: a letter too many, too few or
another one. The first search runs on an index of the words read backwards and the
second on one of the words as they are, so both only ever extend to the left.

An index keeps all suffixes of its delimited words in order. What has been matched is an
interval of their ranks, and the next letter narrows it. Many words take each step
together.

Half a word has at least three letters here, so words meet by their first three letters
and by their last three. Words that share these are dealt into a grid of bounded blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from thoraxkit.session import checkpoint_root

#: Lower-case letters of Latin-1, where A-Z count as a-z and all other signs part words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
ENDS = 3
BLOCK = 1 << 13
#: Words that take their steps together, and words that a task counts before it passes them on.
TOGETHER = 1 << 12
COUNTED = 1 << 20


class WordIndex:
    """An FM-index of distinct words, to be searched from their ends to their starts."""

    def __init__(self, words: Sequence[str]) -> None:
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        self.alphabet, letters = np.unique(_code_points(words), return_inverse=True)
        text = np.zeros(int(sizes.sum()) + len(words), dtype=np.int64)
        ends = np.cumsum(sizes + 1) - 1
        spelled = np.ones(len(text), dtype=bool)
        spelled[ends] = False
        text[spelled] = letters + 1
        # Each delimiter differs from the others, so no suffix is compared beyond its word.
        rank = text + len(words)
        rank[ends] = np.arange(len(words))
        order = _suffix_order(rank)
        self.rows = len(text) + 1
        self.words = len(words)
        self.before = np.sort(text[order - 1] * self.rows + np.arange(len(text)))
        place = np.empty(len(text), dtype=np.int64)
        place[order] = np.arange(len(text))
        starts = place[ends - sizes]
        self.word = np.argsort(starts)
        self.starts = starts[self.word]

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of suffixes that begin with ``letter`` and go on with those from ``low`` to ``high``."""
        key = letter * self.rows
        return np.searchsorted(self.before, key + low), np.searchsorted(self.before, key + high)

    def one_edit_away(self, words: Sequence[str], kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of given and of indexed words that differ by one edit before the last ``kept`` letters."""
        found = [self._search(words[at : at + TOGETHER], kept[at : at + TOGETHER]) for at in range(0, len(words), TOGETHER)]
        return tuple(np.concatenate([at * TOGETHER * (side == 0) + pair[side] for at, pair in enumerate(found)]) for side in (0, 1))

    def _search(self, words: Sequence[str], kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = _code_points(words)
        letters = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        letters = np.where(self.alphabet[letters] == codes, letters + 1, len(self.alphabet) + 1)
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        ends = np.cumsum(sizes)
        begins = ends - sizes

        def matched(states: np.ndarray, letter: np.ndarray) -> np.ndarray:
            low, high = self.extend(letter, states[1], states[2])
            return np.stack([states[0], low, high])[:, high > low]

        exact = np.stack([np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), self.words)])
        finished = []
        for step in range(int(kept.max())):
            ready = kept[exact[0]] == step
            finished.append(exact[:, ready])
            exact = exact[:, ~ready]
            exact = matched(exact, letters[ends[exact[0]] - 1 - step])
        waiting = np.concatenate([*finished, exact], axis=1)
        left = (sizes - kept)[waiting[0]]
        waiting = waiting[:, np.argsort(-left, kind="stable")]
        joins = np.searchsorted(np.sort(-left), -np.arange(int(left.max(initial=0)) + 2), side="right")

        # All words have ``place`` letters left at a time; ``spent`` are the matches with an error.
        exact = spent = np.zeros((3, 0), dtype=np.int64)
        every = np.arange(1, len(self.alphabet) + 1)
        for place in range(len(joins) - 2, -1, -1):
            exact = np.concatenate([exact, waiting[:, joins[place + 1] : joins[place]]], axis=1)
            other = np.repeat(exact, len(every), axis=1)
            letter = np.tile(every, exact.shape[1])
            low, high = self.extend(letter, other[1], other[2])
            alive = high > low
            if place:
                # An error in a run of equal letters is the same anywhere in it, so it is tried at one end.
                wanted, next_one = (letters[begins + np.clip(place - i, 0, sizes - 1)] for i in (1, 2))
                alive &= letter != wanted[other[0]]
            other = np.stack([other[0], low, high])[:, alive]
            spent = np.concatenate([spent, other], axis=1)
            if place:
                skipped = exact if place == 1 else exact[:, (wanted != next_one)[exact[0]]]
                spent = np.concatenate([matched(spent, wanted[spent[0]]), other, skipped], axis=1)
                exact = matched(exact, wanted[exact[0]])
        # The words that begin in an interval are those matched from end to start.
        first = np.searchsorted(self.starts, spent[1])
        whole = np.append(self.starts, self.rows)[first] < spent[2]
        pairs = np.unique(spent[0][whole] * self.words + self.word[first[whole]])
        return pairs // self.words, pairs % self.words


def _code_points(words: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")


def _suffix_order(rank: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the length that is compared."""
    size, step = len(rank), 1
    while True:
        following = np.zeros(size, dtype=np.int64)
        following[:-step] = rank[step:] + 1
        keys = rank * (int(rank.max(initial=0)) + 2) + following
        order = np.argsort(keys, kind="stable")
        new = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) > 0)
        rank = np.empty(size, dtype=np.int64)
        rank[order] = new
        if new[-1] == size - 1:
            return order
        step *= 2


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``: how often the runs of Latin letters occur in all texts.

    Only A-Z get lower case. Shorter and rarer words are left out. Null texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def taken() -> pa.RecordBatch:
            found = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= least_letters]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").encode("latin-1", "replace").translate(FOLD).split())
                if len(counts) > COUNTED:
                    yield taken()
        yield taken()

    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])
    return docs.select(text_col).mapInArrow(run, schema).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and its ``near_n`` for all pairs that differ by one edit, once in each direction.

    ``words`` has distinct ``word`` of at least six code points, and ``n``.
    """
    sides = F.explode(F.array(*[F.struct(F.lit(back).alias("back"), end.alias("end")) for back, end in ((True, F.substring("word", 1, ENDS)), (False, F.substring("word", -ENDS, ENDS)))]))
    sided = words.select("word", "n", sides.alias("side")).select("word", "n", "side.*")
    # Ends that few words share are dealt into common blocks, others have a grid of their own.
    crowds = sided.groupBy("back", "end").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("m"))
    shared = max(1, words.count() // BLOCK)
    group = F.when(F.col("m") > 1, F.col("end")).otherwise(F.pmod(F.xxhash64("end"), F.lit(shared)).cast("string"))
    placed = sided.join(crowds, ["back", "end"]).select("word", "n", "back", group.alias("group"), "m", F.pmod(F.xxhash64("word"), "m").alias("own"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("m") - 1))
    indexed = placed.select("word", "n", "back", "group", "m", F.col("own").alias("i"), every.alias("j"))
    asking = placed.select("word", F.lit(None).cast("long").alias("n"), "back", "group", "m", every.alias("i"), F.col("own").alias("j"))
    blocks = (
        indexed.unionByName(asking)
        .groupBy("back", "group", "m", "i", "j")
        .agg(
            F.collect_list(F.when(F.col("n").isNull(), F.col("word"))).alias("asking"),
            F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("indexed"),
        )
        .where((F.size("asking") > 0) & (F.size("indexed") > 0))
        .select("back", "asking", "indexed")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                back, asking, indexed = (batch.column(i)[row] for i in range(3))
                back, asking = back.as_py(), asking.as_py()
                words, counts = (indexed.values.field(i) for i in (0, 1))
                words = words.to_pylist()
                turned = (lambda some: [w[::-1] for w in some]) if back else list
                sizes = np.array([len(w) for w in asking])
                kept = sizes // 2 if back else sizes - sizes // 2
                given, found = WordIndex(turned(words)).one_edit_away(turned(asking), kept)
                if not back:
                    # What shares the first half is found from there.
                    fresh = np.array([asking[a][: len(asking[a]) // 2] != words[b][: len(asking[a]) // 2] for a, b in zip(given, found)], dtype=bool)
                    given, found = given[fresh], found[fresh]
                columns = [pa.array([asking[a] for a in given], pa.string()), pa.array([words[b] for b in found], pa.string()), counts.take(pa.array(found))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "near", "near_n"])

    schema = StructType([StructField("word", StringType()), StructField("near", StringType()), StructField("near_n", LongType())])
    return blocks.mapInArrow(search, schema)


def spelling_variants(docs: DataFrame, text_col: str = "text", times: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of the texts.

    Words are runs of at least six Latin letters that occur five times or more. The
    ``form`` of a word is the commonest that differs by one inserted, deleted or replaced
    letter, the first in code-point order of several, if it is at least ``times`` as
    common as the word. Following forms leads to the ``root``, the word itself if it has
    none. ``n_near`` counts the words one edit away. Null and empty texts and empty tables
    have no words; repeated rows count each time.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, text_col).checkpoint()
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = F.col("best.near_n") >= times * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"),
        F.when(common, F.col("best.near_n")).alias("form_n"),
    ).checkpoint()
    forms = formed.where(F.col("form").isNotNull()).select("word", "form")
    # Each step multiplies the count, so the way to the root is short.
    onward = forms.toDF("root", "next")
    roots, moving = None, forms.withColumnRenamed("form", "root")
    while not moving.isEmpty():
        stepped = moving.join(onward, "root", "left").checkpoint()
        arrived = stepped.where(F.col("next").isNull()).select("word", "root")
        roots = arrived if roots is None else roots.unionByName(arrived)
        moving = stepped.where(F.col("next").isNotNull()).select("word", F.col("next").alias("root"))
    if roots is None:
        return formed.select("word", "form", F.col("word").alias("root"), "n", "n_near", "form_n")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
