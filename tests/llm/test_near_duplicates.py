"""Groups of near copies against a comparison of all pairs."""

import random
import re
from math import comb

from thoraxkit.llm.components import components
from thoraxkit.llm.near_duplicates import BANDS, ROWS, _least_matches, near_duplicate_groups


def _least(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_a_random_graph(spark):
    chance = random.Random(3)
    links = [(chance.randint(0, 300), chance.randint(0, 300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 440)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame([*links, (None, 1)], "u long, v long")).collect()}
    assert got == _least(links, {n for a, b in links if a != b for n in (a, b)})


def test_few_pairs_at_the_threshold_are_missed():
    """The chance that no band agrees, and that too few minima do, at a similarity of 0.85."""
    n, p = ROWS * BANDS, 0.85
    no_band = (1 - p**ROWS) ** BANDS
    too_few = sum(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(_least_matches(85)))
    assert no_band + too_few < 11e-6


def test_groups_match_all_pairs(spark):
    chance = random.Random(4)
    vocabulary = [f"word{i}" for i in range(3000)]
    texts = []
    for _ in range(12):
        words = chance.choices(vocabulary, k=chance.choice([20, 90, 300]))
        for _ in range(12):
            copy = list(words)
            for _ in range(chance.randint(0, 5)):
                copy[chance.randrange(len(copy))] = chance.choice(vocabulary)
            texts.append(" ".join(copy))
    # A group that drifts: only neighbours are similar enough, and many others nearly are.
    words = chance.choices(vocabulary, k=200)
    for _ in range(90):
        words[chance.randrange(len(words))] = chance.choice(vocabulary)
        texts.append(" ".join(words))
    # Odd texts: none, blank, short ones that are equal but for case, and exact copies.
    texts += [None, "", " \n", "Two words", "two\tWORDS", "two words more", texts[0].upper(), texts[0]]
    order = list(range(len(texts)))
    chance.shuffle(order)
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(order, texts)], "doc_id long, text string, n_shingles string")
    sets = {i: _shingles(t) for i, t in zip(order, texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = _least(links, sets)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), c, c == i) for i, c in expected.items()}


def test_rows_without_an_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "the same few words here"), (4, "the same few words here"), (4, "the same few words here")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == [(4, 4, True), (4, 4, True), (None, None, True)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
