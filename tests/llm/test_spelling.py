"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from thoraxkit.llm import spelling
from thoraxkit.llm.spelling import spelling_variants


def _one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def _expected(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best is not None and words[best] >= 5 * words[word]:
            forms[word] = best
    rows = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(near[word]), words.get(forms.get(word))))
    return rows


def _rows(found):
    return {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found.select("word", "form", "root", "n", "n_near", "form_n").collect()}


def _counts(chance):
    """Few letters, so that words lie close together, and chains of ever commoner words."""
    words = {"".join(chance.choices("abé", k=chance.randint(5, 9))) for _ in range(500)}
    counts = {w: chance.choice([3, 5, 6, 40, 300]) for w in words}
    return counts | {"walking": 5, "wallking": 25, "wallkingß": 130, "wallkings": 130, "x" * 400: 30, "x" * 401: 5, "Ärzten": 6}


def _texts(counts, chance):
    runs = [w for w, n in counts.items() for _ in range(n)]
    chance.shuffle(runs)
    signs = [" ", "\n", "-", "1", "漢", "_", "\xb5"]
    return ["".join(w.replace("b", "B") + chance.choice(signs) for w in runs[i::50]) for i in range(50)] + [None, "", "...", "short"]


def test_variants_match_all_pairs(spark):
    chance = random.Random(6)
    counts = _counts(chance)
    docs = spark.createDataFrame([(t, "x") for t in _texts(counts, chance)], "text string, word string").repartition(3)
    expected = _expected(Counter(counts))
    got = _rows(spelling_variants(docs))
    assert got == expected
    assert ("walking", "wallking", "wallkings", 5, 1, 25) in got


def test_crowded_ends_fill_a_grid_of_blocks(spark, monkeypatch):
    chance = random.Random(7)
    counts = _counts(chance)
    monkeypatch.setattr(spelling, "BLOCK", 20)
    monkeypatch.setattr(spelling, "TOGETHER", 7)
    docs = spark.createDataFrame([(t,) for t in _texts(counts, chance)], "text string")
    assert _rows(spelling_variants(docs)) == _expected(Counter(counts))


def test_texts_without_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
