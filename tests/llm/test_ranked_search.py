"""Ranked search against scores of all documents, computed one by one."""

import math
import random
import re
from collections import Counter

from thoraxkit.llm import ranked_search
from thoraxkit.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def _expected(docs, queries, k):
    found = [(i, _terms(t)) for i, t in docs if i is not None]
    with_terms = [n for _, n in found if n]
    total = sum(sum(n.values()) for n in with_terms)
    found_in = Counter(term for n in with_terms for term in n)
    rows = set()
    for item, text in queries:
        scores = []
        for doc, terms in found:
            m = 75 + 25 * sum(terms.values()) * len(with_terms) // max(1, total)
            score = 0
            for term, times in _terms(text).items():
                if terms[term]:
                    weight = math.floor(1000 * math.log((2 * len(with_terms) + 2) / (2 * found_in[term] + 1)))
                    score += times * weight * (10**9 * terms[term] // (1000 * terms[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


def _rows(found):
    return {(r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()}


def _corpus(chance):
    words = [f"Word{i}" for i in range(400)] + ["Ärger", "x1", "été"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(chance.choices(words, weights, k=chance.choice([3, 30, 300])))) for i in range(900)]
    # Odd documents: none, without terms, copies, one very long, one term very often.
    docs += [(900, None), (901, ""), (902, "...\x7f"), (903, docs[5][1]), (904, docs[5][1]), (905, "word7-" * 40_000), (906, " ".join(words * 90)), (None, "word3")]
    queries = [(i, " ".join(chance.choices(words, k=chance.choice([1, 8, 40])))) for i in range(40)]
    queries += [(40, None), (41, "unheard-of"), (42, "word1 WORD1, word2"), (43, docs[5][1])]
    return docs, queries


def test_results_match_scores_of_all_documents(spark):
    docs, queries = _corpus(random.Random(8))
    given = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    assert _rows(search_documents(given, asked)) == _expected(docs, queries, 20)


def test_many_shards_and_blocks_of_queries_give_the_same(spark, monkeypatch):
    docs, queries = _corpus(random.Random(9))
    given, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id int, text string")
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 100)
    assert _rows(search_documents(given.repartition(9), asked, k=3)) == _expected(docs, queries, 3)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), queries).count() == 0
    assert search_documents(docs, queries.limit(0)).count() == 0
