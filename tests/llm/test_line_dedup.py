"""Shared lines go everywhere but in the smallest document that holds them."""

from thoraxkit.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, row string, n_lines string"


def _run(spark, rows, **options):
    docs = spark.createDataFrame([(i, text, f"r{i}", "old") for i, text in rows], SCHEMA)
    return {(r.doc_id, r.text, r.row): (r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, **options).collect()}


def test_shared_lines_stay_in_the_smallest_id(spark):
    got = _run(
        spark,
        [
            (3, "  Subscribe TODAY for news\t\nown words of three\nshort"),
            (1, "subscribe today for news\nSubscribe today for news\nshort"),
            (2, "ÉCOLE publique du lac"),
            (4, "École PUBLIQUE du lac\nécole publique du lac"),
        ],
    )
    assert got == {
        (1, "subscribe today for news\nSubscribe today for news\nshort", "r1"): (3, 0),
        (3, "own words of three\nshort", "r3"): (3, 1),
        (2, "ÉCOLE publique du lac", "r2"): (1, 0),
        # Only A-Z are compared without case, so the accented capital counts.
        (4, "école publique du lac", "r4"): (2, 1),
    }


def test_odd_rows(spark):
    got = _run(spark, [(1, None), (2, ""), (3, "\n\n"), (None, "a line of a nameless row"), (5, "a line of a nameless row")])
    assert got == {
        (1, "", "r1"): (1, 0),
        (2, "", "r2"): (1, 0),
        (3, "\n\n", "r3"): (3, 0),
        (None, "a line of a nameless row", "rNone"): (1, 0),
        (5, "a line of a nameless row", "r5"): (1, 0),
    }
    assert _run(spark, []) == {}


def test_repeated_rows_are_one_document(spark):
    docs = spark.createDataFrame([(2, "the very same line"), (2, "the very same line"), (7, "x\nthe very same line")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in drop_repeated_lines(docs).collect()) == [
        (2, "the very same line"),
        (2, "the very same line"),
        (7, "x"),
    ]


def test_threshold_counts_documents(spark):
    rows = [(i, "a line in three of them") for i in (1, 2, 3)]
    assert all(dropped == 0 for _, dropped in _run(spark, rows, min_documents=4).values())
    assert sum(dropped for _, dropped in _run(spark, rows, min_documents=3).values()) == 2
