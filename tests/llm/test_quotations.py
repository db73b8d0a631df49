"""Conversations from quotations. All messages are made up for the test."""

from thoraxkit.llm.quotations import link_quotations, parse

MESSAGES = [
    (10, 1, "Shall we meet on Monday?\n\nOr later in the week?"),
    # Quotes one paragraph, wrapped anew and with other spacing.
    (11, 2, "Monday is fine.\n\nOn Friday A wrote:\n> Shall we  meet\n> on Monday?"),
    # Quotes an answer and the question beneath it.
    (12, 3, "Good.\nOn Friday B wrote:\n> Monday is fine.\n>\n>> Shall we meet\n>> on Monday?"),
    # The answer that it quotes is lost, the question isn't.
    (13, 4, "> Not for me.\n> > Or later in the week?\nThen Thursday."),
    (14, 5, "Another topic"),
    (15, 6, "Another topic"),
    (16, 7, "> Another topic\nYes."),
    # Quotes only what is written later.
    (9, 0, "> Good.\nEarly."),
]


def test_replies_follow_what_they_quote(spark):
    rows = link_quotations(spark.createDataFrame([(*m, "x") for m in MESSAGES], "message_id long, sent_at long, text string, position string")).collect()
    assert {r.message_id: (r.conversation_id, r.parent_id, r.position) for r in rows} == {
        10: (10, None, 0), 11: (10, 10, 1), 12: (10, 11, 2), 13: (10, 10, 1), 14: (14, None, 0), 15: (15, None, 0), 16: (14, 14, 1), 9: (9, None, 0),
    }
    assert {r.message_id: r.text for r in rows if r.message_id in (12, 13)} == {12: "Good.", 13: "Then Thursday."}


def test_equal_answers_in_long_conversations(spark):
    """Mails quote three earlier ones, so a reply never shows all that its parent quotes."""
    rows = []
    for c in (0, 100):
        turns = [f"Topic {c}", "Go on.", f"Detail {c}", f"More on {c}", "Yes, thanks", f"Next {c}", "Yes, thanks", f"Last {c}"]
        for t, turn in enumerate(turns):
            quotes = ["> " * k + turns[t - k] for k in range(1, min(t, 3) + 1)]
            rows.append((c + t, c + t, "\n".join([turn, *quotes])))
    linked = link_quotations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.parent_id, r.position) for r in linked} == {c + t: (c, c + t - 1 if t else None, t) for c in (0, 100) for t in range(8)}


def test_a_conversation_of_ten_thousand_turns(spark):
    rows = [(t, t, f"Turn {t}" + (f"\n> Turn {t - 1}" if t else "")) for t in range(10_000)]
    linked = link_quotations(spark.createDataFrame(rows, "message_id long, sent_at long, text string"))
    assert linked.where("conversation_id = 0 and position = message_id").count() == 10_000


def test_levels():
    assert parse("a\n> b\n> > c\n>>c2\n\nd") == ("a\n\nd", [(0, "a"), (1, "b"), (2, "c c2"), (0, "d")])
    # A form feed ends no line, so what follows it is still quoted.
    assert parse("> first\x0csecond part\nmy answer")[0] == "my answer"


def test_odd_rows(spark):
    rows = [(None, 1, "x"), (2, None, "> x"), (3, 5, None), (4, 6, ">"), (5, 7, "same"), (5, 7, "same"), (6, 8, "> same\nyes")]
    messages = spark.createDataFrame(rows, "message_id long, sent_at long, text string")
    got = sorted(((r.message_id, r.text, r.parent_id) for r in link_quotations(messages).collect()), key=str)
    assert got == sorted([(None, "x", None), (2, "", None), (3, "", None), (4, "", None), (5, "same", None), (5, "same", None), (6, "yes", 5)], key=str)
    assert link_quotations(messages.limit(0)).count() == 0
