import random

from ledgerlens.llm import quote_links

# A made-up exchange: Bo answers Ann, Cy answers Bo with both quoted, Di starts anew, Ed quotes one paragraph of Ann.
MAILS = [
    (1, 0, "ann", "Shall we meet?\n\nI can do Monday.", "x"),
    (1, 1, "bo", "Monday is fine.\n\nAnn wrote:\n> Shall we\n> meet?\n>\n> I can do Monday.", "x"),
    (1, 2, "cy", "Me too.\n> Monday  is FINE.\n>> Shall we meet?", "x"),
    (1, 3, "di", "Other matter.", "x"),
    (1, 4, "ed", "> I can do Monday.\n\nNot me.", "x"),
    (2, 0, "fy", "> Shall we meet?\nNot in this conversation.", "x"),
    (2, 1, "gil", None, "x"), (2, 1, "gil", None, "x"), (None, 0, "hal", "Hello", "x"), (None, 1, "ida", "> Hello\nHi", "x"),
    (3, None, "jo", "> Hello", "x"),
]


def test_reply_order(spark):
    table = spark.createDataFrame(MAILS, "conv_id int, turn int, role string, text string, above string")
    rows = quote_links.reply_order(table).collect()
    assert len(rows) == len(MAILS)
    found = {r.role: (r.reply_to, r.thread, r.depth, r.links, r.text) for r in rows}
    assert found == {
        "ann": (None, 0, 0, 0, "Shall we meet?\n\nI can do Monday."), "bo": (0, 0, 1, 2, "Monday is fine."),
        "cy": (1, 0, 2, 2, "Me too."), "di": (None, 3, 0, 0, "Other matter."), "ed": (0, 0, 1, 1, "Not me."),
        "fy": (None, 0, 0, 0, "Not in this conversation."), "gil": (None, 1, 0, 0, ""), "hal": (None, 0, 0, 0, "Hello"),
        "ida": (0, 0, 1, 1, "Hi"), "jo": (None, None, 0, 0, "")}
    assert quote_links.reply_order(table.where("false")).count() == 0


def test_long_chains_of_replies(spark):
    mails = [(1, i, f"Message number {i}." + (f"\n> Message number {i - 1}." if i else "")) for i in range(40)]
    rows = quote_links.reply_order(spark.createDataFrame(mails, "conv_id int, turn int, text string").selectExpr("*", "'a' AS role")).collect()
    assert {(r.turn, r.thread, r.depth) for r in rows} == {(i, 0, i) for i in range(40)}


def test_a_part_of_a_paragraph_is_found_by_its_sentences(spark):
    # Made-up messages: the second quotes one sentence of the first, the third the end of a paragraph of the second.
    mails = [(1, 0, "a", "The train leaves at nine. Shall I book\nseats for all? It is cheap."), (1, 1, "b", "> Shall I book seats for all?\nYes. Two of us come. Thanks."),
             (1, 2, "c", "> Two of us come. Thanks.\n\nNoted."), (1, 3, "d", "> Nobody wrote this. Nor this.\nNew matter.")]
    rows = quote_links.reply_order(spark.createDataFrame(mails, "conv_id int, turn int, role string, text string")).collect()
    assert {r.role: (r.reply_to, r.thread, r.depth, r.links) for r in rows} == {
        "a": (None, 0, 0, 0), "b": (0, 0, 1, 1), "c": (1, 0, 2, 1), "d": (None, 3, 0, 0)}


def plain_replies(messages):
    """For each turn of one conversation the turn it answers and its links, by looking through all turns before it."""
    parsed = {turn: quote_links.parse_quotes(text) for turn, text in messages}
    wrote = {turn: {h for h, _ in written} for turn, (_, written, _) in parsed.items()}
    said = {turn: {h for _, s in written for h in s} for turn, (_, written, _) in parsed.items()}
    found = {}
    for turn, (_, _, quoted) in parsed.items():
        def latest(passage, by):
            return max((t for t in by if t < turn and passage in by[t]), default=None)

        links = []
        for level, passage, sentences in quoted:
            original = latest(passage, wrote)
            if original is None:
                passage, original = None, min((t for t in (latest(s, said) for s in sentences) if t is not None), default=None)
            if original is not None:
                links.append((level, passage, original))
        first = [(p, o) for level, p, o in links if level == 1]
        earliest = min((o for _, o in first), default=None)
        whole = all(o == earliest or p in wrote[earliest] for p, o in first)
        found[turn] = (earliest if whole else max(o for _, o in first), len(links))
    return found


def test_repeated_paragraphs_go_to_the_latest_writer(spark):
    # Made-up messages: "Thanks." is written three times; the last reply quotes all of message 2, part of which was written again since.
    mails = [(0, "Thanks."), (1, "Thanks."), (2, "Thanks.\n\nSee you at nine."), (3, "> Thanks.\n\nWelcome."), (4, "Thanks."),
             (5, "> Thanks.\n>\n> See you at nine.\n\nGood."), (6, "> See you at nine.\n>\n> Welcome.\n\nBoth.")]
    assert {t: r for t, (r, _) in plain_replies(mails).items()} == {0: None, 1: None, 2: None, 3: 2, 4: None, 5: 2, 6: 3}
    rng = random.Random(5)
    short = ["Thanks.", "Yes. Fine.", "No.", "Fine.", "See you. Thanks."]
    conversations = {1: mails}
    for conv in range(2, 8):
        conversations[conv] = [(turn, "\n\n".join(("> " * rng.choice([0, 0, 1, 1, 2]) + rng.choice(short)) for _ in range(rng.randint(1, 4))))
                               for turn in range(25)]
    rows = [(conv, turn, "a", text) for conv, own in conversations.items() for turn, text in own]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(3)
    got = {(r.conv_id, r.turn): (r.reply_to, r.links) for r in quote_links.reply_order(table).collect()}
    assert got == {(conv, turn): r for conv, own in conversations.items() for turn, r in plain_replies(own).items()}
