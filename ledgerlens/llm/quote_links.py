"""Conversations from messages that quote each other.

A reply often repeats what it answers behind ``>`` marks, nested when that was a
reply itself.  Quoted paragraphs are normalised and hashed and joined to the
latest message before the reply that wrote them; one that was quoted in part is
found by its sentences.  The links give the reply
tree, and the messages come back in reply order without what they quote.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved, text_batches, text_or_empty
from ledgerlens.operators.ranking import global_rank

MARKS = re.compile(r"\s{0,3}((?:>[ \t]?)+)")
# The line that mail programs put before a quotation.
SAID = re.compile(r".{0,200}\b(?:wrote|writes|said|schrieb|a écrit|escribió)\s?:\s*", re.I)


SENTENCE_END = re.compile(r"(?<=[.!?…])[\"'”’»)]*\s+")


def paragraph_hash(lines: list[str]) -> int:
    """A signed 64-bit hash that ignores case and how the paragraph is wrapped."""
    return xxhash.xxh64_intdigest(" ".join(" ".join(lines).split()).casefold().encode()) - (1 << 63)


def sentence_hashes(lines: list[str]) -> list[int]:
    """The hashes of a paragraph's sentences."""
    return [paragraph_hash([s]) for s in SENTENCE_END.split(" ".join(lines)) if s.strip()]


def parse_quotes(text: str) -> tuple[str, list[tuple[int, list[int]]], list[tuple[int, int, list[int]]]]:
    """A message's own text, its own paragraphs as hash and sentences' hashes, and its quoted ones with their level before."""
    lines = []
    for line in text.splitlines():
        marks = MARKS.match(line)
        lines.append((marks[1].count(">"), line[marks.end():]) if marks else (0, line))
    own, written, quoted, paragraph = [], [], [], []
    for i, (level, line) in enumerate([*lines, (-1, "")]):
        introduces = level >= 0 and SAID.fullmatch(line) and i + 1 < len(lines) and lines[i + 1][0] > level
        blank = not line.strip() or introduces
        if paragraph and (blank or level != before):
            found = paragraph_hash(paragraph), sentence_hashes(paragraph)
            written.append(found) if before == 0 else quoted.append((before, *found))
            paragraph = []
        if not blank:
            paragraph.append(line)
        if level == 0 and not introduces:
            own.append(line)
        before = level
    return "\n".join(own).strip(), written, quoted


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sentences = pa.list_(pa.int64())
    link = pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("sentences", sentences)]))
    for batch in text_batches(batches):
        own, written, quoted = zip(*map(parse_quotes, batch.column("text").to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("message"), batch.column("role"), pa.array(own, pa.string()),
             pa.array([[h for h, _ in w] for w in written], sentences), pa.array([[h for _, s in w for h in s] for w in written], sentences),
             pa.array([[{"level": n, "hash": h, "sentences": s} for n, h, s in q] for q in quoted], link)],
            ["message", "role", "text", "written", "sentences", "quoted"])


def latest_writers(passages: DataFrame, written: DataFrame) -> DataFrame:
    """``passages`` with ``original``: the latest turn before their own ``turn`` that wrote the same ``hash``, or NULL.

    ``written`` has a row for each ``conversation``, ``turn`` and ``hash`` that it wrote, repeats allowed.
    """
    key = ["conversation", "hash"]
    spans = written.groupBy(key).agg(F.min("turn").alias("first"), F.max("turn").alias("last"))
    seen = saved(passages.join(spans, key, "left"), "quote_links")
    between = F.coalesce((F.col("first") < F.col("turn")) & (F.col("turn") <= F.col("last")), F.lit(False))
    clear = seen.where(~between).withColumn("original", F.when(F.col("last") < F.col("turn"), F.col("last"))).drop("first", "last")
    between = seen.where(between).drop("first", "last")
    if between.isEmpty():
        return clear
    # In one order of all turns that wrote a passage or ask for it, the writer before an asking turn has the number of writers so far.
    asking = between.select(*key, "turn").distinct().withColumn("writes", F.lit(0))
    writing = written.join(asking.select(key).distinct(), key, "left_semi").where("turn IS NOT NULL").select(*key, "turn").distinct()
    ranked = global_rank(asking.unionByName(writing.withColumn("writes", F.lit(1))), [F.col(c) for c in (*key, "turn", "writes")],
                         running={"writers": "writes"})
    before = ranked.where("writes = 0").select(*key, "turn", "writers").join(
        ranked.where("writes = 1").select("writers", F.col("turn").alias("original")), "writers").drop("writers")
    return clear.unionByName(between.join(saved(before, "quote_links"), [*key, "turn"]))


def answered(found: DataFrame, written: DataFrame) -> DataFrame:
    """The turn that each ``message`` answers, ``reply_to``, from the links of its first-level quotations.

    Short paragraphs may have been written again since.  So when the links differ, the earliest
    counts if that turn wrote all that is quoted, else the latest.
    """
    ends = saved(found.groupBy("message").agg(F.min("original").alias("earliest"), F.max("original").alias("latest")), "quote_links")
    split = found.join(ends.where("earliest < latest"), "message").where("original > earliest")
    elsewhere = split.join(written.withColumnRenamed("turn", "earliest"), ["conversation", "hash", "earliest"], "left_anti")
    elsewhere = elsewhere.select("message").distinct().withColumn("several", F.lit(True))
    return ends.join(elsewhere, "message", "left").select(
        "message", F.when(F.col("several"), F.col("latest")).otherwise(F.col("earliest")).alias("reply_to"))


def reply_order(messages: DataFrame) -> DataFrame:
    """Link messages by what they quote; one row per row of ``messages``.

    ``messages`` has ``conv_id``, ``turn`` (its order in time), ``role`` and ``text``.  Returns ``conv_id``,
    ``turn``, ``role``, ``reply_to`` (turn of the latest earlier message that wrote what it quotes at the first level;
    if no single one did, the latest that wrote a part), ``thread`` (turn of the message that began the exchange), ``depth``
    (replies in between), ``links`` (quoted paragraphs of any level found in earlier messages, whole or by a sentence)
    and ``text`` without quotations.  Sorted by conversation, thread, depth and
    turn, every message follows the one that it answers.

    Messages that quote nothing known begin a thread.  NULL texts are empty; a
    NULL conv_id is a conversation of its own, and messages without a turn are
    never linked.  Rows that repeat a turn are linked alike.  Other columns are ignored.
    """
    # Ids are compared as structs, in which NULL equals NULL.
    read = messages.select(F.struct("conv_id", "turn").alias("message"), "role", text_or_empty().alias("text"))
    kind = read.schema["message"].dataType.simpleString()
    parsed = saved(read.mapInArrow(_parse, f"message {kind}, role string, text string, written array<bigint>, sentences array<bigint>, "
                                           "quoted array<struct<level int, hash bigint, sentences array<bigint>>>")
                   .withColumn("row", F.monotonically_increasing_id()), "quote_links")
    conversation = F.struct("message.conv_id").alias("conversation")

    def written(kind: str) -> DataFrame:
        return parsed.select(conversation, "message.turn", F.explode(kind).alias("hash"))

    passages = parsed.select(conversation, "message", "message.turn", "row", F.posexplode("quoted").alias("place", "q"))
    whole = saved(latest_writers(passages.select("conversation", "message", "turn", "row", "place", "q.level", "q.hash", "q.sentences"),
                                 written("written")), "quote_links")
    found = whole.where("original IS NOT NULL").select("conversation", "message", "level", "hash", "original")
    partly = whole.where("original IS NULL").drop("original", "hash")
    if not partly.isEmpty():
        # A quoted part of a paragraph is one link. Its writer wrote all the sentences, so it is no later than the latest writer of any.
        sentences = latest_writers(partly.withColumn("hash", F.explode("sentences")).drop("sentences"), written("sentences"))
        found = found.unionByName(
            sentences.where("original IS NOT NULL").groupBy("conversation", "message", "row", "place", "level")
            .agg(F.min("original").alias("original")).drop("row", "place").withColumn("hash", F.lit(None).cast("bigint")))
    found = saved(found, "quote_links")
    replies = saved(found.groupBy("message").agg(F.count(F.lit(1)).alias("links"))
                    .join(answered(found.where("level = 1"), written("written")), "message", "left"), "quote_links")

    # Each round doubles how far back a reply has been followed, for those that have not yet arrived.
    moving = ahead = saved(replies.where("reply_to IS NOT NULL").select(
        "message", F.struct("message.conv_id", F.col("reply_to").alias("turn")).alias("above"), F.lit(1).alias("depth")), "quote_links")
    arrived = []
    while not moving.isEmpty():
        further = ahead.select(F.col("message").alias("above"), F.col("above").alias("higher"), F.col("depth").alias("more"))
        step = saved(moving.join(further, "above", "left").select(
            "message", F.coalesce("higher", "above").alias("above"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("higher").isNotNull().alias("moved")), "quote_links")
        arrived.append(step.where("NOT moved").drop("moved"))
        moving = step.where("moved").drop("moved")
        ahead = reduce(DataFrame.unionByName, arrived, moving)

    return (parsed.join(replies, "message", "left").join(ahead, "message", "left")
            .select("message.conv_id", "message.turn", "role", "reply_to",
                    F.coalesce("above.turn", "message.turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.coalesce("links", F.lit(0)).cast("bigint").alias("links"), "text"))
