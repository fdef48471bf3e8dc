"""What filters remove from a corpus in every order in which they can run.

Each filter keeps the ids of the documents that fail it as sorted lists, one per
part of the corpus and range of ids, so no list grows with the corpus.  Unions and
differences of these lists, found by searching the shorter one within the longer, give the
documents that a filter removes after any set of others; their sizes are then summed over the ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved, text_batches, text_or_empty

RANGE_BITS = 16  # ids in one range: 65,536
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
FOLLOWING_BYTES = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but its first
MARKS = b"#$%&*|"


def text_failures(docs: DataFrame) -> DataFrame:
    """Which of five checks each text fails: the columns ``doc_id``, ``lang`` and A to E.

    A: under 200 words.  B: under half of the words are different.  C: over 3% of the
    characters are capitals A-Z.  D: it holds any of ``#$%&*|``.  E: a smaller document id has the
    same text.  NULL counts as the empty text.  A row without an id never fails E, nor
    do rows that share the smallest id.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            fails, digests = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = text.split()
                chars = len(text.translate(None, FOLLOWING_BYTES))
                plain = len(text.translate(None, MARKS))
                capitals = len(text) - len(text.translate(None, CAPITALS))
                fails.append((len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * chars,
                              plain < len(text)))
                digests.append(hashlib.sha256(text).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(digests, pa.binary()),
                 *[pa.array(f, pa.bool_()) for f in zip(*fails)]], ["doc_id", "lang", "digest", *"ABCD"])

    read = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                       text_or_empty().alias("text"))
    checked = saved(read.mapInArrow(check, "doc_id bigint, lang string, digest binary, A boolean, B boolean, C boolean, D boolean"),
                    "text_checks")
    # Joined by digest and id, so that the rows of a frequent text do not meet in one task.
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("digest", "doc_id", F.lit(False).alias("E"))
    repeats = F.coalesce("E", F.col("doc_id").isNotNull())
    return checked.join(first, ["digest", "doc_id"], "left").select("doc_id", "lang", *"ABCD", repeats.alias("E"))


def posting_lists(rows: DataFrame, part: Column, flags: Sequence[str]) -> DataFrame:
    """Per part and range of row numbers the number of rows, and per flag the sorted numbers of those that have it.

    Rows are numbered as they are stored: documents without an id, or with a repeated one, count each for itself.
    """
    number = F.monotonically_increasing_id()
    numbered = saved(rows.select(part.alias("part"), *flags), "audited_rows").select("*", number.alias("_number"))
    place = F.col("_number").bitwiseAND(F.lit((1 << RANGE_BITS) - 1)).cast("int")
    return (numbered.groupBy("part", F.shiftright("_number", RANGE_BITS).alias("range"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.sort_array(F.collect_list(F.when(F.col(f), place))).alias(f) for f in flags]))


def found_in(some: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of ``some`` ids whether it is in the sorted ``ids``; each search starts where the last ended."""
    at = np.searchsorted(ids, some)
    return ids[np.minimum(at, len(ids) - 1)] == some if len(ids) else np.zeros(len(some), bool)


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ids of two sorted lists in order: what the longer one lacks is put in its place."""
    short, long = sorted((a, b), key=len)
    new = short[~found_in(short, long)]
    return np.insert(long, np.searchsorted(long, new), new)


def removals(lists: DataFrame, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """Per part, filter and set of filters that ran before it, what the filter removes.

    ``before`` has a bit for each filter that ran, ``gone`` rows were removed by
    them, ``failing`` rows fail this filter, ``removed`` of them were still there, and ``lost_<mark>`` of
    these have the mark.
    """
    names = ["part", "filter", "before", "gone", "failing", "removed", *[f"lost_{m}" for m in marks]]
    schema = "part string, filter int, before int, " + ", ".join(f"{n} bigint" for n in names[3:])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                ids = {f: batch.column(f)[i].values.to_numpy() for f in [*filters, *marks]}
                unions = [np.zeros(0, np.int32)]
                for before in range(1, 1 << len(filters)):
                    newest = before.bit_length() - 1
                    unions.append(union(unions[before - (1 << newest)], ids[filters[newest]]))
                for before, gone in enumerate(unions):
                    for k, name in enumerate(filters):
                        if not before >> k & 1:
                            removed = ids[name][~found_in(ids[name], gone)]
                            lost = [int(found_in(removed, ids[m]).sum()) for m in marks]
                            out.append((batch.column("part")[i].as_py(), k, before, len(gone), len(ids[name]), len(removed), *lost))
            types = [pa.string(), pa.int32(), pa.int32(), *[pa.int64()] * (len(names) - 3)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else
                                             [pa.array([], t) for t in types], names)

    return (lists.select("part", *filters, *marks).mapInArrow(merge, schema)
            .groupBy("part", "filter", "before").agg(*[F.sum(n).alias(n) for n in names[3:]]))


def audit_orders(rows: DataFrame, part: Column, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """Every filter of every order of ``filters``, per part of the corpus.

    ``filters`` and ``marks`` are boolean columns of ``rows``; a NULL is no failure and no mark.
    Returns ``part``, ``filter_order``, ``step`` (from 1), ``filter``, ``kept`` after this step, ``removed`` here,
    ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing this filter only),
    ``lost_<mark>`` (removed here with the mark) and ``shapley``: what the filter
    removes, summed over all orders.  Without rows there are no parts.
    """
    n = len(filters)
    lists = saved(posting_lists(rows, part, [*filters, *marks]), "posting_lists")
    sizes = lists.groupBy("part").agg(F.sum("n_rows").alias("n_rows"))
    found = removals(lists, filters, marks)
    ran = F.bit_count("before")
    orders_with_set = F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)])[ran]
    alone = F.array(*[F.lit((1 << n) - 1 - (1 << k)) for k in range(n)])[F.col("filter")]
    each = Window.partitionBy("part", "filter")
    found = found.select("*", F.sum(F.col("removed") * orders_with_set).over(each).alias("shapley"),
                         F.max(F.when(F.col("before") == alone, F.col("removed"))).over(each).alias("unique_fails"))
    steps = [("".join(filters[k] for k in order), i + 1, filters[k], k, sum(1 << b for b in order[:i]))
             for order in permutations(range(n)) for i, k in enumerate(order)]
    places = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, name string, filter int, before int")
    return (found.join(F.broadcast(places), ["filter", "before"]).join(sizes, "part")
            .select("part", "filter_order", "step", F.col("name").alias("filter"),
                    (F.col("n_rows") - F.col("gone") - F.col("removed")).alias("kept"), "removed",
                    (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails",
                    *[f"lost_{m}" for m in marks], "shapley"))
