"""Mixing sources to target weights by distributed prefix sums.

Every document gets a random key that depends only on a seed, its id and its text, so
reruns agree.  Within each source the documents are laid out in key order and
the mix takes them from the front until the source's budget is used up, going
round again when the budget exceeds the source.  Keys are uniform, so equal
key intervals are a range partitioning that needs no sampling: a source with
n documents is cut into about sqrt(n) ranges of sqrt(n) documents.  Sums run
within each range, then over the ranges' totals, and no task holds a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import WORD, saved, text_or_empty

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source its total size and its target share of the size of all sources.

    ``sizes`` has one row per part of a source with ``source`` and ``size``.
    Sources in code-point order, NULL last, take the weights in turn.  A target
    never exceeds ``max_epochs`` times the source; what is cut off goes to the
    others by weight.  The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)) + 1)
    cap = F.lit(float(max_epochs)) * F.col("source_size")
    # Sources reach their cap in order of cap / weight. With the earlier ones at their caps,
    # the rest share what is left at `level` per unit of weight.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    shared = (totals.withColumn("weight", weight).withColumn("cap", cap)
              .withColumn("level", left / F.sum("weight").over(onward)))
    final = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return shared.select("source", "source_size",
                         F.coalesce(F.least("cap", final * F.col("weight")), F.col("cap")).alias("target"))


def _measured(docs: DataFrame, seed: int, *columns: Column) -> DataFrame:
    """``columns`` of every document with its source, its words and its random key.

    The text is part of the key, so that documents without an id do not share one.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), text_or_empty()), 1)
    return docs.select(*columns, F.col("source").alias("source"), key.alias("key"),
                       F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size"))


def _with_taken(rows: DataFrame, measured: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to ``rows``, which are those of ``measured`` with any other columns."""
    n_ranges = max(1, int(measured.count() ** 0.5))
    # NULL sources need an ordinary value to be joined on; the mark keeps it apart from all names.
    place = {"range": F.floor(F.col("key") / F.lit(2.0 ** 63) * n_ranges),
             "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))}

    sums = saved(measured.withColumns(place).groupBy("source_key", "source", "range").agg(F.sum("size").alias("size")), "mixing")
    targets = source_targets(sums, weights, max_epochs)
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (sums.withColumn("offset", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select("source_key", "range", "offset", "source_size", "target"))

    within = (Window.partitionBy("source_key", "range").orderBy("key", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (rows.withColumns(place).withColumn("upto", F.sum("size").over(within))
              .join(ranges, ["source_key", "range"]))
    budget = F.round("target").cast("bigint")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    start = F.col("offset") + F.col("upto") - F.col("size")
    last = F.least(F.greatest(budget - rounds * F.col("source_size") - start, F.lit(0)), F.col("size"))
    return placed.withColumn("taken", (rounds * F.col("size") + last).cast("bigint"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = 0) -> DataFrame:
    """How many words the mix takes of every document; one row per row of ``docs``.

    Returns ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (of its
    source) and ``taken``.  The words taken of a source add up to its target,
    rounded: every document is taken whole as often as the budget goes round, and the last round
    ends inside one document.  Documents without words are never taken.  Rows
    that repeat an id and text follow each other in the order, and
    NULL is a source of its own.  No rows give no rows; other columns are ignored.
    """
    measured = saved(_measured(docs, seed, F.col("doc_id").alias("doc_id")), "mixing")
    return _with_taken(measured, measured, weights, max_epochs).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                    seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``.

    Texts are not cut, so the document in which a source's budget ends counts as
    taken.  Each row is planned for itself, whether it shares its id with others or has none.
    """
    measured = saved(_measured(docs, seed), "mixing")
    rows = _measured(docs, seed, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return (_with_taken(rows, measured, weights, max_epochs).where("taken > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), copies))).select("_row.*"))
