"""Rankings: global ranks, running shares, top-N and quartile scores.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one task.
:func:`global_rank` instead range-partitions the rows on the sort order, sorts
each partition and saves that layout with a reliable checkpoint (so the
partition bounds are sampled once and survive executor loss), ranks inside
each partition -- by position when only ranks are needed, with a window when
running sums are -- and adds the counts and sums of the earlier partitions,
which form a table with one row per partition.  Top-N questions need none of that: Spark keeps the best N of each
task (``TakeOrderedAndProject``) and the N rows are ranked in one small step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

_PART = "_lr_part"


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                running: dict[str, str] | None = None,
                num_partitions: int | None = None, with_totals: bool = False) -> DataFrame:
    """Add a 1-based ``rank_col`` (bigint) in the total order ``order``.

    See :func:`global_rank_and_count`, which also returns the number of rows.
    """
    return global_rank_and_count(df, order, rank_col, running, num_partitions, with_totals)[0]


def global_rank_and_count(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                          running: dict[str, str] | None = None, num_partitions: int | None = None,
                          with_totals: bool = False) -> tuple[DataFrame, int]:
    """Add a 1-based ``rank_col`` (bigint) in the total order ``order``, and count the rows.

    ``order`` must be a total order (end it with a unique key).  ``running``
    maps output names to columns whose running sum through each row is added;
    with ``with_totals`` each also gets ``<name>_total``, the grand total.

    Without ``num_partitions`` the range shuffle uses the session's partition
    count and adaptive execution may merge neighbouring partitions, which keeps
    every partition a contiguous range of the order.
    """
    running = running or {}
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    parted = (ranged.sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id())
              .checkpoint(eager=True))

    if running:
        within = Window.partitionBy(_PART).orderBy(*order)
        upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = parted.withColumn("_lr_local", F.row_number().over(within))
        for name, src in running.items():
            local = local.withColumn(f"_lr_sum_{name}", F.sum(src).over(upto))
    else:
        # Each saved partition is one sorted range and is read back in order, so
        # a row's place in it is the low 33 bits of monotonically_increasing_id
        # evaluated straight on the saved partitions: no shuffle is needed.
        position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        local = parted.withColumn("_lr_local", position + 1)

    # One row per partition: how many rows and how much of each measure it holds.
    sizes = parted.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_lr_n"),
        *[F.sum(src).alias(f"_lr_tot_{name}") for name, src in running.items()])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("_lr_n").over(before), F.lit(0)).alias("_lr_off"),
        *[F.coalesce(F.sum(f"_lr_tot_{name}").over(before), F.lit(0)).alias(f"_lr_off_{name}")
          for name in running],
        *[F.sum(f"_lr_tot_{name}").over(everything).alias(f"_lr_all_{name}") for name in running])

    # The row count comes from the saved partitions, not from the input plan again.
    n_rows = parted.count()
    out = local.join(F.broadcast(offsets), _PART)
    out = out.withColumn(rank_col, (F.col("_lr_local") + F.col("_lr_off")).cast("bigint"))
    for name in running:
        out = out.withColumn(name, F.col(f"_lr_sum_{name}") + F.col(f"_lr_off_{name}"))
        if with_totals:
            out = out.withColumn(f"{name}_total", F.col(f"_lr_all_{name}"))
    return out.drop(*[c for c in out.columns if c.startswith("_lr_")]), n_rows


# Rows of an interval that are few enough to be sorted on the driver.
SELECT_AT_ONCE = 10_000
SPLITTERS = 64


def rows_at_ranks(df: DataFrame, order: Sequence[str], ranks: Sequence[int], n_rows: int) -> list[tuple]:
    """The values of ``order`` in the rows at 1-based ``ranks``, without ranking the others.

    ``order`` must be a total order (end it with a unique key) over a stored ``df``.  Rows picked by a
    hash cut the order into intervals; counting the rows up to each cut shows which interval holds the rank, and
    that is cut again until its rows can be sorted.  Each round reads ``df`` once and moves a few rows.
    """
    place = F.struct(*order)
    types = [df.schema[c].dataType for c in order]

    def up_to(row: tuple) -> Column:
        return place <= F.struct(*[F.lit(v).cast(t).alias(c) for v, t, c in zip(row, types, order)])

    found = []
    for rank in ranks:
        low, high, below, upto = None, None, 0, n_rows  # rows after low, up to high; rows up to either
        while True:
            inside = df.select(*order)
            inside = inside if low is None else inside.where(~up_to(low))
            inside = inside if high is None else inside.where(up_to(high))
            if upto - below <= SELECT_AT_ONCE:
                rows = inside.orderBy(*order).limit(SELECT_AT_ONCE).collect()
                found.append(tuple(rows[rank - below - 1]))
                break
            picked = inside.orderBy(F.xxhash64(F.lit(upto - below), *order)).limit(SPLITTERS)
            cuts = [tuple(r) for r in picked.orderBy(*order).collect()]
            counts = df.agg(*[F.count_if(up_to(c)).alias(f"_{i}") for i, c in enumerate(cuts)]).first()
            for cut, count in zip(cuts, counts):
                if count < rank:
                    low, below = cut, count
                else:
                    high, upto = cut, count
                    break
    return found


def quartiles(df: DataFrame, measure: str, key: str, n_rows: int) -> Column:
    """Quartile 1-4 of each row's ascending rank on ``measure``, ties by ``key``, as :func:`quartile_of_rank` cuts them.

    Only the last rows of the first three quartiles are looked for (:func:`rows_at_ranks`).
    """
    if n_rows <= 1:
        return F.lit(1)
    last = sorted({k * (n_rows - 1) // 4 + 1 for k in (1, 2, 3)})
    ends = dict(zip(last, rows_at_ranks(df, [measure, key], last, n_rows)))
    quartile = F.lit(1)
    for k in (1, 2, 3):
        value, name = ends[k * (n_rows - 1) // 4 + 1]
        value, name = F.lit(value).cast(df.schema[measure].dataType), F.lit(name).cast(df.schema[key].dataType)
        after = (F.col(measure) > value) | ((F.col(measure) == value) & (F.col(key) > name))
        quartile = quartile + after.cast("int")
    return quartile


def quartile_of_rank(r: Column, n: Column) -> Column:
    """Quartile 1-4 cutting interpolated rank quartiles: max(1, ceil(4 (r-1)/(n-1))).

    For 6 rows this gives 1,1,2,3,4,4 (equal-count tiles would give 1,1,2,2,3,4).
    A single row is quartile 1.
    """
    q = F.greatest(F.lit(1), F.ceil(F.lit(4.0) * (r - 1) / (n - 1)).cast("int"))
    return F.when(n <= 1, F.lit(1)).otherwise(q).cast("int")


def quartile_score(df: DataFrame, key: str, measure: str, rank_col: str = "r",
                   out: str = "quartile") -> DataFrame:
    """Score each row 1-4 by the quartile of its ascending rank on ``measure``.

    Ties are broken by ``key`` ascending.  The global rank is distributed
    (:func:`global_rank_and_count`), which also gives ``n``.
    """
    ranked, n = global_rank_and_count(df, [F.col(measure).asc(), F.col(key).asc()], rank_col=rank_col)
    return ranked.withColumn(out, quartile_of_rank(F.col(rank_col), F.lit(n)))


def pareto_full(totals: DataFrame, key: str, value: str, cum_col: str = "cum_revenue",
                share_col: str = "cum_share") -> DataFrame:
    """Every key ranked by value descending (ties by key), with the running sum
    and the running share of the total (a fraction; NULL when the total is 0).
    """
    ranked = global_rank(totals, [F.col(value).desc(), F.col(key).asc()],
                         rank_col="rank", running={cum_col: value}, with_totals=True)
    total = F.col(f"{cum_col}_total")
    return (ranked.withColumn(share_col, F.when(total != 0, F.col(cum_col) / total))
            .select("rank", key, value, cum_col, share_col))


def top_n(totals: DataFrame, key: str, metric: str, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` keys by ``metric`` descending, ties by key, with ranks 1..n (int).

    ``orderBy(...).limit(n)`` plans as a per-task top-N merged on one task, so
    only ``n`` rows per task move.
    """
    best = totals.orderBy(F.col(metric).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(metric).desc(), F.col(key).asc())
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def pareto_top_n(totals: DataFrame, key: str, value: str, n: int = 10) -> DataFrame:
    """Top ``n`` keys by value with running sum and running percent of the total
    over *all* keys (NULL when that total is 0)."""
    best = top_n(totals, key, value, n)
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = totals.agg(F.sum(value)).scalar()
    return (best.withColumn("cum_value", F.sum(value).over(w))
            .withColumn("cum_pct", F.when(total != 0, F.lit(100.0) * F.col("cum_value") / total))
            .select("rank", key, value, "cum_value", "cum_pct"))


def grouped_pareto(totals: DataFrame, group: str, key: str, value: str, n: int = 5) -> DataFrame:
    """Per group, the first ``n`` keys by value (ties by key) with running sum and
    running percent of the group's total (NULL when that total is 0).

    The ``row_number() <= n`` filter lets Spark keep at most ``n`` rows per group
    in each task before the shuffle, so a group with many keys does not land
    whole on one task.
    """
    order = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(key).asc())
    best = (totals.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n))
    upto = Window.partitionBy(group).orderBy("rank").rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    group_total = totals.groupBy(group).agg(F.sum(value).alias("_group_total"))
    return (best.withColumn("cum_value", F.sum(value).over(upto))
            .join(group_total, group)
            .withColumn("cum_pct", F.when(F.col("_group_total") != 0,
                                          F.lit(100.0) * F.col("cum_value") / F.col("_group_total")))
            .select(group, F.col("rank").cast("int").alias("rank"), key, value, "cum_value", "cum_pct"))


def best_by(totals: DataFrame, key: str, metric: str, extra: Sequence[str] = ()) -> DataFrame:
    """The single key with the largest metric, ties to the smaller key."""
    return totals.orderBy(F.col(metric).desc(), F.col(key).asc()).limit(1).select(key, metric, *extra)
