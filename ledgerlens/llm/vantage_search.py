"""Nearest neighbours with a vantage-point tree in every shard.

Vectors are dealt to shards by a hash of their ids.  A task builds the tree of
its shard: each node holds a vantage point and halves the vectors by their
distance to it.  Queries go down in blocks; by the triangle inequality a half
can be skipped for every query whose distance to the dividing sphere exceeds
its tenth-best distance so far.  ``relax`` above 1 skips halves earlier and may lose
neighbours; 1 gives exact results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SHARD = 20_000
LEAF = 256


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has components, all of them finite numbers and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class VantageTree:
    """A tree over the rows of ``points`` (float64), which are known by ``ids``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        # Of equal vectors only the smallest ids can be among the nearest; one more than k,
        # since a query does not find itself.
        order = np.lexsort([ids, *points.T])
        ids, points = ids[order], points[order]
        new = np.concatenate([[True], (points[1:] != points[:-1]).any(axis=1)])
        run = np.flatnonzero(new)
        place = np.arange(len(ids)) - np.repeat(run, np.diff(np.concatenate([run, [len(ids)]])))
        self.ids, self.points, self.k = ids[place <= k], points[place <= k], k
        self.squares = np.einsum("ij,ij->i", self.points, self.points)
        self.root = self._build(np.arange(len(self.ids)), np.random.default_rng(0))

    def _build(self, rows: np.ndarray, rng: np.random.Generator) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        point = self.points[rng.choice(rows)]
        distance = np.linalg.norm(self.points[rows] - point, axis=1)
        radius = np.median(distance)
        inside = distance <= radius
        if inside.all():
            inside = distance < radius
            if not inside.any():
                return (rows,)  # all as far from the vantage point as each other
            radius = distance[inside].max()
        return point, radius, self._build(rows[inside], rng), self._build(rows[~inside], rng)

    def search(self, ids: np.ndarray, queries: np.ndarray, relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, found ids and distances of each query's k nearest, ties to the smaller id."""
        best = np.full((len(ids), self.k), np.inf)
        squares = np.einsum("ij,ij->i", queries, queries)
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def scan(rows: np.ndarray, active: np.ndarray) -> None:
            near = squares[active, None] + self.squares[rows] - 2 * queries[active] @ self.points[rows].T
            near = np.sqrt(np.maximum(near, 0))
            near[ids[active, None] == self.ids[rows]] = np.inf
            both = np.concatenate([best[active], near], axis=1)
            best[active] = np.partition(both, self.k - 1, axis=1)[:, :self.k]
            # The product loses digits, so what is close to the limit is kept and measured exactly below.
            slack = 1e-6 * (1 + np.sqrt(squares[active]))
            q, r = np.nonzero(near <= (best[active].max(axis=1) + slack)[:, None])
            finite = np.isfinite(near[q, r])
            found.append((active[q[finite]], rows[r[finite]]))

        def visit(node: tuple, active: np.ndarray) -> None:
            if not len(active):
                return
            if len(node) == 1:
                scan(node[0], active)
                return
            point, radius, inner, outer = node
            gap = np.linalg.norm(queries[active] - point, axis=1) - radius
            inside = gap <= 0
            visit(inner, active[inside])
            visit(outer, active[~inside])
            open_still = np.abs(gap) * relax <= best[active].max(axis=1) + 1e-6 * (1 + np.sqrt(squares[active]))
            visit(outer, active[inside & open_still])
            visit(inner, active[~inside & open_still])

        visit(self.root, np.arange(len(ids)))
        q, r = (np.concatenate(part) for part in zip(*found))
        distance = np.sqrt(((queries[q] - self.points[r]) ** 2).sum(axis=1))
        order = np.lexsort([self.ids[r], distance, q])
        q, r, distance = q[order], r[order], distance[order]
        start = np.searchsorted(q, q)
        top = np.arange(len(q)) - start < self.k
        return ids[q[top]], self.ids[r[top]], distance[top]


def nearest(vectors: DataFrame, queries: Column, k: int = 10, relax: float = 1.0,
            rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """The ``k`` vectors nearest to each row of ``vectors`` for which ``queries`` holds.

    ``vectors`` has ``vec_id`` (integer) and ``embedding``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance in double precision; ties go to the smaller id,
    and a query with fewer other vectors gets all of them.  Rows without an id
    and vectors that are NULL, empty, zero or not finite take no part; vectors are compared with those
    of their own length.  Of rows with the same id none finds the other.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable()).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.size("embedding").alias("length"), queries.alias("asks"))
    shards = max(1, -(-rows.count() // rows_per_shard))
    held = rows.select("length", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                       F.lit(0).alias("asks"), "vec_id", "embedding")
    asked = rows.where("asks").select("length", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                      F.lit(1).alias("asks"), "vec_id", "embedding")

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come shard by shard, the shard's vectors before its queries."""
        key, parts, tree = None, [], None
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("length", "shard", "asks")]
            cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                length, shard, asks = (int(c[start]) for c in columns)
                ids = batch.column("vec_id").to_numpy()[start:end]
                points = batch.column("embedding").slice(start, end - start).flatten().to_numpy().reshape(-1, length)
                if (length, shard) != key:
                    key, parts, tree = (length, shard), [], None
                if not asks:
                    parts.append((ids, points))
                elif parts:
                    tree = tree or VantageTree(*map(np.concatenate, zip(*parts)), k)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, tree.search(ids, points, relax))),
                                                     ["query_id", "vec_id", "score"])

    dealt = (held.unionByName(asked).repartition("length", "shard")
             .sortWithinPartitions("length", "shard", "asks"))
    found = dealt.mapInArrow(search_batches, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
