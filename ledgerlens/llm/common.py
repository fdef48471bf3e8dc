"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

# ASCII white space, as a regular-expression class for Spark's (Java) patterns.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column = "text") -> Column:
    """The text, with NULL as the empty string."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table under the shared checkpoint folder and read it back.

    Cuts lineage in a way that survives lost executors, and lets later stages
    read a small derived table instead of the texts.
    """
    path = f"{run_folder(df.sparkSession, name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_rows(docs: DataFrame, kept: DataFrame, on: dict[str, Column]) -> DataFrame:
    """The rows of ``docs`` whose key is in ``kept``, one row per key, columns unchanged.

    ``on`` maps the key columns of ``kept`` to expressions over ``docs``.  Keys are
    compared as structs, in which NULL equals NULL.  The texts move at most once:
    the join and the removal of repeated rows use the same partitioning.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.struct(*[e.alias(c) for c, e in on.items()]).alias("_key"))
    joined = rows.join(kept.select(F.struct(*on).alias("_key")), "_key", "left_semi")
    return joined.groupBy("_key").agg(F.first("_row").alias("_row")).select("_row.*")


def text_batches(batches: Iterator[pa.RecordBatch], limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of its ``text`` column, or one row.

    Bounds the memory of a Python worker whatever the texts' lengths are.
    """
    for batch in batches:
        start, held = 0, 0
        for i, n in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
            if held and held + n > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


class Remembered:
    """Encoded words that a worker process keeps from task to task, in about ``limit`` bytes.

    At half of that, the words not met since the half before are forgotten; frequent ones stay.
    """

    def __init__(self, limit: int):
        self.limit, self.held = limit, 0
        self.known: dict = {}
        self.older: dict = {}

    def unknown(self, words: set) -> set:
        """Those of ``words`` that must be encoded; ``known`` has the others."""
        if self.held > self.limit // 2:
            self.known, self.older, self.held = {}, self.known, 0
        new = words - self.known.keys()
        again = {w: self.older[w] for w in new if w in self.older}
        self.add(again)
        return new - again.keys()

    def add(self, encoded: dict) -> None:
        """Remember new words; an entry takes about 200 bytes besides its contents."""
        self.known.update(encoded)
        self.held += sum(map(len, encoded)) + sum(map(len, encoded.values())) + 200 * len(encoded)


def id_lists(rows: list[bytes]) -> pa.ListArray:
    """Arrow lists of int32 from each row's little-endian bytes."""
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def read_bytes(path: str) -> bytes:
    """A vocabulary file, read on the driver; tasks get its contents with their code."""
    with open(path, "rb") as file:
        return file.read()
