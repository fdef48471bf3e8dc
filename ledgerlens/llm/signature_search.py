"""Ranked search over bit-sliced Bloom signatures.

Every document has a Bloom filter over its terms.  The filters of many documents are
stored bit by bit: one row of bits says which documents have that bit set, so the documents that may
hold a term are the AND of a few rows.  A term that occurs twice, four times and so on is entered again for
each of these levels, which bounds how often it can occur.  Summing the rows by the terms' weights
gives every document a score that it cannot exceed.  The texts are read again only for
documents whose bound reaches the tenth best score found so far, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved, text_batches, text_or_empty

# Terms are runs of digits, letters and all that is not ASCII; A-Z count as a-z.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TO_TERMS = bytes(32 if c in SEPARATORS else c for c in range(256)).lower()

HASHES = 3  # rows of bits for each term
BITS_PER_TERM = 8  # at least, up to twice as many
MAX_BITS = 1 << 21
LEVELS = 24  # the last stands for 2**23 occurrences or more
DOCS_AT_ONCE = 1024
BROADCAST_CANDIDATES = 1_000_000  # pairs of query and document, 4 bytes each and 16 a document
# Queries answered by one pass over the texts; more of them take more passes.
QUERIES_AT_ONCE = 500


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(TO_TERMS).split()


def rows_of(hashes: np.ndarray, level: np.ndarray | int, bits: int) -> np.ndarray:
    """The rows of ``HASHES`` bits for terms by their hash and level, for filters of ``bits`` bits (a power of two)."""
    mixed = (hashes ^ (np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.stack([(mixed >> np.uint64(21 * i)) & np.uint64(bits - 1) for i in range(HASHES)]).astype(np.int64)


@dataclass(frozen=True)
class Corpus:
    """What the weights need: documents with terms, all their terms, and in how many documents each query term occurs."""

    n_docs: int
    n_terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * self.holding.get(term, 0) + 1)))

    def length_factor(self, n: int) -> int:
        return 10 + 90 * n * self.n_docs // self.n_terms


def index(docs: DataFrame, terms: set[bytes]) -> DataFrame:
    """The signatures of all texts, and in how many of them each of ``terms`` occurs.

    A row holds the filters of the documents of one batch that need the same number of ``bits``:
    ``slices`` has ``bits`` rows of one bit per document.  ``lengths`` are the documents' terms with repeats.
    """
    places = {t: i for i, t in enumerate(sorted(terms))}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            ids = batch.column("doc_id").to_pylist()
            number: dict[bytes, int] = {}
            held = np.zeros(len(places), np.int64)
            lengths, kinds, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = Counter(terms_of(text))
                lengths.append(found.total())
                kinds.append(np.fromiter((number.setdefault(t, len(number)) for t in found), np.int64, len(found)))
                counts.append(np.fromiter(found.values(), np.int64, len(found)))
                np.add.at(held, [places[t] for t in found.keys() & places.keys()], 1)
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(t) for t in number), np.uint64, len(number))
            levels = [np.minimum(np.frexp(c)[1], LEVELS) for c in counts]  # 1 for one occurrence, 2 for 2 or 3, ...
            entries = np.array([int(lv.sum()) for lv in levels])
            bits = np.minimum(1 << np.frexp(np.maximum(BITS_PER_TERM * entries, 32) - 1)[1].astype(np.int64), MAX_BITS)
            alike = [(size, np.flatnonzero(bits == size)) for size in np.unique(bits).tolist()]
            for size, members in [(s, m[i:i + DOCS_AT_ONCE]) for s, m in alike for i in range(0, len(m), DOCS_AT_ONCE)]:
                rows = np.zeros((size, len(members)), bool)
                for at, m in enumerate(members):
                    for level in range(1, int(levels[m].max(initial=0)) + 1):
                        rows[rows_of(hashes[kinds[m][levels[m] >= level]], level, size), at] = True
                here = np.flatnonzero(held)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size], pa.int32()), pa.array([[ids[m] for m in members]], pa.list_(pa.int64())),
                     pa.array([[lengths[m] for m in members]], pa.list_(pa.int64())),
                     pa.array([np.packbits(rows, axis=1).tobytes()], pa.binary()),
                     pa.array([here], pa.list_(pa.int32())), pa.array([held[here]], pa.list_(pa.int64()))],
                    ["bits", "doc_ids", "lengths", "slices", "terms", "holding"])
                held[:] = 0  # counted with the batch's first row

    read = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    return read.mapInArrow(build, "bits int, doc_ids array<bigint>, lengths array<bigint>, slices binary, "
                                  "terms array<int>, holding array<bigint>")


def corpus_counts(indexed: DataFrame, terms: set[bytes]) -> Corpus:
    """Sum up the counts that an index was stored with; one row per query term reaches the driver."""
    n = indexed.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("n"), F.sum("n")).first()
    pairs = indexed.select(F.explode(F.arrays_zip("terms", "holding")).alias("t")).groupBy("t.terms").agg(F.sum("t.holding"))
    names = sorted(terms)
    return Corpus(n[0], n[1] or 0, {names[i]: k for i, k in pairs.collect()})


def bounds(indexed: DataFrame, queries: list[set[bytes]], corpus: Corpus, least: list[int] | None, best: int) -> DataFrame:
    """``query``, ``doc_id`` and ``bound``, a score that the document cannot exceed.

    With ``least`` all documents that may reach their query's value in it; without, the ``best``
    bounds of every query in each task.
    """
    terms = sorted(set().union(*queries))
    weights = np.zeros((len(queries), len(terms)), np.float32)
    for q, own in enumerate(queries):
        weights[q, [i for i, t in enumerate(terms) if t in own]] = 1
    weights *= np.array([corpus.weight(t) for t in terms], np.float32)
    hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in terms], np.uint64)
    least_array = None if least is None else np.array(least)[:, None]
    per_term = corpus.n_docs / max(corpus.n_terms, 1)

    def score(row: dict) -> np.ndarray:
        """Bounds of all queries (rows) and documents of one index row (columns)."""
        n_docs, size = len(row["lengths"]), row["bits"]
        slices = np.frombuffer(row["slices"], np.uint8).reshape(size, -1)
        # Rounded down a little, which can only raise the bound.
        factor = 8 * (10 + np.floor(90 * row["lengths"] * per_term * (1 - 1e-9)).astype(np.int64))
        total, below, left = np.zeros((len(queries), n_docs), np.int64), 0, np.arange(len(terms))
        for level in range(1, LEVELS + 1):
            may_hold = np.bitwise_and.reduce(slices[rows_of(hashes[left], level, size)], axis=0)
            some = may_hold.any(axis=1)
            left, may_hold = left[some], may_hold[some]
            if not len(left):
                break
            # The most occurrences at this level; a document has no more of a term than terms.
            times = np.minimum((1 << level) - 1, row["lengths"]) if level < LEVELS else row["lengths"]
            part = 1_000_000_000 * times // np.maximum(1000 * times + factor, 1)
            present = np.unpackbits(may_hold, axis=1, count=n_docs).astype(np.float32)
            # Sums of whole weights below 2**24 are exact in single precision; longer queries are summed in double.
            sums = weights[:, left] @ present if weights.sum(axis=1).max() < 1 << 24 else weights[:, left].astype(float) @ present
            total += sums.astype(np.int64) * (part - below)
            below = part
        return total

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def output(query, doc_ids, bound) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(bound, pa.int64())],
                                              ["query", "doc_id", "bound"])

        top: list[list[tuple[int, int | None]]] = [[] for _ in queries]
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("bits", "doc_ids", "slices")}
                row["lengths"] = batch.column("lengths")[i].values.to_numpy()
                found = score(row)
                if least_array is not None:
                    query, at = np.nonzero(found >= least_array)
                    yield output(query, [row["doc_ids"][k] for k in at], found[query, at])
                    continue
                first = np.argpartition(-found, min(best, found.shape[1]) - 1, axis=1)[:, :best]
                for q, places in enumerate(first):
                    top[q] = sorted([*top[q], *((int(found[q, k]), row["doc_ids"][k]) for k in places)],
                                    key=lambda p: -p[0])[:best]
        if least_array is None:
            rows = [(q, doc_id, bound) for q, own in enumerate(top) for bound, doc_id in own if bound > 0]
            if rows:
                yield output(*zip(*rows))

    return indexed.select("bits", "doc_ids", "lengths", "slices").mapInArrow(search, "query int, doc_id bigint, bound bigint")


def exact_scores(docs: DataFrame, candidates: DataFrame, queries: list[set[bytes]], corpus: Corpus) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the candidates, from their whole texts; scores of 0 are left out."""
    weights = {t: corpus.weight(t) for t in set().union(*queries)}

    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            out = []
            for doc_id, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "queries"))):
                found = Counter(terms_of(text.encode()))
                length = 8 * corpus.length_factor(found.total()) if found else 0
                parts = {t: weights[t] * (1_000_000_000 * found[t] // (1000 * found[t] + length)) for t in found.keys() & weights.keys()}
                for q in wanted:
                    score = sum(parts.get(t, 0) for t in queries[q])
                    if score > 0:
                        out.append((q, doc_id, score))
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))],
                                             ["query", "doc_id", "score"])

    # Ids are compared within structs, in which NULL equals NULL.
    wanted = saved(candidates.groupBy(F.struct("doc_id").alias("_key")).agg(F.collect_set("query").alias("queries")), "candidates")
    if (wanted.agg(F.sum(F.size("queries"))).first()[0] or 0) <= BROADCAST_CANDIDATES:
        wanted = F.broadcast(wanted)  # else the texts are shuffled to the candidates
    texts = docs.select(F.struct(F.col("doc_id").cast("bigint").alias("doc_id")).alias("_key"), text_or_empty().alias("text"))
    return (texts.join(wanted, "_key").select("_key.doc_id", "text", "queries")
            .mapInArrow(rescore, "query int, doc_id bigint, score bigint"))


def best_of(scores: DataFrame, n: int, key: str = "query") -> DataFrame:
    """The ``n`` best rows of each query with their ``rank``; equal scores by document id, NULL last."""
    order = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def search(docs: DataFrame, items: DataFrame, item_id: str | Column = "item_id", text: str | Column = "text", n: int = 10) -> DataFrame:
    """The ``n`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Items are taken QUERIES_AT_ONCE at a time, each time with one pass over all texts.  Rows that share an item id are one
    item with the terms of all; a NULL id is an id like others.  A document row counts for itself, also without an id or with a
    repeated one.  NULL texts have no terms, and items without terms or matches no rows.
    """
    spark = docs.sparkSession
    id_type = items.select(item_id).schema[0].dataType.simpleString()
    schema = f"item_id {id_type}, rank int, doc_id bigint, score bigint"
    stated = (items.select(F.struct(F.col(item_id) if isinstance(item_id, str) else item_id).alias("i"),
                           (F.col(text) if isinstance(text, str) else text).alias("t"))
              .groupBy("i").agg(F.collect_set("t").alias("texts")).orderBy("i"))
    rows, found = stated.toLocalIterator(), []
    while block := list(islice(rows, QUERIES_AT_ONCE)):
        queries = [set(terms_of(" ".join(r.texts).encode())) for r in block]
        scores = _search(docs, queries, n)
        names = spark.createDataFrame([(q, r.i[0]) for q, r in enumerate(block)], f"query int, item_id {id_type}")
        found.append(saved(scores.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "search_results"))
    out = found[0] if found else spark.createDataFrame([], schema)
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search(docs: DataFrame, queries: list[set[bytes]], n: int) -> DataFrame:
    terms = set().union(*queries)
    indexed = saved(index(docs, terms), "signatures")
    corpus = corpus_counts(indexed, terms)
    # Scores of the documents with the highest bounds show what the others must reach.
    high = bounds(indexed, queries, corpus, None, n).withColumnRenamed("bound", "score")
    first = best_of(exact_scores(docs, best_of(high, n), queries, corpus), n).where(F.col("rank") == n)
    reached = {r.query: r.score for r in first.select("query", "score").collect()}
    least = [reached.get(q, 1) for q in range(len(queries))]
    return best_of(exact_scores(docs, bounds(indexed, queries, corpus, least, n), queries, corpus), n)
