"""Language-model scores by deleted interpolation.

A word's probability after another mixes two estimates: how often it followed that word, and how
frequent it is at all.  How much the first one counts depends on how often the word before was
seen: its frequency falls into a bucket, and each bucket has a weight.  The weights come from
expectation-maximisation over held-out documents, each scored with its own words deleted from the counts.

Words are told apart by 64-bit hashes and numbered by falling frequency.  Their counts then follow from their numbers by a table
with one entry for each count that occurs, at most sqrt(2 N) for N tokens, which is all
that tasks are sent.  Blocks of documents turn their words into numbers and send their
word pairs, packed, to the task that counts the pair and adds up its part of each document's score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved, text_batches, text_or_empty
from ledgerlens.operators.ranking import global_rank
from ledgerlens.session import checkpoint_root

END = b""  # ends every text, and stands before its first word; no word is empty
ADDED = 0.1  # to every word's count, and for all unknown words together
HELD_OUT_SHARE = 10  # one in so many documents that the model learns from is held out for the weights
BLOCK_BYTES = 8_000_000
PAIRS_AT_ONCE = 1_000_000
BINS = 8  # for each doubling of how much likelier a word is after the one before it
NEVER = -(1 << 20)  # the bin of pairs that occur in no other document
EM_STEPS = 200


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes as the largest needs, all first bytes before all second ones, compressed."""
    small = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    planes = small.view(np.uint8).reshape(len(small), small.itemsize).T
    return bytes([small.itemsize]) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.empty(0, np.int64)
    planes = np.frombuffer(pa.decompress(data[1:], n * data[0], "zstd", asbytes=True), np.uint8).reshape(data[0], n)
    return np.ascontiguousarray(planes.T).view(f"<u{data[0]}").ravel().astype(np.int64)


def packed_steps(rising: np.ndarray) -> bytes:
    """Rising numbers as the steps between them, which need fewer bytes."""
    return packed(np.diff(rising, prepend=rising.dtype.type(0)))


def unpacked_steps(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpacked(data, n))


class Counts(NamedTuple):
    """Counts of the words by number, from 1: ``first`` numbers of runs of words that share a count."""

    first: np.ndarray
    count: np.ndarray
    n_tokens: int
    n_words: int

    def of(self, words: np.ndarray) -> np.ndarray:
        return self.count[np.searchsorted(self.first, words, "right") - 1]

    def frequency(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words by their counts, whatever comes before them."""
        return (counts + ADDED) / (self.n_tokens + ADDED * (self.n_words + 1))


def read_blocks(docs: DataFrame, learns: Column) -> DataFrame:
    """Blocks of documents as numbers into the block's own list of words, which holds their hashes in rising order.

    Held-out documents come first in a block, then the others that the model learns from, then the rest.
    ``seen`` counts each word in documents of the first two kinds.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(text_batches(batches, BLOCK_BYTES)):
            kinds = batch.column("kind").to_numpy()
            order = np.argsort(kinds, kind="stable")
            texts = batch.column("text").cast(pa.binary())
            number: dict[bytes, int] = defaultdict()
            number.default_factory = number.__len__
            number[END]
            tokens = []
            for i in order:
                words = texts[i].as_py().lower().split()
                words.append(END)
                tokens.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
            ends = np.cumsum([len(t) for t in tokens])
            words = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
            order_of_words = np.argsort(words)
            place = np.empty(len(words), np.int64)
            place[order_of_words] = np.arange(len(words))
            tokens = place[np.concatenate(tokens)]
            held_out, learning = int((kinds == 0).sum()), int((kinds < 2).sum())
            seen = np.bincount(tokens[:ends[learning - 1] if learning else 0], minlength=len(number))
            yield pa.RecordBatch.from_arrays(
                [pa.array([(task << 32) + k], pa.int64()), pa.array([held_out], pa.int32()), pa.array([learning], pa.int32()),
                 pa.array([batch.column("doc_id").take(pa.array(order)).to_pylist()], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int64())), pa.array([packed(tokens)], pa.binary()),
                 pa.array([len(words)], pa.int32()), pa.array([packed_steps(words[order_of_words])], pa.binary()),
                 pa.array([packed(seen)], pa.binary())],
                ["block", "held_out", "learning", "doc_ids", "ends", "tokens", "n_words", "words", "seen"])

    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT_SHARE)) == 0
    kind = F.when(~F.coalesce(learns, F.lit(False)), 2).when(held_out, 0).otherwise(1)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), kind.alias("kind"), text_or_empty().alias("text"))
    return rows.mapInArrow(read, "block bigint, held_out int, learning int, doc_ids array<bigint>, ends array<bigint>, "
                                 "tokens binary, n_words int, words binary, seen binary")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())


def deal_words(blocks: DataFrame, parts: int) -> DataFrame:
    """Every block's words cut into ``parts`` by ranges of their hashes, one row for each block and part."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            words = unpacked_steps(row["words"], row["n_words"]).view(np.uint64)
            found, starts = np.unique(((words >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32), return_index=True)
            cut = [np.split(v, starts[1:]) for v in (words, unpacked(row["seen"], row["n_words"]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int32)), pa.array([row["block"]] * len(found), pa.int64()),
                 pa.array([len(w) for w in cut[0]], pa.int32()), pa.array([packed_steps(w) for w in cut[0]], pa.binary()),
                 pa.array([packed(v) for v in cut[1]], pa.binary())], ["part", "block", "n", "words", "seen"])

    return blocks.select("block", "n_words", "words", "seen").mapInArrow(deal, "part int, block bigint, n int, words binary, seen binary")


def count_words(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """How often the model has seen each different word of a part, and which of them each entry of ``rows`` is."""
    words = np.concatenate([unpacked_steps(r["words"], r["n"]).view(np.uint64) for r in rows])
    _, same = np.unique(words, return_inverse=True)
    return np.bincount(same, np.concatenate([unpacked(r["seen"], r["n"]) for r in rows])).astype(np.int64), same


def number_words(blocks: DataFrame) -> tuple[DataFrame, Counts]:
    """Every block's words as numbers by falling frequency, and the table of their counts.

    Words with the same count are numbered by part, so a part numbers its own words once it knows where
    its share of each count starts.
    """
    entries = blocks.agg(F.sum("n_words")).first()[0]
    parts = max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), entries // PAIRS_AT_ONCE)
    dealt = deal_words(blocks, parts)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groupby(rows_of(batches), lambda r: r["part"]):
            count, words = np.unique(count_words(list(rows))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(count), part, np.int32)), pa.array(count), pa.array(words)],
                                             ["part", "count", "words"])

    shared = saved(dealt.repartition("part").sortWithinPartitions("part").mapInArrow(shares, "part int, count bigint, words bigint"),
                   "word_counts")
    runs = sorted(shared.groupBy("count").agg(F.sum("words").alias("words")).collect(), reverse=True)
    count = np.array([r[0] for r in runs], np.int64)
    sizes = np.array([r[1] for r in runs], np.int64)
    counts = Counts(1 + np.cumsum(sizes) - sizes, count, int((count * sizes).sum()), int(sizes[count > 0].sum()))

    ranked = global_rank(shared, [F.col("count").desc(), F.col("part").asc()], running={"upto": "words"})
    starts = ranked.groupBy("part").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("count")).alias("falling"), (F.col("upto") - F.col("words") + 1).alias("start"))))["start"].alias("starts"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(rows_of(batches), lambda r: r["part"]):
            first, *rows = rows
            seen, same = count_words(rows)
            _, sizes = np.unique(-seen, return_counts=True)
            numbers = np.empty(len(seen), np.int64)
            numbers[np.argsort(-seen, kind="stable")] = \
                np.repeat(np.array(first["starts"]) - np.cumsum(sizes) + sizes, sizes) + np.arange(len(seen))
            own = np.split(numbers[same], np.cumsum([r["n"] for r in rows])[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["block"] for r in rows], pa.int64()), pa.array([r["part"] for r in rows], pa.int32()),
                 pa.array([r["n"] for r in rows], pa.int32()), pa.array([packed(n) for n in own], pa.binary())],
                ["block", "part", "n", "numbers"])

    # Each part's starts come before its words.
    both = dealt.unionByName(starts.withColumn("block", F.lit(-1).cast("bigint")), allowMissingColumns=True)
    numbered = both.repartition("part").sortWithinPartitions("part", "block").mapInArrow(
        number, "block bigint, part int, n int, numbers binary")
    return numbered.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "n", "numbers"))).alias("numbers")), counts


def word_pairs(blocks: DataFrame, counts: Counts, parts: int) -> DataFrame:
    """The word pairs of every document, dealt to ``parts`` by the pair.

    A row holds the pairs of one block and part: ``before`` and ``word``, the document's place in the
    block, and how often it has the pair.  ``own_before`` and ``own_word`` say how
    often a held-out document has either word, and are 0 for others.  What needs no pairs, ``n_known`` and
    ``base_score`` of all its documents, comes with the first row of a block.
    """
    columns = ["before", "word", "doc", "times", "own_before", "own_word"]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                ends = row["ends"].values.to_numpy()
                numbers = np.concatenate([unpacked(r["numbers"], r["n"]) for r in row["numbers"].as_py()])
                words = unpacked(row["tokens"].as_py(), int(ends[-1]))
                held_out = row["held_out"].as_py()
                doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                before = np.roll(words, 1)  # a document's end precedes the next one's first word, and the last end the first
                # Words are in document order, and stay so among equal pairs.
                pairs = before * len(numbers) + words
                order = np.argsort(pairs, kind="stable")
                change = (np.diff(pairs[order]) != 0) | (np.diff(doc[order]) != 0)
                starts = np.flatnonzero(np.concatenate([[True], change]))
                first = order[starts]
                own = np.zeros(len(words) + 1, np.int64)
                n = int(ends[held_out - 1]) if held_out else 0
                _, same, times = np.unique(doc[:n] * len(numbers) + words[:n], return_inverse=True, return_counts=True)
                own[1:n + 1] = times[same]
                own[0] = n > 0
                values = [numbers[before[first]], numbers[words[first]], doc[first], np.diff(starts, append=len(words)),
                          np.where(first < n, own[first], 0), np.where(first < n, own[first + 1], 0)]
                mixed = values[0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + values[1].astype(np.uint64)
                mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                part = ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((values[0], part))
                found, starts = np.unique(part[order], return_index=True)
                cuts = np.split(order, starts[1:])
                size = len(found)
                seen = counts.of(numbers)
                known, base = (np.bincount(doc, v[words], len(ends)) for v in (seen > 0, np.log10(counts.frequency(seen))))
                others = [None] * (size - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int32()), pa.array([row["block"].as_py()] * size, pa.int64()),
                     pa.array([held_out] * size, pa.int32()), pa.array([row["learning"].as_py()] * size, pa.int32()),
                     pa.array([len(c) for c in cuts], pa.int32()), pa.array([known.astype(np.int64), *others], pa.list_(pa.int64())),
                     pa.array([base, *others], pa.list_(pa.float64())),
                     pa.array([packed_steps(values[0][c]) for c in cuts], pa.binary()),
                     *[pa.array([packed(v[c]) for c in cuts], pa.binary()) for v in values[1:]]],
                    ["part", "block", "held_out", "learning", "n", "n_known", "base_score", *columns])

    return blocks.select("block", "held_out", "learning", "ends", "tokens", "numbers").mapInArrow(
        pair, "part int, block bigint, held_out int, learning int, n int, n_known array<bigint>, base_score array<double>, "
              + ", ".join(f"{c} binary" for c in columns))


def counted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], dict[str, np.ndarray]]]:
    """The rows of each part with their pairs side by side, and ``together``: how often the model has seen each pair."""
    for _, some in groupby(rows_of(batches), lambda r: r["part"]):
        some = list(some)
        values = {c: np.concatenate([unpacked(r[c], r["n"]) for r in some]) for c in ("word", "doc", "times", "own_before", "own_word")}
        values["before"] = np.concatenate([unpacked_steps(r["before"], r["n"]) for r in some])
        sizes = [r["n"] for r in some]
        order = np.lexsort((values["word"], values["before"]))
        change = (np.diff(values["word"][order]) != 0) | (np.diff(values["before"][order]) != 0)
        starts = np.flatnonzero(np.concatenate([[True], change]))
        learned = np.where(values["doc"] < np.repeat([r["learning"] for r in some], sizes), values["times"], 0)
        values["together"] = np.empty(len(order), np.int64)
        values["together"][order] = np.repeat(np.add.reduceat(learned[order], starts), np.diff(starts, append=len(order)))
        values["held_out"] = values["doc"] < np.repeat([r["held_out"] for r in some], sizes)
        yield some, values


def bucket_of(counts: np.ndarray) -> np.ndarray:
    """Bucket k holds the counts from 2**(k-1) to 2**k - 1; 0 is for words never seen."""
    return np.frexp(counts.astype(float))[1]


def held_out_counts(pairs: DataFrame, counts: Counts) -> DataFrame:
    """How often the held-out documents have pairs of each ``bucket`` and ``gain``, the documents' own words not counted.

    The gain is how much likelier the word is after the one before it than anywhere, in steps of 1 / BINS of a doubling.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, v in counted_parts(batches):
            v = {c: x[v["held_out"]] for c, x in v.items()}
            before = np.maximum(counts.of(v["before"]) - v["own_before"], 0)
            word = counts.frequency(np.maximum(counts.of(v["word"]) - v["own_word"], 0))
            together = v["together"] - v["times"]
            seen = (together > 0) & (before > 0)
            gain = np.full(len(seen), NEVER)
            gain[seen] = np.rint(BINS * np.log2(together[seen] / before[seen] / word[seen]))
            keys, at = np.unique(np.stack([bucket_of(before), gain]), axis=1, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[0], pa.int32()), pa.array(keys[1], pa.int32()),
                 pa.array(np.bincount(at.ravel(), v["times"], keys.shape[1]).astype(np.int64))], ["bucket", "gain", "n"])

    return pairs.mapInArrow(count, "bucket int, gain int, n bigint").groupBy("bucket", "gain").agg(F.sum("n").alias("n"))


def learn_weights(held_out: list[tuple[int, int, int]]) -> list[float]:
    """The weight of the pair estimate in each of 64 buckets, by expectation-maximisation over (bucket, gain, n).

    Each bucket starts from the one below it as if that had been seen once, so that no weight reaches 0 or 1.
    """
    rows = np.array(held_out, np.int64).reshape(-1, 3)
    weights = [0.0, 0.1]
    for bucket in range(1, 64):
        own = rows[rows[:, 0] == bucket]
        gain = np.where(own[:, 1] == NEVER, 0, np.exp2(own[:, 1] / BINS))
        weight = prior = weights[-1]
        for _ in range(EM_STEPS if len(own) else 0):
            from_pairs = weight * gain / (weight * gain + 1 - weight)
            weight = float(((own[:, 2] * from_pairs).sum() + prior) / (own[:, 2].sum() + 1))
        weights.append(weight)
    return [0.0, *weights[2:]]


def score_pairs(pairs: DataFrame, counts: Counts) -> DataFrame:
    """What each part's pairs add to the scores of each block's documents; each row of ``pairs`` carries the ``weights``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, v in counted_parts(batches):
            before = counts.of(v["before"])
            weight = np.array(rows[0]["weights"])[bucket_of(before)]
            mixed = weight * v["together"] / np.maximum(before, 1) + (1 - weight) * counts.frequency(counts.of(v["word"]))
            cuts = np.cumsum([r["n"] for r in rows])[:-1]
            docs, sums = [], []
            for doc, added in zip(np.split(v["doc"], cuts), np.split(v["times"] * np.log10(mixed), cuts)):
                own, at = np.unique(doc, return_inverse=True)
                docs.append(own)
                sums.append(np.bincount(at, added))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["block"] for r in rows], pa.int64()), pa.array([r["part"] for r in rows], pa.int32()),
                 pa.array([r["n_known"] for r in rows], pa.list_(pa.int64())), pa.array([r["base_score"] for r in rows], pa.list_(pa.float64())),
                 pa.array(docs, pa.list_(pa.int32())), pa.array(sums, pa.list_(pa.float64()))],
                ["block", "part", "n_known", "base_score", "docs", "score"])

    return pairs.mapInArrow(score, "block bigint, part int, n_known array<bigint>, base_score array<double>, docs array<int>, score array<double>")


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """The log10 probability of every text under a model of the texts for which ``learns`` holds.

    Tokens are the words between ASCII white space, with A-Z as a-z, and an end after the last.
    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the model has seen), ``train_tokens`` (all that it has seen),
    ``base_score`` (by the words' frequencies alone) and ``score``.  NULL and empty texts are the end alone.  Rows are
    scored one by one, whether or not they share an id or have none; where ``learns`` is NULL the model does not learn.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    blocks = saved(read_blocks(docs, learns), "word_blocks")
    if blocks.isEmpty():
        return spark.createDataFrame([], "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    numbers, counts = number_words(blocks)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), counts.n_tokens // PAIRS_AT_ONCE)
    # The weights and the scores both need the pairs. As a subquery of the scores, the weights are learned from the same shuffle.
    dealt = word_pairs(blocks.join(numbers, "block"), counts, parts).repartition("part")
    ordered = dealt.sortWithinPartitions("part", "block")
    learned = F.udf(lambda held_out: learn_weights([tuple(r) for r in held_out]), "array<double>")
    weights = held_out_counts(ordered, counts).agg(learned(F.sort_array(F.collect_list(F.struct("bucket", "gain", "n")))))
    scores = score_pairs(ordered.withColumn("weights", weights.scalar()), counts)
    per_block = scores.groupBy("block").agg(
        F.first("n_known", ignorenulls=True).alias("n_known"), F.first("base_score", ignorenulls=True).alias("base_score"),
        F.sort_array(F.collect_list(F.struct("part", "docs", "score"))).alias("added"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, ends, known, base, added = (batch.column(c)[i].values for c in ("doc_ids", "ends", "n_known", "base_score", "added"))
                score = np.bincount(added.field("docs").flatten().to_numpy(), added.field("score").flatten().to_numpy(), len(ids))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(ends.to_numpy(), prepend=0)), known, pa.array(np.full(len(ids), counts.n_tokens)), base, pa.array(score)],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.select("block", "doc_ids", "ends").join(per_block, "block").drop("block").mapInArrow(
        add_up, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
