"""Near-duplicate groups by SimHash and a Gray-order hierarchical index.

A document's fingerprint has a bit set where most of its shingles' hashes have
it.  Fingerprints within a few bits of each other are linked, and linked
documents form a group.

The index finds all links without comparing all pairs.  Its upper nodes are
masked bit patterns: the 64 bits are cut into one field more than the bits that
may differ, so two linked fingerprints agree on a whole field.  Spark deals the
fingerprints to tasks by field and pattern.  Below such a node they are sorted
by Gray rank, in which neighbours differ in few bits, and packed eight to a
group and eight groups to the next; a group keeps the bits that all its members
share.  Two groups are skipped with everything in them as soon as their shared
bits alone differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import keep_rows, saved, text_batches, text_or_empty
from ledgerlens.llm.components import connected_components

FANOUT = 8
# Pairs of groups looked at together, and rows of the index held before whole nodes are searched.
PAIRS_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 200_000


def fingerprint_of(hashes: list[np.ndarray]) -> np.ndarray:
    """Per array of 64-bit hashes, the bits that more than half of them have; 0 for no hashes."""
    sizes = np.array([len(h) for h in hashes])
    found = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        bits = np.unpackbits(np.concatenate(hashes).astype(">u8").view(np.uint8)).reshape(-1, 64)
        starts = np.cumsum(sizes[full]) - sizes[full]
        counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        found[full] = np.packbits(2 * counts > sizes[full, None], axis=1).view(">u8").ravel()
    return found


def fingerprints(docs: DataFrame, shingle_words: int, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``code``, the SimHash of every text as a signed 64-bit integer.

    A-Z count as a-z.  Shingles are the runs of ``shingle_words`` words joined by one
    space, repeats included; a shorter text is one shingle, and a text without
    words, empty or NULL has fingerprint 0.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashes(text: str) -> np.ndarray:
            # Bytes are split at ASCII white space and lowered in A-Z only.
            words = text.encode().lower().split()
            runs = zip(*[words[i:] for i in range(shingle_words)]) if len(words) >= shingle_words else [words] * bool(words)
            return np.array([xxhash.xxh64_intdigest(s, seed) for s in map(b" ".join, runs)], np.uint64)

        for batch in text_batches(batches, 1_000_000):
            codes = fingerprint_of([hashes(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    read = docs.select("doc_id", text_or_empty().alias("text"))
    return read.mapInArrow(hash_batches, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, code bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray order, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def settle(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places the smallest label that either reaches, until nothing changes."""
    while len(a):
        left, right = labels[a], labels[b]
        differ = left != right
        a, b, left, right = a[differ], b[differ], left[differ], right[differ]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def linked(nodes: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by node and Gray rank, the first row that each reaches within its node.

    Returning one link a row instead of all pairs keeps groups of close copies small.
    """
    n = len(codes)
    labels = np.arange(n)
    # Level 0 holds the codes; each higher level the shared bits of FANOUT groups below it.
    start = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
    count = np.diff(np.concatenate([start, [n]]))
    levels = [(codes, np.full(n, ~np.uint64(0)), start, count)]
    while count.max() > 1:
        shared, mask, start, count = levels[-1]
        groups = -(-count // FANOUT)
        first = np.cumsum(groups) - groups
        within = np.arange(groups.sum()) - np.repeat(first, groups)
        edges = np.repeat(start, groups) + within * FANOUT
        every, some = np.bitwise_and.reduceat(shared, edges), np.bitwise_or.reduceat(shared, edges)
        common = np.bitwise_and.reduceat(mask, edges) & ~(every ^ some)
        levels.append((every & common, common, first, groups))
        count = groups

    # Pairs of groups still to be compared, from the top down; each level's members know their node.
    owner = [np.repeat(np.arange(len(c)), c) for _, _, _, c in levels]
    top = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, top, top)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > (PAIRS_AT_ONCE // FANOUT ** 2 if level else PAIRS_AT_ONCE):
            half = len(a) // 2
            todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        shared, mask, start, count = levels[level]
        near = np.bitwise_count((shared[a] ^ shared[b]) & mask[a] & mask[b]) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            settle(labels, a, b)
            continue
        _, _, below, size = levels[level - 1]
        node = owner[level][a]
        end = (below + size)[node]
        i = below[node] + (a - start[node]) * FANOUT
        j = below[node] + (b - start[node]) * FANOUT
        steps = np.arange(FANOUT)
        left = np.repeat(i[:, None] + steps, FANOUT, axis=1)
        right = np.tile(j[:, None] + steps, FANOUT)
        wanted = (left < end[:, None]) & (right < end[:, None]) & (left <= right if level > 1 else left < right)
        todo.append((level - 1, left[wanted], right[wanted]))
    return labels


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``code`` values within ``max_bits`` of each other."""
    fields = max_bits + 1
    cuts = [round(64 * i / fields) for i in range(fields + 1)]
    nodes = F.explode(F.array(*[
        F.struct(F.lit(i).alias("field"), F.shiftrightunsigned(F.shiftleft("code", low), 64 - (high - low)).alias("pattern"))
        for i, (low, high) in enumerate(zip(cuts, cuts[1:]))]))
    dealt = codes.select("code", nodes.alias("node")).select("code", "node.field", "node.pattern")

    def search(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        codes = table.column("code").to_numpy().view(np.uint64)
        patterns = table.column("pattern").to_numpy().view(np.uint64) * np.uint64(fields) \
            + table.column("field").to_numpy().astype(np.uint64)
        order = np.lexsort([gray_rank(codes), patterns])
        codes = codes[order]
        first = linked(patterns[order], codes, max_bits)
        other = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(codes[other].view(np.int64)), pa.array(codes[first[other]].view(np.int64))],
                                          ["a", "b"])

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if rows >= ROWS_AT_ONCE:
                # Search up to the last place where a new node begins and keep the rest.
                key = [np.concatenate([held[-1].column(c).to_numpy()[-1:], batch.column(c).to_numpy()]) for c in ("field", "pattern")]
                new = np.flatnonzero((key[0][1:] != key[0][:-1]) | (key[1][1:] != key[1][:-1]))
                if len(new):
                    yield search([*held, batch.slice(0, int(new[-1]))])
                    held, rows, batch = [], 0, batch.slice(int(new[-1]))
            held.append(batch)
            rows += batch.num_rows
        if held:
            yield search(held)

    placed = dealt.repartition("field", "pattern").sortWithinPartitions("field", "pattern")
    return placed.mapInArrow(search_batches, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id of its group.  Texts without words have
    fingerprint 0 and are linked like any other.  Rows that repeat an id are
    grouped by their own texts; NULL ids never name a group that has another id.
    No rows give no rows; other columns are ignored.
    """
    rows = saved(fingerprints(docs, shingle_words), "simhash")
    codes = saved(rows.groupBy("code").agg(F.min("doc_id").alias("first_id")), "simhash")
    members = connected_components(near_links(codes.select("code"), max_bits))
    grouped = codes.join(members.withColumnRenamed("node", "code"), "code", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "code"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = saved(grouped.join(names, "component").select("code", "component_id"), "simhash")
    return (rows.join(named, "code")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group, with the columns of ``docs``.

    The smallest id stays, a NULL id only in a group without any other.  Of several
    texts under that id the one with the smallest SHA-256 stays.
    """
    # Ids need not be unique: a document is known by its id and its text.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256"))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    return keep_rows(docs, groups.where("doc_id = component_id"), {"doc_id": key})
