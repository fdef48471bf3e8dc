"""Byte-level BPE encoding by corpus-level merge replay, and decoding.

Instead of encoding one word after the other, a task lays the distinct words of
its share of the corpus side by side as one array of tokens and keeps an
inverted index from each mergeable pair to the places where it stands.  Merges
are replayed in rank order: each visits only the places of its pair and then
updates only the neighbours it touched.  A word is merged once however often it
occurs, and a text's ids are its words' ids in a row.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_lists, read_bytes, text_batches, text_or_empty

# How the vocabulary's authors split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct words whose ids a task remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """The contents of a rank file: per line a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def mergeable_pairs(ranks: dict[bytes, int]) -> dict[int, int]:
    """For each two tokens that join to a third, packed as ``left << 17 | right``, the third."""
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left << 17 | right] = rank
    return pairs


def merge_word(ids: list[int], pairs: dict[int, int]) -> list[int]:
    """Merge one word's tokens, always the pair of lowest rank and of those the leftmost."""
    never = 1 << 17
    while len(ids) > 1:
        rank, at = min((pairs.get(a << 17 | b, never), i) for i, (a, b) in enumerate(zip(ids, ids[1:])))
        if rank == never:
            break
        ids[at:at + 2] = [rank]
    return ids


def replay_merges(words: Iterable[bytes], ranks: dict[bytes, int],
                  pairs: dict[int, int]) -> Iterator[tuple[bytes, bytes]]:
    """Each word with its ids as little-endian int32.  A word that is itself a token has that token's id."""
    spelled = []
    for word in words:
        if word in ranks:
            yield word, ranks[word].to_bytes(4, "little")
        else:
            spelled.append(word)
    if not spelled:
        return

    # All words in one array of ids. -1 ends each word, so no pair spans two, and marks merged
    # places; the byte 255 does not occur in UTF-8.
    spelling = np.frombuffer(b"\xff".join(spelled) + b"\xff", np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(spelling == 255)[:-1] + 1])
    of_byte = np.array([ranks[bytes([b])] for b in range(255)] + [-1])
    ids = of_byte[spelling].tolist()
    after = list(range(1, len(ids) + 1))
    before = list(range(-1, len(ids) - 1))

    # The inverted index: the places of each pair, by the rank of its merge.
    get = pairs.get
    of_pair = np.array([get(int(a) << 17 | int(b), -1) if a >= 0 and b >= 0 else -1 for a in of_byte for b in of_byte])
    found = of_pair[spelling[:-1].astype(np.int64) * 256 + spelling[1:]]
    order = np.argsort(found, kind="stable")
    order = order[np.searchsorted(found[order], 0):]
    mergeable, first = np.unique(found[order], return_index=True)
    places = {rank: part.tolist() for rank, part in zip(mergeable.tolist(), np.split(order, first[1:]))}
    # The merge that each place is up for; entries of the index that no longer agree are stale.
    up_for = [*found.tolist(), -1]
    queue = list(places)
    heapq.heapify(queue)
    out_of_order = set()

    while queue:
        rank = heapq.heappop(queue)
        for i in sorted(places.pop(rank)):
            if up_for[i] != rank:
                continue
            h, j = before[i], after[i]
            ids[i], ids[j], up_for[j] = rank, -1, -1
            after[i] = k = after[j]
            before[k] = i
            up_for[h] = new = get(ids[h] << 17 | rank, -1)
            if new >= 0:
                if new not in places:
                    places[new] = []
                    heapq.heappush(queue, new)
                places[new].append(h)
                if new < rank:
                    out_of_order.add(h)
            up_for[i] = new = get(rank << 17 | ids[k], -1)
            if new >= 0:
                if new not in places:
                    places[new] = []
                    heapq.heappush(queue, new)
                places[new].append(i)
                if new < rank:
                    out_of_order.add(i)

    merged = np.array(ids, "<i4")
    ends = np.cumsum(np.add.reduceat(merged >= 0, starts, dtype=np.int64)) * 4
    data = merged[merged >= 0].tobytes()
    # A merge that makes a pair of lower rank must be followed by that pair before the word's
    # other pairs of the current rank. Only runs of one character do this; they are merged alone.
    alone = set((np.searchsorted(starts, list(out_of_order), "right") - 1).tolist())
    start = 0
    for n, (word, end) in enumerate(zip(spelled, ends.tolist())):
        if n in alone:
            yield word, np.array(merge_word([ranks[word[k:k + 1]] for k in range(len(word))], pairs), "<i4").tobytes()
        else:
            yield word, data[start:end]
        start = end


def encode(docs: DataFrame, ranks_path: str, split: str = SPLIT, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """The token ids of every text: ``doc_id`` and ``ids`` (array of int), one row per row of ``docs``.

    NULL and empty texts have no ids.  Special tokens are not used: their names
    are ordinary text.  Repeated rows and NULL document ids pass through; other
    columns are ignored.
    """
    rank_lines = read_bytes(ranks_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, find = parse_ranks(rank_lines), regex.compile(split).findall
        pairs = mergeable_pairs(ranks)
        known: dict[str, bytes] = {}
        for batch in text_batches(batches, 1_000_000):
            texts = [find(t) for t in batch.column("text").to_pylist()]
            new = set().union(*texts) - known.keys()
            if len(known) + len(new) > REMEMBERED_WORDS:
                known, new = {}, set().union(*texts)
            for word, ids in replay_merges([w.encode() for w in new], ranks, pairs):
                known[word.decode()] = ids
            rows = [b"".join(map(known.__getitem__, words)) for words in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), id_lists(rows)], ["doc_id", "ids"])

    read = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    return read.mapInArrow(encode_batches, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add to a table with ``ids`` the column ``decoded``: the bytes that the ids stand for."""
    rank_lines = read_bytes(ranks_path)

    @F.arrow_udf("binary")
    def decode_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = parse_ranks(rank_lines)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        tokens = pa.array(tokens, pa.binary())
        for ids in columns:
            # The tokens of all rows in a row; a row's bytes begin where its first token does.
            spelled = tokens.take(ids.flatten())
            _, starts, data = spelled.buffers()
            ends = np.cumsum(np.append(0, pc.list_value_length(ids).to_numpy()))
            starts = np.frombuffer(starts, "<i4", len(spelled) + 1)[ends] if len(spelled) else np.zeros(len(ends), "<i4")
            yield pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts), data])

    return encoded.withColumn("decoded", decode_batches("ids"))
