"""Exact token counts at every prefix of a text.

A byte-level BPE encoding is decided by its neighbours alone: a row of tokens is
the encoding of its bytes exactly when every two neighbours are the encoding of
theirs.  So the encoding of a prefix is that of a shorter prefix plus one token,
and dynamic programming over the prefixes finds the counts of all of them in one pass.
How many tokens a text keeps when it is cut, or where to cut it for a budget,
is then read from the stored counts without encoding anything again.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import SPLIT, mergeable_pairs
from ledgerlens.llm.common import Remembered, id_lists, read_bytes, text_batches, text_or_empty

# Before other text, the last character of white space is apart, but not yet where a prefix ends with it.
RUN = r"\s{2,}"
# Cut after their second letter, these are two pieces instead of one.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# About how much memory a worker process may use to remember pieces, and how many pairs of neighbours it remembers.
REMEMBERED_BYTES = 160_000_000
REMEMBERED_PAIRS = 1_000_000
# Stands between texts that are searched together; no byte is written as this character.
MARK = "\u0100"
# The counts of the empty prefix.
NO_TOKENS = np.zeros(1, "<i4").tobytes()


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary's tokens.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Token counts of all prefixes of a text, by the vocabulary of a tokenizer file."""

    def __init__(self, tokenizer: bytes):
        content, symbols = json.loads(tokenizer), byte_symbols()
        special = [t["content"] for t in content["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        # A merge's place in the list is its rank; single bytes come before all merges.
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        merges = [[bytes(map(symbols.__getitem__, part)) for part in m] for m in merges]
        self.ranks = {bytes([b]): b for b in range(256)}
        self.ranks |= {left + right: 256 + i for i, (left, right) in enumerate(merges)}
        self.parts = {self.ranks[a + b]: (self.ranks[a], self.ranks[b]) for a, b in merges}
        self.pairs = mergeable_pairs(self.ranks)
        self.matches = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()
        self.split, self.run = regex.compile(SPLIT), regex.compile(RUN)
        self.fits: dict[int, bool] = {}
        self.remembered = Remembered(REMEMBERED_BYTES)

    def neighbours(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their bytes.

        Goes back in time: takes apart whichever token was merged last and sees
        whether the tokens that then met at the boundary would have merged first.
        Of equal merges the left one comes first.
        """
        until = len(self.ranks)
        while True:
            joined = self.pairs.get(left << 17 | right)
            if joined is not None and joined < until:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                until, left = left, self.parts[left][1]
            else:
                until, right = right + 1, self.parts[right][0]

    def pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Per text that is split no further, the token counts after each of its characters, as bytes."""
        # All in one string, a character a byte. The mark before each is where its encoding starts.
        data = {p: p.encode().decode("latin-1") for p in pieces}
        row = MARK + MARK.join(data.values())
        last, counts, fits = [-1] * len(row), [0] * len(row), self.fits
        for end, (token, length) in self.matches.iter(row):
            if not counts[end]:
                before = last[end - length]
                if before >= 0 and (fit := fits.get(before << 17 | token)) is not True:
                    if fit is None:
                        fit = fits[before << 17 | token] = self.neighbours(before, token)
                    if not fit:
                        continue
                last[end], counts[end] = token, counts[end - length] + 1
        found, at, counts = {}, 1, array("i", counts)
        for piece, text in data.items():
            own = counts[at:at + len(text)]
            at += len(text) + 1
            if piece in LONG_CONTRACTIONS:
                own[1] = 2
            if len(text) > len(piece):
                own = array("i", [own[e - 1] for e in accumulate(map(len, map(str.encode, piece)))])
            found[piece] = own.tobytes()
        return found

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """The counts of at least these pieces, as bytes."""
        if len(self.fits) > REMEMBERED_PAIRS:
            self.fits = {}
        self.remembered.add(self.pieces(self.remembered.unknown(pieces)))
        return self.remembered.known

    def cut_special(self, text: str) -> np.ndarray:
        """The counts of a text in which special tokens stand; each is one token and splits the text."""
        rows, before, at = [np.zeros(1, "<i4")], 0, 0
        for special in self.special.finditer(text):
            # Cut inside the special token, its first characters are ordinary text.
            row = before + self.ordinary([text[at:special.end()]])[0]
            row[-1] = before = row[-len(special[0]) - 1] + 1
            rows.append(row[1:])
            at = special.end()
        return np.concatenate([*rows, before + self.ordinary([text[at:]])[0][1:]])

    def ordinary(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The counts of all texts in a row, special tokens taken for ordinary text, and where each text's end."""
        pieces = [["", *self.split.findall(t)] for t in texts]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        runs = [(i, *run.span(), run[0]) for i, t in enumerate(texts) for run in self.run.finditer(t)]
        words = pa.array(list(chain.from_iterable(pieces)), pa.string()).dictionary_encode()
        different = words.dictionary.to_pylist()
        known = self.learn({*different, *[run for *_, run in runs]} - {""})
        known[""] = NO_TOKENS
        parts = id_lists([known[p] for p in different]).take(words.indices)
        counts, sizes = parts.flatten().to_numpy(), pc.list_value_length(parts).to_numpy()
        so_far = np.cumsum(counts[np.cumsum(sizes) - 1], dtype="<i4")
        first = np.cumsum(lengths) - lengths
        before = np.insert(so_far[:-1], 0, 0) - np.repeat(so_far[first], lengths)
        counts = counts + np.repeat(before, sizes)
        ends = np.cumsum(np.add.reduceat(sizes, first))
        if runs:
            rows, starts, stops, white = zip(*runs)
            begin = np.concatenate([[0], ends])[list(rows)]
            counts[begin + stops] = counts[begin + starts] + np.frombuffer(b"".join(known[w][-4:] for w in white), "<i4")
        return counts, ends

    def texts(self, texts: list[str]) -> pa.ListArray:
        """Per text the token counts of its prefixes, the empty one first."""
        special = {i: self.cut_special(t) for i, t in enumerate(texts) if self.special.search(t)}
        counts, ends = self.ordinary(["" if i in special else t for i, t in enumerate(texts)])
        if special:
            rows = np.split(counts, ends[:-1])
            rows = [special.get(i, row) for i, row in enumerate(rows)]
            counts, ends = np.concatenate(rows), np.cumsum([len(r) for r in rows])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(counts))


@lru_cache(maxsize=1)
def prefix_counter(tokenizer: bytes) -> PrefixCounter:
    """One counter for all tasks of a worker process, with the pieces that it remembers."""
    return PrefixCounter(tokenizer)


def count_prefixes(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts of every text and all its prefixes; one row per row of ``docs``.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_tokens``, whose element n+1 is the
    exact number of tokens of the first n characters.  Special tokens named in a
    text count as one, as the tokenizer file has it by default.  NULL and empty
    texts have 0 tokens; repeated rows and NULL ids pass through; other columns
    are ignored.
    """
    tokenizer = read_bytes(tokenizer_path)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for batch in text_batches(batches, 1_000_000):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), counter.texts(batch.column("text").to_pylist())],
                ["doc_id", "n_bytes", "prefix_tokens"])

    read = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    read = read.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    counted = read.mapInArrow(count_batches, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, "
                                             "n_bytes bigint, prefix_tokens array<int>")
    return counted.select("doc_id", "n_bytes", F.element_at("prefix_tokens", -1).cast("bigint").alias("n_tokens"),
                          "prefix_tokens")


def tokens_of_first(n_chars: int | Column, prefix_tokens: str = "prefix_tokens") -> Column:
    """How many tokens the first ``n_chars`` characters have; of a shorter text, all."""
    n = F.lit(n_chars) if isinstance(n_chars, int) else n_chars
    return F.element_at(prefix_tokens, F.least(n + 1, F.size(prefix_tokens)))


def chars_within(budget: int, prefix_tokens: str = "prefix_tokens") -> Column:
    """The length of the longest prefix that has at most ``budget`` tokens."""
    fitting = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i))
    return F.array_max(fitting)
