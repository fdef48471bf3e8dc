"""A corpus as token ids on disk: one long array with coded document boundaries.

The ids of all documents stand one after the other in ascending order of the
document ids, cut into blocks between documents.  Each block holds its ids as
fixed-width little-endian integers, and the places where documents end and
their document ids as Elias-Fano codes, a few bits per document.  Blocks are rows
of Parquet files, so any store that Spark writes to will do, and a block is
read without its neighbours.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerlens.llm.common import read_bytes, text_batches, text_or_empty
from ledgerlens.llm.elias_fano import EliasFano, encode

# About how much memory a worker process may use to remember words.
REMEMBERED_BYTES = 20_000_000
# Words of letters are encoded this many in one text.
WORDS_AT_ONCE = 1000
# The letters up to U+00FF of which lower-casing makes one other letter or the same.
LATIN = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "\u00aa\u00b5\u00ba")
LATIN_WORD = re.compile(f"[{LATIN}]+")
BLOCK_BYTES = 4_000_000
BLOCK_DOCUMENTS = 50_000
BLOCKS = "part int, block int, ids_before bigint, n_ids bigint, id_width int, no_id int, ids binary, ends binary, doc_ids binary"


class KnownWords:
    """Words and their ids as Arrow columns, which take a fraction of the memory of Python's objects.

    When they fill half of ``limit`` bytes, the words not met since the half before are forgotten; frequent ones stay.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.recent = self.older = self.nothing = pa.table({"word": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())})

    def ids(self, words: pa.Array, encode: Callable[[list[bytes]], Iterable[tuple[bytes, bytes]]]) -> pa.Array:
        """The ids of different words; ``encode`` gives those of unknown ones, in their order."""
        if self.recent.nbytes > self.limit // 2:
            self.recent, self.older = self.nothing, self.recent
        places = pc.index_in(words, self.recent["word"])
        missing = words.filter(places.is_null())
        before = pc.index_in(missing, self.older["word"])
        new = missing.filter(before.is_null())
        ids = pa.array([ids for _, ids in encode(new.to_numpy(zero_copy_only=False).tolist())], pa.binary())
        added = pa.concat_tables([self.older.take(before.drop_null()), pa.table({"word": new, "ids": ids})])
        added_places = pc.add(pc.index_in(missing, added["word"]), pa.scalar(len(self.recent), pa.int32()))
        self.recent = pa.concat_tables([self.recent, added]).combine_chunks()
        return pc.take(self.recent["ids"], pc.replace_with_mask(places, places.is_null(), added_places)).combine_chunks()


class WordTokenizer:
    """Ids of white-space separated words, by a tokenizer that encodes each of them for itself.

    A call costs more than a word, so words of letters only are encoded many at a time and
    told apart by the tokens that end a word.  Marks after such a word are a word of their own, unless the word's
    last letter falls apart when it is normalised: what is left of it may join the marks.
    Much of a call goes into normalising and splitting, so Latin words are lower-cased here and the
    tokenizer skips these steps, if they do nothing else to such words.
    """

    def __init__(self, tokenizer: str, code: str):
        # A task has one core; threads of the library's own would only add memory and waiting.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library, self.code = Tokenizer.from_str(tokenizer), code
        suffix = self.library.model.end_of_word_suffix
        self.last = np.zeros(self.library.get_vocab_size(), bool)
        if suffix:
            self.last[[i for token, i in self.library.get_vocab().items() if token.endswith(suffix)]] = True
        self.usual = normalizer, splitter = self.library.normalizer, self.library.pre_tokenizer
        self.marks = "".join(m for m in string.punctuation if splitter and len(splitter.pre_tokenize_str("a" + m)) == 2)
        # The preparation that is enough for lower-case Latin words, if the usual one lower-cases them and keeps them whole.
        symbols, lower = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False), LATIN.lower()
        same = (normalizer and splitter and [normalizer.normalize_str(c) for c in LATIN] == list(lower)
                and splitter.pre_tokenize_str(lower) == symbols.pre_tokenize_str(lower))
        self.plain = (None, pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), symbols])) if same else None
        # Whether every Latin word ends in a token that ends words, so that marks after it are always apart.
        self.apart = len(self.latin(set(LATIN))) == len(LATIN)
        self.known = KnownWords(REMEMBERED_BYTES)

    def ids(self, words: pa.Array) -> pa.Array:
        """The ids of different words.

        Latin words are remembered in lower case and without the marks after them, so all forms of a word are encoded once.
        """
        if not self.apart:
            return self.known.ids(words.cast(pa.binary()), self.encode)
        after = pc.utf8_ltrim(words, LATIN)
        latin = pc.and_(pc.not_equal(after, words), pc.equal(pc.utf8_ltrim(after, self.marks), ""))
        stems = pc.if_else(latin, pc.utf8_lower(pc.utf8_rtrim(words, self.marks)), words)
        parts = pa.concat_arrays([stems, pc.if_else(latin, after, "")]).dictionary_encode()
        ids = self.known.ids(parts.dictionary.cast(pa.binary()), self.encode).take(parts.indices)
        return pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], b"")

    def one_by_one(self, words: list[str]) -> Iterator[bytes]:
        for encoding in self.library.encode_batch_fast(words, add_special_tokens=False):
            yield array(self.code, encoding.ids).tobytes()

    def latin(self, words: set[str]) -> dict[str, bytes]:
        """The ids of those words that are Latin."""
        lower = {w: w.lower() for w in words if LATIN_WORD.fullmatch(w)} if self.plain else {}
        if not lower:
            return {}
        self.library.normalizer, self.library.pre_tokenizer = self.plain
        try:
            ids = dict(self.letters(list(set(lower.values()))))
        finally:
            self.library.normalizer, self.library.pre_tokenizer = self.usual
        return {w: ids[low] for w, low in lower.items() if low in ids}

    def letters(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The words that stay one word for the tokenizer, with their ids."""
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start:start + WORDS_AT_ONCE]
            ids = np.array(self.library.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, self.code)
            ends = (np.flatnonzero(self.last[ids]) + 1) * ids.itemsize
            if len(ends) == len(some):
                data, cuts = ids.tobytes(), [0, *ends.tolist()]
                yield from ((w, data[a:b]) for w, a, b in zip(some, cuts, cuts[1:]))
            else:
                yield from ((w, own) for w, own in zip(some, self.one_by_one(some))
                            if self.last[np.frombuffer(own, self.code)].sum() == 1)

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        words = list(words)
        texts = b" ".join(words).decode().split(" ") if words else []
        stems = [t.rstrip(self.marks) for t in texts]
        alphabetic = {s for s in stems if s.isalpha()}
        ids = self.latin(alphabetic)
        ids |= self.letters(list(alphabetic - ids.keys()))
        # What is encoded for itself: the marks after those stems, and all other words.
        rest = [t[len(s):] if s in ids else t for t, s in zip(texts, stems)]
        different = list(set(rest))
        of_rest = dict(zip(different, self.one_by_one(different)))
        for word, stem, others in zip(words, stems, rest):
            yield word, ids.get(stem, b"") + of_rest[others]


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer: str, code: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process; the library does not give back all the memory of old ones."""
    return WordTokenizer(tokenizer, code)


def joined(ids: pa.Array, end: bytes, words: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Per text the ids of its words and ``end``; ``words`` are the places in ``ids`` of all texts' words in a row."""
    ends = np.cumsum(lengths, dtype=np.int64)
    parts = pa.concat_arrays([ids, pa.array([end], pa.binary())]).take(pa.array(np.insert(words, ends, len(ids))))
    # The parts stand one after the other in memory; a text's bytes end where its last part does.
    _, starts, data = parts.buffers()
    starts = np.frombuffer(starts, "<i4", len(parts) + 1)[np.append(0, ends + np.arange(1, len(ends) + 1))]
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(starts), data])


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, bounds: list[int]) -> DataFrame:
    """The ids of every text and ``end_id`` after them, as little-endian bytes, and in which
    ``part`` of the order the document lies: how many ``bounds`` are below its id.

    For tokenizers that drop white space, which are those that encode each word
    for itself: the tokenizer is asked for words that a worker process does not remember.
    """
    tokenizer = read_bytes(tokenizer_path).decode()
    code = "H" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "I"

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, end = word_tokenizer(tokenizer, code), array(code, [end_id]).tobytes()
        for batch in text_batches(batches, 2_000_000):
            # Splits at ASCII white space only; any other is left to the tokenizer.
            texts = pc.ascii_split_whitespace(batch.column("text"))
            words = texts.flatten().dictionary_encode()
            ids = joined(library.ids(words.dictionary), end, words.indices.to_numpy(), pc.list_value_length(texts).to_numpy())
            parts = np.searchsorted(bounds, batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), batch.column("doc_id"), ids], ["part", "doc_id", "ids"])

    read = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    return (read.mapInArrow(tokenize_batches, "part int, doc_id bigint, ids binary")
            .withColumn("id_width", F.lit(array(code).itemsize)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows that come part by part in order into blocks of about BLOCK_BYTES, or one document, and at most BLOCK_DOCUMENTS."""
    rows, held, block, before = [], 0, 0, 0
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    names = [f.split()[0] for f in BLOCKS.split(", ")]

    def packed() -> pa.RecordBatch:
        width, part = rows[0]["id_width"], rows[0]["part"]
        ends = np.cumsum([len(r["ids"]) // width for r in rows])
        doc_ids = np.array([r["doc_id"] for r in rows if r["doc_id"] is not None], np.int64)
        values = [part, block, before, int(ends[-1]), width, len(rows) - len(doc_ids), b"".join(r["ids"] for r in rows),
                  encode(ends), encode(doc_ids)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    for batch in batches:
        for row in batch.to_pylist():
            if rows and (row["part"] != rows[0]["part"] or held + len(row["ids"]) > BLOCK_BYTES or len(rows) == BLOCK_DOCUMENTS):
                yield (done := packed())
                same = row["part"] == rows[0]["part"]
                block, before = (block + 1, before + done.column("n_ids")[0].as_py()) if same else (0, 0)
                rows, held = [], 0
            rows.append(row)
            held += len(row["ids"])
    if rows:
        yield packed()


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode ``docs`` and write the store to the folder ``path``, which must not exist.

    NULL texts count as empty: their document is the end id alone.  Rows without a
    document id come first; rows that repeat an id follow each other.  Document
    ids are integers; other columns are ignored.  No rows give a store without blocks.
    """
    # The order is cut into parts by the ids alone, before the texts are encoded, so each text is
    # read once and only its token ids are shuffled.
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).where("doc_id IS NOT NULL")
    last = ids.repartitionByRange(n, "doc_id").groupBy(F.spark_partition_id()).agg(F.max("doc_id").alias("last")).collect()
    tokens = tokenize(docs, tokenizer_path, end_id, sorted(r.last for r in last))
    ordered = tokens.repartition("part").sortWithinPartitions("part", "doc_id", "ids")
    ordered.mapInArrow(_blocks, BLOCKS).write.parquet(path)


def document_ids(row: dict) -> list[int | None]:
    """The document ids of a block in order."""
    return [None] * row["no_id"] + EliasFano(row["doc_ids"]).values().tolist()


def tokens_of(row: dict, place: int) -> np.ndarray:
    """The ids of one document of a block by its place in the block."""
    ends = EliasFano(row["ends"])
    start = ends.select(place - 1) if place else 0
    return np.frombuffer(row["ids"], f"<u{row['id_width']}")[start:ends.select(place)]


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ends = EliasFano(row["ends"]).values()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], f"<u{row['id_width']}").astype("<u4")
            parts = np.split(ids, ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(document_ids(row), pa.int64()), pa.array(np.full(len(ends), row["part"]), pa.int32()),
                 pa.array(starts + row["ids_before"]), pa.array(ends - starts),
                 pa.array([zlib.crc32(p) for p in parts], pa.int64())],
                ["doc_id", "part", "start", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What a store holds, one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with
    the end id) and ``ids_crc32``, the CRC-32 of the ids as unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part, of which the writer makes no more than it has shuffle partitions.
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    documents = blocks.mapInArrow(_documents, "doc_id bigint, part int, start bigint, n_tokens bigint, ids_crc32 bigint")
    return (documents.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))
