"""Token operators against the tokenizer libraries themselves."""

import os
import random
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import byte_bpe, elias_fano, prefix_tokens, token_store
from ledgerlens.llm.common import Remembered

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, COUNTS, STORE = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "word_bpe_49k.json"))
PARTS = ["a", "aa", "'re", "'ll", "'s", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "​", "　", "!", "--", "漢", "😀", "é",
         "12", "the", "<|endoftext|>", "<|endo", "there", "ing", "Σ", "İ"]


def documents(spark, folder):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))


@pytest.fixture(scope="module", params=["odd", "small"])
def docs(request, spark, odd_documents):
    if request.param == "small":
        return odd_documents
    rng = random.Random(3)
    # Made up to meet every rule of the tokenizers.
    texts = [(1000 + i, "".join(rng.choices(PARTS, k=rng.randint(0, 30)))) for i in range(300)]
    return documents(spark, "odd").select("doc_id", "text").unionByName(spark.createDataFrame(texts, "doc_id bigint, text string"))


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_encoding_is_the_librarys_and_decodes_to_the_text(docs):
    ranks = byte_bpe.parse_ranks(open(RANKS, "rb").read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    wanted = [(i, library.encode_ordinary(t), t.encode()) for i, t in texts_of(docs)]
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in got), key=str) == sorted(wanted, key=str)


def test_counts_are_the_librarys(docs):
    library = Tokenizer.from_file(COUNTS)
    got = prefix_tokens.count_prefixes(docs, COUNTS).select("doc_id", "n_bytes", "n_tokens").collect()
    wanted = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts_of(docs)]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


COUNTER = prefix_tokens.PrefixCounter(open(COUNTS, "rb").read())
LIBRARY = Tokenizer.from_file(COUNTS)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_every_prefix_has_the_count_of_encoding_it(text):
    wanted = [len(LIBRARY.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
    assert COUNTER.texts([text])[0].as_py() == wanted


def test_known_words_are_not_counted_again_before_a_mark(monkeypatch):
    with open(COUNTS, "rb") as file:
        counter = prefix_tokens.PrefixCounter(file.read())
    counter.texts(["so incomprehensible"])
    asked, pieces = set(), counter.pieces
    monkeypatch.setattr(counter, "pieces", lambda new: asked.update(new) or pieces(new))
    text = "an incomprehensible, incomprehensible!"
    assert counter.texts([text])[0][-1].as_py() == len(LIBRARY.encode(text, add_special_tokens=False).ids)
    assert asked == {"an", ",", "!"}


def test_a_word_is_counted_once_whatever_marks_follow_it(monkeypatch):
    with open(COUNTS, "rb") as file:
        counter = prefix_tokens.PrefixCounter(file.read())
    counted, count = [], counter.pieces
    monkeypatch.setattr(counter, "pieces", lambda pieces: counted.extend(pieces) or count(pieces))
    for text in ("a river, a bridge", "the river; the bridge!", "one river. Two\n\n bridge;"):
        assert counter.texts([text]).to_pylist() == COUNTER.texts([text]).to_pylist()
    assert " river" in counted and len(counted) == len(set(counted))


def test_budget_questions_from_stored_counts(spark):
    docs = spark.createDataFrame([(1, "There is nothing quite like incomprehensibility.")], "doc_id int, text string")
    row = prefix_tokens.count_prefixes(docs, COUNTS).select(
        prefix_tokens.tokens_of_first(8).alias("first"), prefix_tokens.chars_within(4).alias("fits"), "prefix_tokens").first()
    assert row["first"] == 2 and row.prefix_tokens[row.fits] <= 4 and all(n > 4 for n in row.prefix_tokens[row.fits + 1:])


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(-2 ** 61, 2 ** 61), max_size=300))
def test_elias_fano_round_trip(values):
    values = np.sort(np.array(values, np.int64))
    coded = elias_fano.EliasFano(elias_fano.encode(values))
    assert coded.values().tolist() == values.tolist() == [coded.select(i) for i in range(len(values))]


def test_boundaries_take_a_few_bits():
    assert len(elias_fano.encode(np.arange(0, 10 ** 8, 1000))) * 8 < 13 * 10 ** 5


def test_stored_ids_are_the_librarys_in_order(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_BYTES", 5000)
    path = str(tmp_path / "store")
    token_store.write_tokens(docs, STORE, 2, path)
    library = Tokenizer.from_file(STORE)
    rows = sorted(((i, library.encode(t, add_special_tokens=False).ids + [2]) for i, t in texts_of(docs)),
                  key=lambda r: (r[0] is not None, r[0] or 0, np.array(r[1], "<u2").tobytes()))
    wanted, start = [], 0
    for doc_id, ids in rows:
        wanted.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_store.read_documents(spark, path).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == wanted
    block = spark.read.schema(token_store.BLOCKS).parquet(path).orderBy("part", "block").first().asDict()
    assert token_store.tokens_of(block, 0).tolist() == rows[0][1]


def test_a_mark_after_any_letter_gets_the_librarys_ids():
    library = Tokenizer.from_file(STORE)
    with open(STORE, encoding="utf-8") as file:
        words = token_store.WordTokenizer(file.read(), "H")
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha()]
    texts = [f"ab{c}{mark}" for c in letters for mark in ".,;:!?"] + letters
    got = dict(words.encode([t.encode() for t in texts]))
    assert len(got) == len(texts)
    wrong = [t for t, e in zip(texts, library.encode_batch_fast(texts, add_special_tokens=False))
             if got[t.encode()] != np.array(e.ids, "<u2").tobytes()]
    assert not wrong


def test_words_with_capitals_marks_and_special_tokens_get_the_librarys_ids():
    library = Tokenizer.from_file(STORE)
    with open(STORE, encoding="utf-8") as file:
        words = token_store.WordTokenizer(file.read(), "H")
    assert words.plain is not None
    stems = ["Straße", "ÉTÉ", "McDonald", "it's", "İstanbul", "ΟΔΟΣ", "x2", "naïve", "naïve", "H̱", "<|endoftext|>", "a<|endoftext|>", ""]
    texts = [stem + end for stem in stems for end in ["", "###", "...", "'", "'s", "!?", "—", "_", "$$$%"] if stem + end]
    for (word, ids), wanted in zip(words.encode([t.encode() for t in texts]), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert ids == np.array(wanted.ids, "<u2").tobytes(), word


def test_forms_of_a_latin_word_are_encoded_once(monkeypatch):
    library = Tokenizer.from_file(STORE)
    with open(STORE, encoding="utf-8") as file:
        words = token_store.WordTokenizer(file.read(), "H")
    asked, encode = [], words.encode

    def counted(new):
        asked.extend(new)
        return encode(new)

    monkeypatch.setattr(words, "encode", counted)
    stems = ["Été", "été", "ÉTÉ", "Straße", "x2", "it's", "ΟΔΟΣ", "ªb", "µ", "İ", *token_store.LATIN]
    texts = [stem + end for stem in stems for end in ["", ",", ".", "?!", "'", "'s", ",b", "—"]] + ["", ",", "?!"]
    for some in (texts[:20], texts):
        got = words.ids(pa.array(some)).to_pylist()
        assert got == [np.array(e.ids, "<u2").tobytes() for e in library.encode_batch(some, add_special_tokens=False)]
    assert asked.count("été".encode()) == 1 and not {"Été".encode(), "été,".encode(), "ÉTÉ?!".encode()} & set(asked)


def test_frequent_words_keep_their_ids_in_bounded_memory():
    known, asked = token_store.KnownWords(400), []

    def encode(words):
        asked.extend(words)
        return [(w, w[::-1]) for w in words]

    for i in range(100):
        met = [b"w%d" % i, b"often", b"", b"w%d" % max(0, i - 1)][:4 if i else 3]
        assert known.ids(pa.array(met, pa.binary()), encode).to_pylist() == [w[::-1] for w in met]
    assert sorted(asked) == sorted([b"", b"often", *(b"w%d" % i for i in range(100))])
    assert len(known.recent) + len(known.older) < 50


def test_no_documents(spark, no_documents, tmp_path):
    assert byte_bpe.encode(no_documents, RANKS).count() == 0
    assert prefix_tokens.count_prefixes(no_documents, COUNTS).count() == 0
    token_store.write_tokens(no_documents, STORE, 2, str(tmp_path / "store"))
    assert token_store.read_documents(spark, str(tmp_path / "store")).count() == 0


def test_frequent_words_stay_remembered_in_bounded_memory():
    words, asked = Remembered(4000), []
    for i in range(100):
        met = {"often", f"w{i}"}
        new = words.unknown(met)
        words.add({w: b"1" for w in new})
        asked += new
        assert met <= words.known.keys()
    assert sorted(asked) == sorted(["often", *(f"w{i}" for i in range(100))])
    assert len(words.known) + len(words.older) < 25
