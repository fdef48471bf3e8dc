import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup


def by_plain_python(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(found, key=str)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_groups_match_plain_python(spark, folder):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    assert rows_of(exact_dedup.exact_groups(docs)) == by_plain_python(docs.select("doc_id", "text").collect())


def test_odd_rows(odd_documents, no_documents):
    assert rows_of(exact_dedup.exact_groups(odd_documents)) == by_plain_python(odd_documents.select("doc_id", "text").collect())
    assert rows_of(exact_dedup.exact_groups(no_documents)) == []


def test_hash_clashes_do_not_join_different_texts(odd_documents):
    weak = exact_dedup.exact_groups(odd_documents, chunk_hash=lambda c: F.crc32(c) % 2)
    assert rows_of(weak) == by_plain_python(odd_documents.select("doc_id", "text").collect())


def test_chunks_make_up_the_text_and_follow_insertions(spark):
    rng = random.Random(1)
    body = " ".join(rng.choices("the river runs past old mills by seven bridges under a clear sky and in the sun".split(), k=9000))
    docs = spark.createDataFrame([(1, body), (2, "a new opening sentence. " + body)], "doc_id int, text string")
    chunks = [r[0] for r in docs.orderBy("doc_id").select(F.regexp_extract_all("text", F.lit(exact_dedup.CHUNK), F.lit(0))).collect()]
    assert "".join(chunks[0]) == body
    assert len(set(chunks[0]) - set(chunks[1])) <= 5 < len(chunks[0]) / 10


def test_dropping_keeps_columns_and_one_row_per_text(odd_documents):
    kept = exact_dedup.drop_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({t for *_, t in by_plain_python(odd_documents.select("doc_id", "text").collect())})
