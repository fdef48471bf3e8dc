import os
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerlens.llm import simhash
from ledgerlens.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_groups_match_comparing_all_pairs(spark, odd_documents, folder):
    docs = odd_documents if folder == "small" else spark.read.parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    codes = sorted({c for _, c in prints})
    near = [(a, b) for i, a in enumerate(codes) for b in codes[i + 1:] if (a ^ b).bit_count() <= 3]
    group = plain_components(near, codes)
    first = {}
    for doc_id, code in prints:
        if doc_id is not None:
            first[group[code]] = min(doc_id, first.get(group[code], doc_id))
    got = simhash.near_duplicate_groups(docs).collect()
    wanted = [(i, f"{c:016x}", first.get(group[c])) for i, c in prints]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_index_connects_all_near_codes(spark, max_bits):
    rng = random.Random(max_bits)
    codes = {0, (1 << 64) - 1}
    for _ in range(60):
        code = rng.getrandbits(64)
        for _ in range(12):  # a chain of close codes
            codes.add(code)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                code ^= 1 << bit
    signed = [(int(np.uint64(c).astype(np.int64)),) for c in codes]
    table = spark.createDataFrame(signed, "code bigint").repartition(3)
    links = [(int(np.int64(r.a).view(np.uint64)), int(np.int64(r.b).view(np.uint64)))
             for r in simhash.near_links(table, max_bits).collect()]
    assert all((a ^ b).bit_count() for a, b in links)
    ordered = sorted(codes)
    near = [(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1:] if (a ^ b).bit_count() <= max_bits]
    assert plain_components(links, codes) == plain_components(near, codes)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(300)] + [(5000, 5000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert len({found[i] for i in range(301)}) == 1 and len({found[1000 + i] for i in range(301)}) == 1
    assert found[0] != found[1000] and 5000 not in found


def test_no_documents_and_dropping(odd_documents, no_documents):
    assert simhash.near_duplicate_groups(no_documents).count() == 0
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    groups = {r.component_id for r in simhash.near_duplicate_groups(odd_documents).collect()}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == sorted(g for g in groups if g)


def test_different_texts_without_an_id_or_under_one_id_all_stay(spark):
    # Made-up texts: six without an id, six under one id, and near copies of two of them.
    texts = [" ".join(f"{word}{n}" for word in "red green blue black white grey pink".split()) for n in range(12)]
    rows = [(None if n < 6 else 7, text) for n, text in enumerate(texts)] + [(3, texts[0].upper()), (None, texts[8].upper())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = sorted(map(tuple, simhash.drop_near_duplicates(docs).collect()), key=str)
    assert kept == sorted([(3, texts[0].upper()), *rows[1:12]], key=str)


def test_a_node_larger_than_a_batch_is_searched_whole(monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 100)
    codes = np.sort(np.array([1 << i for i in range(40)], np.uint64))
    order = np.argsort(simhash.gray_rank(codes))
    assert (simhash.linked(np.zeros(40), codes[order], 2) == 0).all()
    assert pa.array(simhash.linked(np.arange(40), codes[order], 2)).to_pylist() == list(range(40))
