import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import interpolated_lm


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]


class PlainModel:
    """The same model from plain counts, with weights fitted to every held-out pair by itself."""

    def __init__(self, learned, held_out):
        self.words, self.pairs = Counter(), Counter()
        for text in learned:
            own = tokens(text)
            self.words.update(own)
            self.pairs.update(zip(["", *own], own))
        self.total, self.kinds = self.words.total(), len(self.words)
        gains = {}
        for text in held_out:
            own = tokens(text)
            own_words, own_pairs = Counter(own), Counter(zip(["", *own], own))
            for (a, b), n in own_pairs.items():
                before = self.words[a] - own_words[a]
                base = self.base(self.words[b] - own_words[b])
                gain = (self.pairs[a, b] - n) / before / base if before else 0
                gains.setdefault(before.bit_length(), []).append((gain, n))
        self.weights, weight = {0: 0.0}, 0.1
        for bucket in range(1, 64):
            prior = weight
            for _ in range(200 if bucket in gains else 0):
                found = sum(n * weight * g / (weight * g + 1 - weight) for g, n in gains[bucket])
                weight = (found + prior) / (sum(n for _, n in gains[bucket]) + 1)
            self.weights[bucket] = weight

    def base(self, count):
        return (count + 0.1) / (self.total + 0.1 * (self.kinds + 1))

    def probability(self, a, b):
        weight = self.weights[self.words[a].bit_length()]
        after = self.pairs[a, b] / self.words[a] if self.words[a] else 0
        return weight * after + (1 - weight) * self.base(self.words[b])


def check(docs, learns):
    rows = docs.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learns"),
                       (F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(10)) == 0).alias("held_out")).collect()
    model = PlainModel([r.text for r in rows if r.learns], [r.text for r in rows if r.learns and r.held_out])
    wanted = []
    for r in rows:
        own = tokens(r.text)
        base = sum(math.log10(model.base(model.words[t])) for t in own)
        score = sum(math.log10(model.probability(a, b)) for a, b in zip(["", *own], own))
        wanted.append((r.doc_id or -1, len(own), sum(model.words[t] > 0 for t in own), model.total, base, score))
    got = [(r.doc_id or -1, *r[1:]) for r in interpolated_lm.score_texts(docs, learns).collect()]
    assert len(got) == len(wanted)
    for a, b in zip(sorted(got), sorted(wanted)):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4], rel=1e-9) and a[5] == pytest.approx(b[5], rel=2e-3)
    return got, model


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_same_as_plain_counts(spark, folder):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    got, model = check(docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
    # What may follow a word adds up to one, all unknown words together being one.
    for before in ("", "the", "de", "never seen"):
        assert sum(model.probability(before, w) for w in [*model.words, "never seen"]) == pytest.approx(1)
    unseen = [r for r in got if r[0] >= 0 and r[2] < r[1]]
    assert sum(r[5] for r in unseen) > sum(r[4] for r in unseen)


@pytest.fixture
def fine_bins(monkeypatch):
    """With few pairs, the rounding of their gains would show."""
    monkeypatch.setattr(interpolated_lm, "BINS", 10_000)


def test_odd_rows(spark, odd_documents, no_documents, fine_bins):
    check(odd_documents, F.col("doc_id") != 7)
    check(odd_documents, F.lit(False))
    assert interpolated_lm.score_texts(no_documents, F.lit(True)).count() == 0


def test_blocks_and_parts_do_not_change_scores(spark, odd_documents, fine_bins, monkeypatch):
    monkeypatch.setattr(interpolated_lm, "BLOCK_BYTES", 100)
    monkeypatch.setattr(interpolated_lm, "PAIRS_AT_ONCE", 500)
    check(odd_documents, F.lit(True))
