"""Named jobs over the corpus tables of a data folder.

``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).  Tokenizer
files are looked up in ``tokenizers``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (byte_bpe, exact_dedup, filter_audit, interpolated_lm, mixing, prefix_tokens, quality, signature_search,
                            simhash, site_style, token_store, vantage_search)
from ledgerlens.session import run_folder
from ledgerlens.sources.tables import read_table

TOKEN_LIMIT = 1024
END_OF_DOCUMENT = 2


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    groups = exact_dedup.exact_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Exact tokens of every document, and whether it exceeds a context of 1024."""
    counted = prefix_tokens.count_prefixes(read_table(spark, base_dir, "documents"),
                                           tokenizer_file("byte_bpe_50k.json", tokenizers))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return vantage_search.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of the sources in the proportions 5, 2, 1 takes of every document."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = site_style.main_text(read_table(spark, base_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def encoded_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document as digests, with a digest of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode(read_table(spark, base_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as one array of token ids and report from the files where each lies."""
    path = run_folder(spark, "token_store")
    token_store.write_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers),
                             END_OF_DOCUMENT, path)
    return token_store.read_documents(spark, path)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most three bits."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """The fifth of the documents from which no labels are learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, base_dir: str) -> quality.QualityModel:
    """The quality classifier, learned from the labelled documents that are not held out."""
    labels = read_table(spark, base_dir, "labels").where(~held_out())
    texts = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return quality.train(texts, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each document is good, and the verdict."""
    scored = quality.score_quality(read_table(spark, base_dir, "documents"), quality_model(spark, base_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def audited_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the five text checks remove from each language in every order, and which labelled documents they cost.

    Of labels that share a document id the largest counts.
    """
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    rows = filter_audit.text_failures(docs).join(marks, "doc_id", "left")
    audit = filter_audit.audit_orders(rows, F.coalesce("lang", F.lit("")), list("ABCDE"), ["good", "toxic"])
    return audit.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                        F.col("lost_good").alias("good_lost"), F.col("lost_toxic").alias("toxic_lost"), "shapley")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of the five text checks over all documents."""
    return audited_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match the terms of each benchmark item best."""
    return signature_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")) \
        .select("item_id", "rank", "doc_id", "score")


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document under a language model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = interpolated_lm.score_texts(read_table(spark, base_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
