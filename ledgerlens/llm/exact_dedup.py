"""Exact duplicate removal with content-defined chunk recipes.

Every text, after runs of white space became one space, is cut into chunks at
places that the text itself decides, so equal passages give equal chunks
wherever they stand.  A document is then described by its recipe: the ordered
identifiers of its chunks.  Chunk identifiers are 64-bit hashes that are
verified over the whole corpus: an identifier found to stand for two different
chunks is replaced by the chunks' SHA-256 digests.  Documents are equal when
their recipes are.  The texts are read once and never shuffled; everything
after the first pass works on the recipes, which take about a fiftieth of the
space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import SPACES, keep_rows, saved, text_or_empty

# A chunk ends after a space between these characters, 256 to 2048 from its start. They meet
# once in a line or two, so chunks fall into step again soon after texts differ. Text without such a
# place is cut every 2048 characters.
CHUNK = r"(?s).{256,2048}?[fkpvy.!?] (?=[aeio])|.{1,2048}"


def normalised(text: str | Column = "text") -> Column:
    """The text with every run of ASCII white space as one space."""
    return F.regexp_replace(text_or_empty(text), SPACES, " ")


def chunk_recipes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Per row of ``docs``: its id, the digest of its text and its chunks' hashes and digests."""
    read = docs.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("body"))
    chunks = F.transform(F.regexp_extract_all("body", F.lit(CHUNK), F.lit(0)),
                         lambda c: F.struct(chunk_hash(c).cast("bigint").alias("id"),
                                            F.unhex(F.sha2(c, 256)).alias("digest")))
    return read.select("doc_id", F.sha2("body", 256).alias("text_sha256"), chunks.alias("chunks"))


def ambiguous_identifiers(recipes: DataFrame) -> list[int]:
    """Chunk hashes that stand for more than one chunk.

    The list is bounded by chance alone: among n chunks about n^2 / 2^65 pairs
    collide, which is none for a billion chunks and a hundred for 10^11.
    """
    chunks = recipes.select(F.explode("chunks").alias("c")).select("c.id", "c.digest").distinct()
    clashes = chunks.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return [r.id for r in clashes.select("id").collect()]


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Find groups of equal texts; one row per row of ``docs``.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group, the document that
    stays), ``group_size``, ``kept`` and ``text_sha256``.  NULL and empty texts
    are equal to each other; white space only differs from empty.  Rows that
    repeat an id count in ``group_size`` and are all marked like that id.  A NULL id is never
    preferred: it stays only in a group without any other id.  No rows give no
    rows; other columns of ``docs`` are ignored.
    """
    recipes = saved(chunk_recipes(docs, doc_id, text, chunk_hash), "exact_dedup")
    clashes = ambiguous_identifiers(recipes)

    def verified(chunk: Column) -> Column:
        clashing = chunk["id"].isin(clashes) if clashes else F.lit(False)
        return F.struct(chunk["id"].alias("id"), F.when(clashing, chunk["digest"]).alias("digest"))

    rows = recipes.select("doc_id", "text_sha256", F.transform("chunks", verified).alias("recipe"))
    groups = saved(rows.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
                   "exact_dedup")
    return (rows.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with the columns of ``docs``."""
    kept = exact_groups(docs).where("kept")
    return keep_rows(docs, kept, {"doc_id": F.col("doc_id"), "text_sha256": F.sha2(normalised(), 256)})
