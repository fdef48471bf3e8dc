"""Small made-up tables that hold every odd case at once."""

import pytest
from pyspark.sql import functions as F

WORDS = "the river runs past old mills and under seven bridges before it meets the quiet sea at dawn".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1)) % len(WORDS)] for i in range(n))


# Made up for the tests: NULL and empty texts, repeated rows, white space of all kinds, one very long text.
TEXTS = [
    (1, sentence(1, 60), "web"), (2, sentence(1, 60).replace(" ", "\n", 3), "web"), (3, sentence(2, 60), "web"),
    (4, None, "web"), (5, "", None), (6, " \t\n", None), (7, sentence(3, 30_000), "books"), (8, "a", "books"),
    (9, "Naïve café 漢字 😀 don't stop   now 　x\x1c  ", "news"), (9, "Naïve café 漢字 😀 don't stop   now 　x\x1c  ", "news"),
    (11, "<|endoftext|> means <|endoftext|>the end <|endof", None), (None, sentence(4, 9), "news"), (13, "aaaaaaaaaaaaaaa" * 9, "a"),
    (14, sentence(1, 60), "web"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with odd rows and with columns whose names the operators use themselves."""
    docs = spark.createDataFrame(TEXTS, "doc_id bigint, text string, source string")
    return docs.select("*", F.lit("x").alias("size"), F.lit(None).cast("string").alias("ids"), F.lit(1).alias("kept"),
                       F.lit(2).alias("_row"), F.lit(3).alias("code"), F.lit(4).alias("n chars.x")).repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
