"""A quality classifier that is a short list of weighted rules.

Shallow trees are grown on simple statistics of labelled texts.  Every path from
a tree's root is a rule, such as "few different words and many symbols".  A
logistic regression with a lasso penalty keeps the few rules that matter, and
those become one Spark column expression, so scoring a corpus is a projection
that runs inside the scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import SPACES, text_or_empty

# The training sample: labelled documents chosen by a hash of their ids, at most this many.
MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class Condition:
    """``statistic <= limit``, or ``>`` when not ``at_most``."""

    statistic: str
    at_most: bool
    limit: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value <= self.limit if self.at_most else value > self.limit


@dataclass(frozen=True)
class QualityModel:
    """Rules (conditions that must all hold) with their weights."""

    intercept: float
    rules: dict[tuple[Condition, ...], float]

    def score(self) -> Column:
        """The probability of a good text, as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules.items():
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule])


def with_statistics(texts: DataFrame, text: str = "text") -> tuple[DataFrame, list[str]]:
    """Add statistics of each text, and say their names.

    All are shares or means, 0 for texts without words, and never NULL.
    """
    body = text_or_empty(text)
    words = F.filter(F.split(body, SPACES), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda w: w != "")
    staged = (texts.withColumn("_words", words).withColumn("_lines", lines)
              .withColumn("_n_words", F.size("_words")).withColumn("_n_chars", F.length(body)))

    def share_of(characters: str) -> Column:
        return (F.col("_n_chars") - F.length(F.translate(body, characters, ""))) / F.greatest("_n_chars", F.lit(1))

    per_word = F.greatest("_n_words", F.lit(1))
    statistics = {
        "log_words": F.log1p("_n_words"),
        "word_length": F.col("_n_chars") / per_word,
        "different_words": F.size(F.array_distinct("_words")) / per_word,
        "different_lines": F.size(F.array_distinct("_lines")) / F.greatest(F.size("_lines"), F.lit(1)),
        "words_per_line": F.log1p(F.col("_n_words") / F.greatest(F.size("_lines"), F.lit(1))),
        "capitals": share_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "digits": share_of("0123456789"),
        "stops": share_of(".,;:"),
        "marks": share_of("!?"),
        "symbols": share_of("#$%&*+/<=>@\\^_`{|}~"),
    }
    names = list(statistics)
    return staged.select(*texts.columns, *[F.round(c.cast("double"), 6).alias(n) for n, c in statistics.items()]), names


def tree_rules(debug: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """The paths from the root to every other node of the trees that Spark prints."""
    rules: dict[tuple[Condition, ...], None] = {}
    path: list[Condition] = []
    for line in debug.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if line.strip().startswith("Tree "):
            path, base = [], len(line) - len(line.lstrip()) + 2
        elif found:
            path = path[:(len(found[1]) - base)]
            path.append(Condition(names[int(found[3])], found[4] == "<=", float(found[5])))
            rules[tuple(path)] = None
    return list(rules)


def train(texts: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, trees: int = 16, depth: int = 3,
          penalty: float = 0.001) -> QualityModel:
    """Learn from ``texts`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    Rows with another label or without a text are left out.  When only one
    label occurs the model has no rules and always answers that; without any rows, 1.
    """
    chosen = labels.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most max_rows ids and labels, so they fit in every task.
    sample = texts.join(F.broadcast(chosen), "doc_id")
    rows, names = with_statistics(sample.select("text", F.col("label").cast("double").alias("label")))
    rows = rows.select("label", array_to_vector(F.array(*names)).alias("features"), *names).persist()
    try:
        n, good = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
        if not n or good in (0, n):
            return QualityModel(50.0 if not n or good else -50.0, {})
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(rows)
        rules = tree_rules(forest.toDebugString, names)
        met = rows.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(met)
    finally:
        rows.unpersist()
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}
    return QualityModel(float(lasso.intercept), weights)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) per row of ``docs``.

    NULL and empty texts are scored like any text, by statistics that are all 0.
    Repeated rows get equal scores; other columns are ignored.
    """
    rows, _ = with_statistics(docs.select("doc_id", "text"))
    return (rows.select("doc_id", model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the model does not reject, with the columns of ``docs``."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    rows, _ = with_statistics(whole.withColumn("text", F.col("_row.text")))
    return rows.where(model.score() >= threshold).select("_row.*")
