"""Text quality by a sparse ensemble of rules over text statistics.

Shallow decision trees are grown on labelled documents.  Every path from a root to a node
is one rule, a conjunction of limits on statistics; a logistic model with a lasso penalty
weighs the rules and drops most of them.  The rest becomes one Spark column expression, so
scoring a corpus is a plain projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.trees import Rule, condition, paths
from cartwise.session import checkpointed

# The model is fitted on at most this many labelled documents, chosen by a hash of their id.
MAX_TRAINING_ROWS = 8000
TREES = 12
TREE_DEPTH = 3
LASSO = 0.002
SEED = 7


def text_statistics(text: Column) -> dict[str, Column]:
    """The statistics the rules may use, all between 0 and about 20; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.length(text) + F.lit(1.0)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    words = F.regexp_count(text, F.lit(r"\S++")) + F.lit(1.0)
    return {
        "log_length": F.log(size),
        "word_length": size / words,
        "upper_share": share(r"\p{Lu}"),
        "sign_share": share(r"[^\p{L}\p{N}\s.,;:'()?-]"),
        "digit_share": share(r"\p{N}"),
        "stop_share": share(r"[.,;:?]"),
        "line_share": share(r"\n"),
        "repeat_share": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s(?=\1(?!\S))")) / words,
    }


@dataclass(frozen=True)
class RuleModel:
    """An intercept and weighted rules over the statistics."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self) -> Column:
        """The probability of label 1, over columns named like the statistics."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(condition(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit(rows: DataFrame, names: list[str], label: str) -> RuleModel:
    """Fit the rules on ``rows`` (statistics and a 0/1 label without nulls), a stored table.

    With no rows, or one class alone, the score is a constant.
    """
    count, positive = rows.agg(F.count("*"), F.coalesce(F.sum(label), F.lit(0))).first()
    if positive in (0, count):
        return RuleModel(math.log((positive + 1) / (count - positive + 1)), ())
    data = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select(
        "features", F.col(label).cast("double").alias("label"), *names).coalesce(1)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=SEED, featureSubsetStrategy="onethird",
                                    minInstancesPerNode=5).fit(data)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule, _ in paths(tree.toDebugString, names)))
    columns = [f"rule_{k}" for k in range(len(rules))]
    fired = data.select("label", *(condition(r).cast("double").alias(c) for r, c in zip(rules, columns)))
    fired = VectorAssembler(inputCols=columns, outputCol="features").transform(fired).select("label", "features")
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=60).fit(checkpointed(fired).coalesce(1))
    weighted = tuple((float(w), r) for w, r in zip(lasso.coefficients, rules) if abs(w) > 1e-6)
    return RuleModel(float(lasso.intercept), weighted)


def held_out(doc_id: Column) -> Column:
    """One document in five, by the CRC-32 of its id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Learn ``labels.quality`` from the texts of at most MAX_TRAINING_ROWS labelled documents.

    Rows without an id or with another label than 0 or 1 are not used, nor held-out documents;
    of several labels of a document the lower counts.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    sample = usable.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    names = list(text_statistics(F.lit("")))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # MAX_TRAINING_ROWS short rows
    rows = texts.select("quality", *(c.alias(n) for n, c in text_statistics(F.col("text")).items()))
    return fit(checkpointed(rows), names, "quality")


def _measured(docs: DataFrame, kept: list[str]) -> DataFrame:
    """The statistics of each text beside ``_row``, which holds the ``kept`` columns.

    ``_number`` is never negative.  A filter that names it is not moved below this projection, where
    Spark would copy each statistic into every rule that uses it.
    """
    return docs.select(F.struct(*kept).alias("_row"), *(c.alias(n) for n, c in text_statistics(F.col("text")).items()),
                       F.monotonically_increasing_id().alias("_number"))


def score_quality(docs: DataFrame, labels: DataFrame, column: str = "score") -> DataFrame:
    """``docs`` with the probability that a document is good, 0 to 1, in ``column``, which is replaced if there."""
    model = quality_model(docs, labels)
    return _measured(docs, [name for name in docs.columns if name != column]).select("_row.*", model.score().alias(column))


def good_documents(docs: DataFrame, labels: DataFrame, minimum: float = 0.3) -> DataFrame:
    """The ``docs`` that are good with a probability of at least ``minimum``, with all their columns."""
    model = quality_model(docs, labels)
    return _measured(docs, docs.columns).where((model.score() >= minimum) & (F.col("_number") >= 0)).select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score and decision for every document; 0.3 or more is good."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_quality(docs, labels).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
