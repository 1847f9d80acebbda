"""Quality classifier: a sparse ensemble of rules learnt from labelled documents.

Shallow trees are grown over text statistics; every path from a root to a node is a
conjunctive rule such as "symbols per word > 0.1 and words > 50". A logistic regression
with an L1 penalty weighs the rules and drops most of them. What remains is a short sum
of conditions, compiled into one Spark column expression that scores whole corpora.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.text_statistics import with_text_statistics

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_stop_words", "n_distinct_words",
              "n_lines", "n_dup_lines", "n_ended_lines")

# Ratios the trees split on, each from two statistics.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "ended_line_share": ("n_ended_lines", "n_lines"),
}
FEATURES = ("n_words", *RATIOS)

# Training uses at most about this many labelled documents, chosen by hash.
MAX_TRAINING_ROWS = 100_000


@dataclass(frozen=True)
class Condition:
    """``feature <= limit``, or ``feature > limit`` where ``above``."""

    feature: str
    limit: float
    above: bool

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.limit if self.above else value <= self.limit


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctive rules; the score is the logistic function of their weighted sum."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """Probability of the good label, over the columns named in ``FEATURES``."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(_all_hold(conditions), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _all_hold(conditions: tuple[Condition, ...]) -> Column:
    held = conditions[0].column()
    for condition in conditions[1:]:
        held = held & condition.column()
    return held


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the columns of ``FEATURES`` as doubles; ratios of a text without words or lines are 0."""
    measured = with_text_statistics(docs, text, STATISTICS)
    ratios = {name: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
              for name, (part, whole) in RATIOS.items()}
    measured = measured.withColumns(ratios).withColumn("n_words", F.col("n_words").cast("double"))
    return measured.drop(*(set(STATISTICS) - {"n_words"}))


def _paths(node, path: tuple[Condition, ...] = ()):
    """The conditions on the way to every node below a tree's root."""
    if path:
        yield path
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        feature, limit = FEATURES[split.featureIndex()], split.threshold()
        yield from _paths(node.leftChild(), (*path, Condition(feature, limit, above=False)))
        yield from _paths(node.rightChild(), (*path, Condition(feature, limit, above=True)))


def fit_rule_ensemble(labelled: DataFrame, label: str, row_id: str, trees: int = 12, depth: int = 3,
                      penalty: float = 0.002, max_rows: int = MAX_TRAINING_ROWS, seed: int = 7) -> RuleEnsemble:
    """Learns an ensemble from rows that hold ``FEATURES`` and a 0/1 ``label``.

    Rows with a null label are ignored. Of more than ``max_rows`` rows, those with the
    smallest hash of ``row_id`` train the model. Without rows the score is always 0.5;
    with one label only it is always that label.
    """
    labelled = labelled.where(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("label"), F.col(row_id).alias("row_id"), *FEATURES)
    rows, good = labelled.agg(F.count("*"), F.sum("label")).first()
    if not rows or good in (0, rows):
        return RuleEnsemble(0.0 if not rows else 30.0 if good else -30.0, ())
    if rows > max_rows:
        buckets = 1 << 20
        labelled = labelled.where(F.pmod(F.xxhash64("row_id"), F.lit(buckets)) < int(buckets * max_rows / rows))
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled).coalesce(8).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="3", seed=seed).fit(data)
    paths = sorted({p for tree in forest.trees for p in _paths(tree._java_obj.rootNode())}, key=repr)
    names = [f"rule_{i}" for i in range(len(paths))]
    held = data.select("label", *(_all_hold(p).cast("double").alias(n) for p, n in zip(paths, names)))
    held = VectorAssembler(inputCols=names, outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
    data.unpersist()
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept), tuple((p, float(w)) for p, w in zip(paths, weights) if w))
