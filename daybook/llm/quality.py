"""Text quality by a sparse rule ensemble: tree paths as rules, lasso weights, Spark column expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.llm.corpus import fold, labelled_sample, read_table, sampled_documents

#: Documents of either class to learn from, about.
PER_CLASS = 4000
#: Statistics of a text, by name; each is 0 for a null or empty text.
STATISTICS = {
    "n_words": "size(_words)",
    "word_length": "_letters / greatest(size(_words), 1)",
    "distinct_words": "size(array_distinct(_words)) / greatest(size(_words), 1)",
    "symbols": "_symbols / greatest(_length, 1)",
    "capitals": "_capitals / greatest(_letters, 1)",
    "digits": "_digits / greatest(_length, 1)",
    "distinct_lines": "size(array_distinct(_lines)) / greatest(size(_lines), 1)",
    "line_words": "size(_words) / greatest(size(_lines), 1)",
}

#: Conditions (statistic, "<=" or ">", threshold) that must all hold.
Rule = tuple[tuple[str, str, float], ...]


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[tuple[Rule, float], ...]
    intercept: float


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of STATISTICS added or replaced."""
    text = "coalesce(text, '')"
    parts = {
        "_words": f"array_remove(split({text}, '\\\\s+'), '')", "_lines": f"split({text}, '\\n')",
        "_length": f"length({text})", "_letters": f"length(regexp_replace({text}, '\\\\P{{L}}+', ''))",
        "_symbols": f"length(regexp_replace({text}, '[\\\\p{{L}}\\\\p{{M}}\\\\p{{N}}\\\\s.,]+', ''))",
        "_capitals": f"length(regexp_replace({text}, '\\\\P{{Lu}}+', ''))",
        "_digits": f"length(regexp_replace({text}, '[^0-9]+', ''))",
    }
    counted = docs.withColumns({name: F.expr(x) for name, x in parts.items()})
    return counted.withColumns({name: F.expr(x).cast("double") for name, x in STATISTICS.items()}).drop(*parts)


def tree_rules(tree_text: str, names: list[str]) -> set[Rule]:
    """Every path from the root to an inner or leaf node of a printed decision tree, as a rule."""
    path: list[tuple[str, str, float]] = []
    rules = set()
    for line in tree_text.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if found:
            depth = len(found[1]) - 2  # a split at the root is indented by two blanks, each level by one more
            path[depth:] = [(names[int(found[2])], found[3], float(found[4]))]
            rules.add(tuple(sorted(path)))
    return rules


def _holds(rule: Rule):
    return reduce(lambda a, b: a & b, [F.col(n) <= x if op == "<=" else F.col(n) > x for n, op, x in rule])


def fit_quality(labelled: DataFrame, per_class: int = PER_CLASS, trees: int = 12, depth: int = 3,
                lasso: float = 0.002) -> RuleModel:
    """Learn from rows of (doc_id, text, quality 0/1), at most about ``per_class`` of each class.

    Without rows of both classes no rule is learned and every text gets the share of
    class 1 among the rows (a half without rows).
    """
    names = list(STATISTICS)
    sample = with_statistics(labelled_sample(labelled, "quality", "doc_id", per_class)).select(
        F.col("quality").cast("double").alias("label"), *names).persist()
    try:
        size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
        if len(size) < 2:
            return RuleModel((), 6.0 if 1.0 in size else -6.0 if size else 0.0)
        smaller = min(size.values())
        weighted = sample.withColumn("weight", F.when(F.col("label") == 1, smaller / size[1.0]).otherwise(smaller / size[0.0]))
        table = VectorAssembler(inputCols=names, outputCol="features").transform(weighted)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, weightCol="weight").fit(table)
        rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.trees)))
        flags = weighted.select("label", "weight", *[_holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
        table = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(flags)
        fitted = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False, weightCol="weight",
                                    maxIter=40).fit(table.select("label", "weight", "features"))
        kept = tuple((r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray()) if w)
        return RuleModel(kept, float(fitted.intercept))
    finally:
        sample.unpersist()


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` with the statistics, score (0 to 1, higher is better) and predicted (1 from 0.5) added or replaced.

    The rules are plain column expressions over the statistics. Null and empty texts are
    scored by the same rules, with all statistics 0.
    """
    total = reduce(lambda a, b: a + b, [F.when(_holds(r), w).otherwise(0.0) for r, w in model.rules],
                   F.lit(model.intercept))
    scored = with_statistics(docs).withColumn("score", 1 / (1 + F.exp(-total)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; labels of fold 1 of 3 are held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = fit_quality(sampled_documents(docs, labels.where(fold(F.col("doc_id"), 3) != 1), "quality", PER_CLASS))
    return score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted", *STATISTICS)
