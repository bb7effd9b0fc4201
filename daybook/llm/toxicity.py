"""Toxic passages: word log-odds, maximum-scoring segments and extreme-value calibration."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.llm.corpus import fold, labelled_sample, read_table, sampled_documents

#: Documents of either class to learn from, about.
PER_CLASS = 5000
WORDS = re.compile(r"[^\W_]+")
RESULT = ("score double, n_words long, "
          "passages array<struct<start: long, end: long, score: double>>")


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of telling words, that of any other word, and the calibration of segment scores."""

    words: dict[str, float] = field(default_factory=dict)
    other_word: float = -0.01
    log_k: float = 0.0
    slope: float = 1.0
    intercept: float = -3.0


def segments(items: list[tuple[int, float]], gap: float) -> list[tuple[float, int, int]]:
    """All maximum-scoring segments of a row of words, in one linear pass.

    ``items`` are the positions and scores of the scoring words, ascending; every other
    word scores ``gap`` (below 0). Returns (score, first position, last position) of the
    segments that no extension or cut can improve. Each segment on the stack keeps the
    nearest earlier one that starts from a lower running total, so that search steps are
    never repeated.
    """
    stack: list[list] = []  # running total before, after, first, last, nearest lower
    total, previous = 0.0, -1
    for position, score in items:
        total += gap * (position - previous - 1)
        previous = position
        before, total = total, total + score
        if score <= 0:
            continue
        first = position
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][0] >= before:
                j = stack[j][4]
            if j < 0 or stack[j][1] >= total:
                stack.append([before, total, first, position, j])
                break
            before, first = stack[j][0], stack[j][2]
            del stack[j:]
    return [(after - before, first, last) for before, after, first, last, _ in stack]


def evidence(found: list[tuple[float, int, int]], n_words: int, log_k: float) -> float:
    """Summed -ln(expected chance segments as good) over the segments better than chance.

    Scores of segments in clean text follow an extreme-value law: ``K n exp(-score)``
    segments of that score are expected among n words.
    """
    return float(sum(max(0.0, s - log_k - np.log(max(n_words, 1))) for s, _, _ in found))


def _scan(text: str | None, model: ToxicityModel) -> tuple[int, list[tuple[float, int, int]]]:
    words = WORDS.findall((text or "").lower())
    items = [(i, model.words[w]) for i, w in enumerate(words) if w in model.words]
    return len(words), segments(items, model.other_word) if items else []


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of score (0 to 1), n_words and passages (code point offsets, end exclusive; score) of each text.

    A null or empty text has no passage and the lowest score.
    """

    @F.pandas_udf(RESULT)
    def judged(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n, found = _scan(text, model)
            passages = []
            if found:
                spans = [m.span() for m in WORDS.finditer(text.lower())]
                passages = [{"start": spans[a][0], "end": spans[b][1], "score": s} for s, a, b in found]
            e = evidence(found, n, model.log_k)
            rows.append((1 / (1 + np.exp(-(model.slope * e + model.intercept))), n, passages))
        return pd.DataFrame(rows, columns=["score", "n_words", "passages"])

    return judged(text)


def word_log_odds(sample: DataFrame, prior: float, min_z: float, max_words: int) -> tuple[dict[str, float], float]:
    """Words that toxic documents use significantly more often, with log-odds under a Dirichlet prior.

    The prior weighs ``prior`` times as much as the sample and has its word frequencies. Each
    distinct text counts each word once, so copies and repetition carry no weight. Also
    returns the log-odds of all other words together, which is below 0.
    """
    counts = (sample.dropDuplicates(["text"])
              .select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
              .where("word != ''").groupBy("word")
              .agg(F.sum("toxic").alias("y"), F.sum(1 - F.col("toxic")).alias("n")))
    total = counts.agg(F.sum("y").alias("ys"), F.sum("n").alias("ns"))
    share, whole = f"{prior} * (y + n)", f"{prior} * (ys + ns)"
    scored = counts.crossJoin(F.broadcast(total)).selectExpr(  # the totals are one row
        "word", "y / ys AS of_toxic", "n / ns AS of_clean",
        f"ln((y + {share}) / (ys + {whole} - y - {share})) - ln((n + {share}) / (ns + {whole} - n - {share})) AS odds",
        f"sqrt(1 / (y + {share}) + 1 / (n + {share})) AS error")
    kept = scored.where(f"odds / error >= {min_z}").orderBy(F.desc(F.expr("odds / error")), "word").limit(max_words)
    rows = kept.collect()
    other = np.log1p(-sum(r["of_toxic"] for r in rows)) - np.log1p(-sum(r["of_clean"] for r in rows)) if rows else 0
    return {r["word"]: r["odds"] for r in rows}, min(float(other), -1e-3)


def fit_toxicity(labelled: DataFrame, per_class: int = PER_CLASS, prior: float = 0.1, min_z: float = 3.5,
                 max_words: int = 20000) -> ToxicityModel:
    """Learn from rows of (doc_id, text, toxic 0/1).

    Words come from at most about ``per_class`` documents of either class, and the
    calibration from the same documents. Without rows of both classes the model finds nothing.
    """
    sample = labelled_sample(labelled.where("text IS NOT NULL"), "toxic", "doc_id", per_class)
    words, other = word_log_odds(sample, prior, min_z, max_words)
    if not words:
        return ToxicityModel()
    draft = ToxicityModel(words, other)

    @F.pandas_udf("struct<n: long, scores: array<double>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        found = [_scan(t, draft) for t in texts]
        return pd.DataFrame({"n": [n for n, _ in found], "scores": [[s for s, _, _ in f] for _, f in found]})

    rows = sample.select("toxic", scanned("text").alias("x")).select("toxic", "x.n", "x.scores").collect()
    # Chance segments: those of clean documents, each standing for exp(score) at score 0; half a one is added.
    level = float(np.median(list(words.values())))
    chance = sum(s >= level for r in rows if not r["toxic"] for s in r["scores"]) + 0.5
    log_k = float(np.log(chance / max(sum(r["n"] for r in rows if not r["toxic"]), 1)) + level)
    x = np.array([evidence([(s, 0, 0) for s in r["scores"]], r["n"], log_k) for r in rows])
    slope, intercept = _logistic(x, np.array([r["toxic"] for r in rows], dtype=float))
    return ToxicityModel(words, other, log_k, slope, intercept)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly damped one-variable logistic regression."""
    design, w = np.column_stack([x / 10, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2)
        w += np.linalg.solve(hessian, design.T @ (y - p) - w)
    return max(float(w[0]) / 10, 0.0), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with columns score, predicted (1 from a score of 0.5) and passages added or replaced."""
    judged = docs.withColumn("_judged", toxicity(F.col("text"), model))
    return judged.withColumns({"score": F.col("_judged.score"), "passages": F.col("_judged.passages"),
                               "predicted": (F.col("_judged.score") >= 0.5).cast("int")}).drop("_judged")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of fold 0 of 5 are held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(sampled_documents(docs, labels.where(fold(F.col("doc_id"), 5) != 0), "toxic", PER_CLASS))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted", "passages")
