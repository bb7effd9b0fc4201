"""Language identification with string kernels: shared character n-grams, landmark documents, ridge regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.llm.corpus import fold, labelled_sample, read_table

BITS = 14
#: Code points hashed at once, so that memory does not follow the length of a text.
BLOCK = 1 << 20
#: Texts in one matrix product.
BATCH = 128
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Landmark n-gram sets (one column each, scaled) and the weight of each landmark for each language."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray


def present_ngrams(text: str) -> np.ndarray:
    """Which of 2**BITS hashed character n-grams, n from 1 to 3, occur in the lower-cased text."""
    present = np.zeros(1 << BITS, dtype=bool)
    lower, shift = text.lower(), np.uint32(32 - BITS)
    for at in range(0, len(lower), BLOCK):
        codes = np.frombuffer(lower[at:at + BLOCK + 2].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        grams = codes
        for n in range(3):
            if n:
                grams = grams[:-1] * np.uint32(0x01000193) + codes[n:]
            present[(grams * np.uint32(2654435761) + np.uint32(n)) >> shift] = True
    return present


def _similarities(texts: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Share of common n-grams, from 0 to 1, of each text with each landmark."""
    grams = np.stack([present_ngrams(t) for t in texts])
    return grams.astype(np.float32) @ landmarks / np.sqrt(np.maximum(grams.sum(axis=1), 1))[:, None]


def fit_languages(labelled: DataFrame, per_language: int = 1000, landmarks: int = 16,
                  ridge: float = 1e-3) -> LanguageModel | None:
    """Learn from rows of (doc_id, text, lang); None if there is no labelled text.

    At most about ``per_language`` documents of each language are used, ``landmarks`` of
    them as landmarks. Only their n-gram sets, 2 KB each, come to the driver.
    """

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(present_ngrams(t)).tobytes() for t in texts])

    sample = labelled_sample(labelled.where("text != ''"), "lang", "doc_id", per_language)
    rows = sample.select("lang", packed("text").alias("grams")).orderBy("lang", "grams").collect()
    if not rows:
        return None
    lang = np.array([r["lang"] for r in rows])
    packed_rows = np.stack([np.frombuffer(r["grams"], dtype=np.uint8) for r in rows])

    def scaled(some: np.ndarray) -> np.ndarray:
        grams = np.unpackbits(some, axis=1).astype(np.float32)
        return grams / np.sqrt(np.maximum(grams.sum(axis=1), 1))[:, None]

    languages = tuple(sorted(set(lang.tolist())))
    spread = [np.flatnonzero(lang == x) for x in languages]
    chosen = np.concatenate([i[np.unique(np.linspace(0, len(i) - 1, landmarks).astype(int))] for i in spread])
    marks = scaled(packed_rows[chosen]).T.copy()
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(np.float64))
    kept = values > 1e-6
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    mapped = np.concatenate([scaled(packed_rows[at:at + BATCH]) @ marks for at in range(0, len(rows), BATCH)]) @ whiten
    share = 1 / np.array([np.sum(lang == x) for x in lang])[:, None]  # languages weigh the same
    target = (lang[:, None] == np.array(languages)).astype(float)
    solved = np.linalg.solve(mapped.T @ (mapped * share) + ridge * np.eye(mapped.shape[1]), mapped.T @ (target * share))
    return LanguageModel(languages, marks, (whiten @ solved).astype(np.float32))


def language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of lang_pred and score (0 to 1); ``und`` and 0 for a text that is null or has no letter."""

    @F.pandas_udf("lang_pred string, score double")
    def named(texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and model and any(map(str.isalpha, t))]
        for at in range(0, len(known), BATCH):
            rows = known[at:at + BATCH]
            votes = _similarities([texts.iloc[i] for i in rows], model.landmarks) @ model.weights
            names[rows] = np.array(model.languages, dtype=object)[votes.argmax(axis=1)]
            scores[rows] = np.clip(votes.max(axis=1), 0, 1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    # Otherwise a filter on the result would be pushed below it and the texts classified twice.
    return named.asNondeterministic()(text)


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with columns lang_pred and score added or replaced."""
    return (docs.withColumn("_named", language(F.col("text"), model))
            .withColumns({"lang_pred": F.col("_named.lang_pred"), "score": F.col("_named.score")}).drop("_named"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold(F.col("doc_id"), 4) != 2))
    return with_language(docs.drop("lang"), model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
