"""From raw documents to encoded training text, in stages that are each written before the next one reads them."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.llm.corpus import broadcast_if_small, checkpoint_folder, cut_lineage, fold, read_table
from daybook.llm.decontamination import contaminated
from daybook.llm.language import UNDETERMINED, fit_languages, with_language
from daybook.llm.personal_data import fit_spans, masked
from daybook.llm.pieces import encoded_documents
from daybook.llm.simhash import near_duplicate_groups

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Ids of removed documents are broadcast up to this number, and joined by a shuffle beyond it.
BROADCAST_IDS = 5_000_000


def row_key() -> Column:
    """128 bits from id and text, which tell rows apart whose id is missing or repeated."""
    return F.struct(*[F.xxhash64(F.lit(half), "doc_id", "text").alias(f"half_{half}") for half in (1, 2)])


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a recognisable language, which becomes their ``lang``; the rest (no letter, null text) go.

    Languages are learned from documents that name theirs. If there are documents but none does, it
    raises an error, since all of them would go.
    """
    if docs.where("lang IS NOT NULL").isEmpty() and not docs.isEmpty():
        raise ValueError("no document names its language, so none can be recognised")
    named = with_language(docs, fit_languages(docs.where(fold(F.col("doc_id"), 4) != 2)))
    return named.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates (4-word shingles, up to 4 bits apart).

    It is the one with the smallest id; documents without an id come last. Documents of
    different groups stay, also if they have the same id or none.
    """
    keyed = docs.withColumn("row", row_key())
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    groups = near_duplicate_groups(keyed.select(place.alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    copies = groups.where("doc_id > component_id").select("doc_id.row").distinct()
    return keyed.join(copies, "row", "left_anti").dropDuplicates(["row"]).select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    keyed = docs.withColumn("row", row_key())
    found = contaminated(keyed.select(F.col("row").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    hits = cut_lineage(found.select(F.col("doc_id").alias("row")).distinct())
    return keyed.join(broadcast_if_small(hits, BROADCAST_IDS), "row", "left_anti").select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in angle brackets."""
    return docs.withColumn("text", masked(F.col("text"), fit_spans(docs))).withColumn(
        "n_chars", F.length("text").cast("long")).select(*COLUMNS)


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of all documents, checked by decoding them."""
    return encoded_documents(docs.select(*COLUMNS), os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Results between stages are kept in the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
