"""Helpers shared by the corpus operators: reading, sampling labels, bounded broadcasts, cutting lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


#: Sampled labels are broadcast up to this number of rows, and joined by a shuffle beyond it.
BROADCAST_LABELS = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold 0 .. folds-1 of a document, from its id alone; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def labelled_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, or all of a smaller class; rows with a null label are left out.

    Rows are picked by a hash of ``key``, so a repeated job picks the same ones. Only
    the class sizes come to the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    picked = F.lit(False)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    for value, size in sizes.items():
        picked = picked | ((F.col(label) == F.lit(value)) & (place < min(1.0, per_class / size)))
    return rows.where(picked)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows; otherwise as it is, for a shuffled join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def sampled_documents(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """The documents of a sample of ``labels`` (see :func:`labelled_sample`), with their label, computed once.

    Labels are sampled before they meet the documents, so no text is shuffled for a
    document outside the sample.
    """
    picked = labelled_sample(labels, label, "doc_id", per_class).select("doc_id", label)
    return cut_lineage(docs.join(broadcast_if_small(picked, BROADCAST_LABELS), "doc_id"))


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared folder for results between steps.

    Outside a cluster, a session without such a folder gets a temporary one. On a
    cluster it must be set, since executors do not see each other's disks.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor costs no recomputation."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def written_table(df: DataFrame) -> DataFrame:
    """``df`` written once as a compressed table in the shared folder, for results that several steps read in part."""
    path = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
