"""Phrases of words that belong together, counted over a dictionary of repeated chunks of text.

Documents are cut where the words themselves say so (prefix-free parsing), so a passage that
many documents share gives the same chunks wherever it stands. Each distinct chunk is looked at
once, with the number of its occurrences as weight. Neighbouring chunks overlap by the length
of the longest phrase less one word, and a phrase belongs to the chunk in which it starts
before the overlap, so it is counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daybook.llm.corpus import broadcast_if_small, read_table, written_table

#: Words of the longest phrase, and words by which chunks overlap.
LONGEST_PHRASE = 4
OVERLAP = LONGEST_PHRASE - 1
#: A chunk starts at about one in so many words.
CHUNK_WORDS = 64
#: Stands between pieces of text in a chunk; no phrase goes across it.
BREAK = b"."
#: Lower-cases A-Z, turns all marks that end a piece into BREAK, and leaves other bytes alone.
FOLDED = bytes(BREAK[0] if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256)).lower()
#: Bits of the table that says which hashes are frequent. False hits only cost time.
TABLE_BITS = 1 << 28
#: Texts parsed at once.
TEXTS = 500
#: Words whose hashes a worker remembers.
REMEMBERED = 500_000
BROADCAST_PHRASES = 1_000_000
FACTORS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class WordHashes(dict):
    """64-bit hashes of words; 0 for the break between pieces."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = 0 if word == BREAK else xxhash.xxh64_intdigest(word) | 1
        return value


def chunks_of(text: str, hashes: WordHashes) -> Iterator[tuple[bytes, bool, int]]:
    """The chunks of a text, for each whether the next one overlaps it, and its words without that overlap.

    A chunk starts where the hash of the next ``OVERLAP`` words is a multiple of ``CHUNK_WORDS``,
    or at the first of several such places in a row, as in a text that repeats one word.
    """
    words = text.encode("utf-8", "surrogatepass").translate(FOLDED).replace(BREAK, b" . ").split()
    marks = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    cuts = [0]
    if len(words) > OVERLAP:
        window = sum(marks[k:len(marks) - OVERLAP + 1 + k] * FACTORS[k] for k in range(OVERLAP))
        hit = (window >> np.uint64(32)) % np.uint64(CHUNK_WORDS) == 0
        cuts += (np.flatnonzero(hit[1:] & ~hit[:-1]) + 1).tolist()
    for a, b in zip(cuts, cuts[1:]):
        yield b" ".join(words[a:b + OVERLAP]), True, int(np.count_nonzero(marks[a:b]))
    if words:
        yield b" ".join(words[cuts[-1]:]), False, int(np.count_nonzero(marks[cuts[-1]:]))


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Every distinct chunk of each language: lang, chunk, open (the next one overlaps it), words and times.

    ``words`` are those before the overlap, ``times`` the occurrences of the chunk.
    """
    schema = pa.schema([("lang", pa.string()), ("chunk", pa.binary()), ("open", pa.bool_()), ("words", pa.int64())])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                rows = batch.slice(at, TEXTS)
                found = [(lang, *chunk) for lang, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist())
                         for chunk in chunks_of(text, hashes)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)]
                                                 if found else [pa.array([], f.type) for f in schema], schema=schema)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    return texts.mapInArrow(parsed, "lang string, chunk binary, open boolean, words long").groupBy(
        "lang", "chunk", "open", "words").agg(F.count(F.lit(1)).alias("times"))


class Grams:
    """The words of a batch of chunks in one row, with the phrases of each length that start at each word."""

    def __init__(self, batch: pa.RecordBatch, hashes: WordHashes) -> None:
        split = [chunk.split(b" ") for chunk in batch["chunk"].to_pylist()]
        self.words = [word for words in split for word in (*words, *[BREAK] * OVERLAP)]
        self.langs = batch["lang"].to_pylist()
        marks = np.fromiter(map(hashes.__getitem__, self.words), dtype=np.uint64, count=len(self.words))
        sizes = np.array([len(words) for words in split]) + OVERLAP
        self.chunk = np.repeat(np.arange(len(split)), sizes)
        self.times = np.array(batch["times"].to_pylist(), dtype=np.int64)[self.chunk]
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(marks)) - OVERLAP  # words from here to the end
        self.counts_here = left > OVERLAP * np.array(batch["open"].to_pylist(), dtype=int)[self.chunk]
        value = np.array([xxhash.xxh64_intdigest(lang.encode()) for lang in self.langs], dtype=np.uint64)[self.chunk]
        whole = np.ones(len(marks), dtype=bool)
        self.hash, self.whole = [], []
        for n in range(LONGEST_PHRASE):
            word = np.concatenate([marks[n:], np.zeros(n, dtype=np.uint64)])
            whole = whole & (word != 0)
            value = (value ^ word) * FACTORS[1]
            value = value ^ (value >> np.uint64(29))
            self.hash.append(value)
            self.whole.append(whole)

    def starts(self, n: int, table: np.ndarray | None) -> np.ndarray:
        """Words that start a phrase of ``n`` words to be counted here. With ``table``, both shorter parts are in it."""
        found = self.whole[n - 1] & self.counts_here
        if table is not None and n > 1:
            known = in_table(table, self.hash[n - 2])
            found &= known & np.append(known[1:], False)
        return np.flatnonzero(found)

    def tally(self, n: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct phrases among ``starts``: hashes, a place of each, and their occurrences."""
        found, places, which = np.unique(self.hash[n - 1][starts], return_index=True, return_inverse=True)
        times = np.zeros(len(found), dtype=np.int64)
        np.add.at(times, which, self.times[starts])
        return found, starts[places], times


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(TABLE_BITS)
    return table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def with_frequent(table: np.ndarray | None, dictionary: DataFrame, lengths: tuple[int, ...], least: int) -> np.ndarray:
    """``table`` with the bits of all phrases of these lengths that occur ``least`` times or more.

    The table is put together in Spark; 32 MB at most come to the driver, however large the corpus.
    """
    shared = dictionary.sparkSession.sparkContext.broadcast(table)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            grams = Grams(batch, hashes)
            for n in lengths:
                found, _, times = grams.tally(n, grams.starts(n, shared.value))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["h", "times"])

    frequent = dictionary.mapInArrow(counted, "h long, times long").groupBy("h").agg(
        F.sum("times").alias("times")).where(F.col("times") >= least)
    at = frequent.select(F.col("h").bitwiseAND(F.lit(TABLE_BITS - 1)).alias("at"))
    parts = at.groupBy(F.expr("at div 32768").alias("part")).agg(F.bitmap_construct_agg(F.col("at") % 32768).alias("bits"))
    out = np.zeros(TABLE_BITS // 8, dtype=np.uint8) if table is None else table.copy()
    for row in parts.collect():
        out[row["part"] * 4096:(row["part"] + 1) * 4096] |= np.frombuffer(row["bits"], dtype=np.uint8)
    return out


def frequent_phrases(dictionary: DataFrame, least: int) -> DataFrame:
    """Phrases of up to ``LONGEST_PHRASE`` words with ``least`` occurrences or more: lang, phrase, size, times.

    A phrase is no more frequent than its parts. So the hashes of one length are counted only
    where both shorter parts are frequent, and the words themselves only for what is left.
    """
    table = with_frequent(None, dictionary, (1, 2), least)
    for n in range(3, LONGEST_PHRASE):
        table = with_frequent(table, dictionary, (n,), least)
    shared = dictionary.sparkSession.sparkContext.broadcast(table)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            grams = Grams(batch, hashes)
            for n in range(1, LONGEST_PHRASE + 1):
                starts = grams.starts(n, shared.value)
                if n < LONGEST_PHRASE:
                    starts = starts[in_table(shared.value, grams.hash[n - 1][starts])]
                _, places, times = grams.tally(n, starts)
                yield pa.RecordBatch.from_arrays([
                    pa.array([grams.langs[i] for i in grams.chunk[places]], pa.string()),
                    pa.array([b" ".join(grams.words[i:i + n]) for i in places.tolist()], pa.binary()).cast(pa.string()),
                    pa.array([n] * len(places), pa.int32()), pa.array(times)], names=["lang", "phrase", "size", "times"])

    return dictionary.mapInArrow(spelled, "lang string, phrase string, size int, times long").groupBy(
        "lang", "phrase", "size").agg(F.sum("times").alias("times")).where(F.col("times") >= least)


def collocations(docs: DataFrame, least: int = 30, covered_percent: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language whose words stand together more often than apart.

    Returns lang, rank, phrase, a, l, r, n and score. Of the ways to cut a phrase in two, that with
    the lowest score counts: ``a`` occurrences of the whole against ``l`` and ``r`` of the parts, in
    millionths of their mean. A phrase is left out if a longer one has ``covered_percent`` of its
    occurrences. ``n`` is the number of words of the language. Null texts are empty, a null lang is
    ``und``, repeated rows count each time, and without frequent phrases there is no row.
    """
    dictionary = written_table(chunk_dictionary(docs))
    words = dictionary.groupBy("lang").agg(F.sum(F.col("words") * F.col("times")).alias("n"))
    phrases = written_table(frequent_phrases(dictionary, least))
    part = broadcast_if_small(phrases.select("lang", "phrase", "times"), BROADCAST_PHRASES)
    longer = phrases.where("size > 2").select("lang", "times", F.expr(
        "explode(flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1),"
        " i -> array_join(slice(split(phrase, ' '), i, m), ' '))))) AS phrase"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    candidates = phrases.where("size > 1").join(covered, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR 100 * CAST(longer AS decimal(20, 0)) < {covered_percent} * CAST(times AS decimal(20, 0))")
    cuts = candidates.select("lang", "phrase", F.col("times").alias("a"), F.expr("explode(sequence(1, size - 1)) AS k"), "size")
    cuts = cuts.selectExpr("lang", "phrase AS whole", "a", "k", "substring_index(phrase, ' ', k) AS first",
                           "substring_index(phrase, ' ', k - size) AS rest")
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.withColumnRenamed(side, "phrase").join(part, ["lang", "phrase"]).drop("phrase").withColumnRenamed("times", name)
    scored = cuts.withColumn("score", F.expr("(2000000 * CAST(a AS decimal(20, 0))) div (l + r)")).groupBy(
        "lang", "whole", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", F.col("whole").alias("phrase"), "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(broadcast_if_small(words, BROADCAST_PHRASES), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of each language, among those with 30 occurrences."""
    return collocations(read_table(spark, tables_dir, "documents"))
