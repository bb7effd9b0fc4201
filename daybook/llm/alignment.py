"""Which tokens of two tokenizers cover the same stretches of a text.

Places where a token of both ends cut a text into groups. A byte range of a text gives a
fragment: what comes up to its first such place, the closed groups, and an open rest.
Fragments next to each other join into one, in any order of joining, so very long texts are
encoded in parts by many tasks and put together as a tree.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from sentencepiece import SentencePieceProcessor

from daybook.llm.corpus import read_table, written_table
from daybook.llm.token_counts import byte_signs

#: Characters of a part of a long text, and how far the word at its end may reach to both sides.
PART, MARGIN = 100_000, 1_000
#: Neither tokenizer has a token across such a place: a blank after something else, with a word to follow.
GAP = re.compile(r"(?<=\S) (?= *[^ ])")
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts encoded at once, and neighbouring fragments joined by one task.
TEXTS, JOINED = 200, 8
#: Most pairs of tokens that are broadcast: those with over such a part of all links, so there cannot be more.
FREQUENT_PAIRS = 500_000

FRAGMENT = pa.schema([
    *[(name, pa.int64()) for name in ("row", "doc_id", "part")], ("valid", pa.bool_()),
    *[(name, pa.int64()) for name in ("n_a", "n_b", "n_groups")],
    *[(name, pa.string()) for name in ("head_a", "head_b", "groups", "tail_a", "tail_b")],
    ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
COLUMNS = ", ".join(f"{f.name} {t}" for f in FRAGMENT for t in [
    {"int64": "long", "bool": "boolean", "string": "string"}.get(str(f.type), "array<long>")])


class Fragment(NamedTuple):
    """Token ids of a byte range: the first group, written as ids of A and of B, the closed ones after it, and the rest.

    ``groups`` is None if no place in the range ends a token of both; all ids are then in the head.
    """

    head: tuple[str, str] = ("", "")
    groups: str | None = None
    tail: tuple[str, str] = ("", "")

    def __add__(self, after: Fragment) -> Fragment:
        def both(left: tuple[str, str], right: tuple[str, str]) -> tuple[str, str]:
            return tuple(",".join(filter(None, ids)) for ids in zip(left, right))

        if self.groups is None:
            return Fragment(both(self.head, after.head), after.groups, after.tail)
        between = both(self.tail, after.head)
        if after.groups is None:
            return Fragment(self.head, self.groups, between)
        return Fragment(self.head, ";".join(filter(None, (self.groups, "|".join(between), after.groups))), after.tail)


class TokenPair:
    """Encodes text with a byte-level merge vocabulary (A) and a SentencePiece model with byte fallback (B).

    Special strings in a text are plain text.
    """

    def __init__(self, byte_level: str, model: bytes) -> None:
        signs = byte_signs()
        ranks = {bytes(signs[c] for c in token): i for token, i in json.loads(byte_level)["model"]["vocab"].items()}
        self.a = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.bytes_b = {i: bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(i)]}
        self.names = [str(i) for i in range(max(*self.bytes_a, *self.bytes_b) + 1)]

    def fragment(self, text: str, start: int, end: int) -> tuple[Fragment, int, int, np.ndarray] | None:
        """Tokens of ``text`` that end after byte ``start`` and by byte ``end``: the fragment, the number of tokens of
        A and B, and the pair of tokens (A in the upper half) at each common end. ``text`` starts with a blank.
        None if the tokens do not spell the text.
        """
        data, sides = text.encode("utf-8", "surrogatepass"), []
        for ids, spelled in ((self.a.encode_ordinary(text), self.bytes_a), (self.b.encode(text[1:]), self.bytes_b)):
            tokens = [spelled[i] for i in ids]
            if b"".join(tokens) != data:
                return None
            ends = np.cumsum(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)))
            inside = slice(*np.searchsorted(ends, (start, end), side="right"))
            sides += [np.array(ids[inside], dtype=np.int64), ends[inside]]
        a, ends_a, b, ends_b = sides
        _, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        names_a, names_b = ([self.names[i] for i in ids.tolist()] for ids in (a, b))
        cuts_a, cuts_b = [0, *(at_a + 1).tolist()], [0, *(at_b + 1).tolist()]
        head, *closed = [(",".join(names_a[i:j]), ",".join(names_b[k:n])) for i, j, k, n in zip(
            cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])] or [None]
        rest = (",".join(names_a[cuts_a[-1]:]), ",".join(names_b[cuts_b[-1]:]))
        whole = Fragment(rest) if head is None else Fragment(head, ";".join(map("|".join, closed)), rest)
        return whole, len(a), len(b), a[at_a] << 32 | b[at_b]


def parts_of(text: str) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of a text, each with the text around it that its tokens depend on: text, start and end.

    A range may end within a word, which both neighbours then encode and share out by where
    tokens end. A very long word stays in one part.
    """
    begins = cut = 0
    while cut < len(text):
        following = cut + PART
        gap = GAP.search(text, following) if following < len(text) else None
        ends = gap.start() if gap else len(text)
        earlier = [m.start() for m in GAP.finditer(text, max(cut + 1, following - MARGIN), following + 1)]
        if following >= len(text) or ends - following > MARGIN or not earlier:
            following = next_begins = ends
        else:
            next_begins = earlier[-1]
        shared = len(text[begins:cut].encode("utf-8", "surrogatepass"))
        yield text[begins:ends], shared, shared + len(text[cut:following].encode("utf-8", "surrogatepass"))
        begins, cut = next_begins, following


_pairs: dict[int, TokenPair] = {}


def _token_pair(byte_level: str, model: bytes) -> TokenPair:
    """One pair of tokenizers for each worker process."""
    key = hash((byte_level, model))
    if key not in _pairs:
        _pairs.clear()
        _pairs[key] = TokenPair(byte_level, model)
    return _pairs[key]


def fragments(parts: DataFrame, byte_level: str, model: bytes) -> DataFrame:
    """The fragment of each row of ``parts`` (row, doc_id, part, text, start, end), with the columns of FRAGMENT."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _token_pair(byte_level, model)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                rows, out = batch.slice(at, TEXTS), []
                for text, start, end in zip(*(rows[c].to_pylist() for c in ("text", "start", "end"))):
                    found = tokenizers.fragment(text, start, end)
                    if found is None:
                        out.append((False, 0, 0, 0, "", "", None, "", "", [], []))
                    else:
                        part, n_a, n_b, links = found
                        out.append((True, n_a, n_b, len(links), *part.head, part.groups, *part.tail,
                                    *np.unique(links, return_counts=True)))
                columns = [pa.array(c, f.type) for c, f in zip(zip(*out), list(FRAGMENT)[3:])]
                yield pa.RecordBatch.from_arrays([rows["row"], rows["doc_id"], rows["part"], *columns], schema=FRAGMENT)

    return parts.mapInArrow(encoded, COLUMNS)


def join_fragments(table: pa.Table) -> pa.Table:
    """One row for some neighbouring fragments of a text."""
    rows = sorted(table.to_pylist(), key=itemgetter("part"))
    whole = reduce(Fragment.__add__, (Fragment((r["head_a"], r["head_b"]), r["groups"], (r["tail_a"], r["tail_b"]))
                                      for r in rows))
    times: Counter[int] = Counter()
    for r in rows:
        for pair, n in zip(r["pairs"], r["times"]):
            times[pair] += n
    joined = rows[0] | {n: sum(r[n] for r in rows) for n in ("n_a", "n_b", "n_groups")} | {
        "part": rows[0]["part"] // JOINED, "valid": all(r["valid"] for r in rows), "groups": whole.groups,
        "head_a": whole.head[0], "head_b": whole.head[1], "tail_a": whole.tail[0], "tail_b": whole.tail[1],
        "pairs": [*times], "times": [*times.values()]}
    return pa.Table.from_pylist([joined], schema=FRAGMENT)


def aligned_texts(docs: DataFrame, byte_level: str, model: bytes) -> DataFrame:
    """Groups of the tokens of each text (doc_id, text) after a blank: row, doc_id, n_a, n_b, n_groups, groups, pairs, times.

    ``groups`` is written as ``a1,a2|b1;a3|b2,b3`` with the ids of both tokenizers in order.
    ``pairs`` are the distinct pairs of tokens that end together (A's id in the upper half), ``times``
    how often each does. A null or empty text, or one that the tokens of either do not spell,
    has no tokens. ``row`` tells rows apart that have the same doc_id or none.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"))

    @F.pandas_udf("array<struct<text: string, start: long, end: long>>")
    def split(column: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("text", "start", "end"), p)) for p in parts_of(t)] for t in column])

    is_long = F.length("text") > PART
    short = texts.where(~is_long).selectExpr("row", "doc_id", "0L AS part", "text", "0L AS start",
                                             "bigint(octet_length(text)) AS end")
    parts = texts.where(is_long).select("row", "doc_id", F.posexplode(split("text")).alias("part", "of")).select(
        "row", "doc_id", F.col("part").cast("long").alias("part"), "of.*")
    long = written_table(fragments(parts.repartition("row", "part"), byte_level, model))
    last = long.agg(F.max("part")).first()[0] or 0
    while last:
        long = long.groupBy("row", F.expr(f"part div {JOINED}")).applyInArrow(join_fragments, COLUMNS)
        last //= JOINED
    return fragments(short, byte_level, model).unionByName(long).selectExpr(
        "row", "doc_id", *[f"IF(valid, {n}, 0L) AS {n}" for n in ("n_a", "n_b", "n_groups")],
        "IF(valid, concat_ws(';', concat(head_a, '|', head_b), nullif(groups, '')), '') AS groups",
        *[f"IF(valid, {n}, array()) AS {n}" for n in ("pairs", "times")])


def link_scores(aligned: DataFrame) -> DataFrame:
    """How usual the links of each text are in the whole table: row, n_best and count_sum.

    A link is a place where a token of A and one of B end together; the count of a pair is that of
    its links in all texts. ``n_best`` links have the highest count among the pairs of their token of
    B, ``count_sum`` adds up the counts of all links. ``aligned`` is read several times, so it should be written.
    """
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*").toDF(
        "row", "pair", "times")
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    of_b = Window.partitionBy(F.expr("pair & 4294967295L"))
    scored = written_table(counts.withColumn("best", F.col("count") == F.max("count").over(of_b)))
    least = (scored.agg(F.sum("count")).first()[0] or 0) // FREQUENT_PAIRS
    # Few pairs have most of the links. They are broadcast, so that no task gets all links of one pair.
    frequent = F.broadcast(scored.where(F.col("count") > least))
    rare = links.join(frequent, "pair", "left_anti").join(scored.where(F.col("count") <= least), "pair")
    return links.join(frequent, "pair").unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token groups of every document between a byte-level vocabulary and a piece model, and how usual its links are."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    aligned = aligned_texts(read_table(spark, tables_dir, "documents"), (folder / "byte_bpe_50k.json").read_text(),
                            (folder / "piece_bpe_32k.model").read_bytes())
    kept = written_table(aligned.withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(
        "")).drop("groups"))
    return kept.join(link_scores(kept), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_best", "count_sum")], "groups_sha256")
