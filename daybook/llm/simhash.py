"""Near duplicates by SimHash: fingerprints, a byte-position index with count filtering, and components."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.llm.components import connected_components
from daybook.llm.corpus import cut_lineage, read_table

#: Shingles whose bits are counted at once, so that memory does not follow the length of a text.
BLOCK = 1 << 16
#: Groups of byte positions such that any 4 of the 8 positions contain one of them, with 3 positions each.
#: Positions are split into {0,1,2}, {3,4,5}, {6,7}: triples within a part, or two of a part and one of the next.
PARTS = ((0, 1, 2), (3, 4, 5), (6, 7))


def position_groups() -> list[tuple[int, ...]]:
    groups = [p for p in PARTS if len(p) == 3]
    for part, following in zip(PARTS, PARTS[1:] + PARTS[:1]):
        groups += [(*pair, x) for pair in combinations(part, 2) for x in following]
    return groups


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of a text; 0 if it has no word.

    Words are separated by ASCII white space, A-Z count as lower case. A text with
    fewer words than a shingle is one shingle. A bit is set if it is set in more
    than half of the shingle hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[shingle_words - 1:].tolist() or [len(joined)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(stops), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + BLOCK], stops[at:at + BLOCK])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(stops)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _byte(value: str, position: int) -> str:
    return f"(shiftright({value}, {8 * position}) & 255)"


def _near(a: str, b: str, max_bits: int) -> str:
    """SQL condition: two fingerprints share enough bytes in place, and differ in at most ``max_bits`` bits."""
    tally = " + ".join(f"int({_byte(a, p)} = {_byte(b, p)})" for p in range(8))
    return f"{tally} >= {8 - max_bits} AND bit_count({a} ^ {b}) <= {max_bits}"


def _postings(fingerprints: DataFrame, name: str) -> DataFrame:
    """The byte-position index: fingerprint, its ``name`` and posting, one row for each group of positions."""
    keys = [f"{k} * 16777216L + {_byte('fingerprint', a)} * 65536 + {_byte('fingerprint', b)} * 256"
            f" + {_byte('fingerprint', c)}" for k, (a, b, c) in enumerate(position_groups())]
    return fingerprints.selectExpr("fingerprint", f"{name} AS name").distinct().selectExpr(
        "fingerprint", "name", f"explode(array({', '.join(keys)})) AS posting")


def near_links(fingerprints: DataFrame, max_bits: int = 4, name: str = "fingerprint") -> DataFrame:
    """Pairs a < b of distinct values of column ``fingerprint`` that differ in at most ``max_bits`` (up to 4) bits.

    Each differing bit spoils one byte at most, so a pair within the distance shares at
    least ``8 - max_bits`` bytes in place. The index has one posting for each group of
    three byte positions; the groups are chosen so that any four positions contain one,
    hence every such pair meets. Within a posting the shared positions are tallied and
    the distance verified as the join's own condition, so only true links leave the join.
    Single bytes would serve too, but their postings hold a 256th of all fingerprints each.

    With another column as ``name``, such as a group, the pairs are of its values.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    postings = _postings(fingerprints, name)
    return (postings.alias("a").join(postings.alias("b"), F.expr(
        f"a.posting = b.posting AND a.name < b.name AND {_near('a.fingerprint', 'b.fingerprint', max_bits)}"))
        .selectExpr("a.name AS a", "b.name AS b").distinct())


def connecting_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) with the same connected components as :func:`near_links`, in proportion to the fingerprints.

    Many near copies of one text are all near each other, and would give a link for each pair.
    So every fingerprint is first compared with the smallest one in each of its postings, which joins
    most of them into groups. All pairs are then compared that are not in one group yet.
    """
    postings = _postings(fingerprints, "fingerprint").select("fingerprint", "posting")
    smallest = postings.groupBy("posting").agg(F.min("fingerprint").alias("least"))
    grouped = connected_components(postings.join(smallest, "posting").where(
        f"least < fingerprint AND {_near('least', 'fingerprint', max_bits)}").selectExpr("least AS a", "fingerprint AS b"))
    named = fingerprints.join(grouped, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"))
    return near_links(named, max_bits, "component").union(grouped.where("component < node").select("component", "node"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, one row for each row of ``docs``.

    ``component_id`` is the smallest doc_id among the documents reachable by links of at
    most ``max_bits`` differing bits. Null and empty texts have fingerprint zero and are
    linked like any other. A null doc_id never names a component unless all its members
    have none; repeated rows and ids stay as they are. An empty table gives an empty result.
    """
    marked = cut_lineage(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")))
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reached = connected_components(connecting_links(firsts, max_bits))
    roots = firsts.join(reached, firsts["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    named = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = roots.join(named, "root").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document: 4-word shingles, at most 4 differing bits."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
