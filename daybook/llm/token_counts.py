"""Exact token counts at every prefix of a text, by dynamic programming over a byte-level merge vocabulary.

A stored row of counts answers how many tokens any beginning of the text has, and where to
cut it for a budget, without encoding it again.
"""

from __future__ import annotations

import json
import os
from array import array
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.llm.corpus import read_table

#: White space with the contraction, letters, digits or other signs after it. The counts of a unit depend on it alone.
UNIT = regex.compile(r"\s*(?<! )'(?:s|t|re|ve|m|ll|d)|\s*(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+")
SPACE = regex.compile(r"\s*")
CONTRACTION = regex.compile(r"'(?:s|t|re|ve|m|ll|d)")
#: Units, beginnings and pairs of tokens (each) that a worker remembers, and the longest beginning among them.
REMEMBERED, LONGEST = 400_000, 64
TOKENS_IN_CONTEXT = 1024


def byte_signs() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Counts the tokens of every prefix of a text as a byte-level merge tokenizer would.

    ``tokenizer`` is the text of its .json file, with the usual split into words and no
    normalizer. A special string in a text is one token, but its own beginnings are ordinary text.
    """

    def __init__(self, tokenizer: str) -> None:
        settings = json.loads(tokenizer)
        signs = byte_signs()

        def spelled(token: str) -> bytes:
            return bytes(signs[c] for c in token)

        pairs = (m.split(" ") if isinstance(m, str) else m for m in settings["model"]["merges"])
        self.rank = {(spelled(a), spelled(b)): i for i, (a, b) in enumerate(pairs)}
        special = [t["content"] for t in settings["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.rank}
        self.known: dict[str, bytes] = {}
        self.ends: dict[bytes, bytes] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of two tokens in a row gives these two tokens again."""
        parts = [bytes([b]) for b in left + right]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.rank):
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])

    def last_token(self, data: bytes, end: int, last: list[bytes]) -> bytes:
        """The last token of ``data[:end]``, given those of all shorter beginnings.

        It is the token that stays apart from the last token of what is before it. There is always exactly one.
        """
        for start in range(end - 1, -1, -1):
            token = data[start:end]
            if token in self.tokens:
                apart = self.apart.get((last[start], token))
                if apart is None:
                    apart = self.apart[last[start], token] = self.stay_apart(last[start], token)
                if apart:
                    return token
        raise ValueError("the vocabulary has a token that its merges do not make")

    def counts(self, piece: str) -> list[int]:
        """Tokens of each beginning of a piece that merges cannot leave, by code points from 0."""
        data = piece.encode("utf-8", "surrogatepass")
        last, count = [b""], [0]
        for end in range(1, len(data) + 1):
            beginning = data[:min(end, LONGEST + 1)]
            token = self.ends.get(beginning)
            if token is None or end > LONGEST:
                token = self.last_token(data, end, last)
                if end <= LONGEST:
                    self.ends[beginning] = token
            last.append(token)
            count.append(count[end - len(token)] + 1)
        for memory in (self.ends, self.apart):
            if len(memory) > REMEMBERED:
                memory.clear()
        return [n for i, n in enumerate(count) if i == len(data) or data[i] & 0xC0 != 0x80]

    def steps(self, unit: str) -> bytes:
        """How much each character of a unit adds to the count of what is before it."""
        space = SPACE.match(unit)[0]
        body = unit[len(space):]
        counts = [0, 1] if space == " " else self.counts(space)
        if body:
            if space.endswith(" "):
                before, more = counts[-2], self.counts(" " + body)[2:]
            else:
                before = counts[-2] + self.counts(space[-1])[-1] if space else 0
                more = self.counts(body)[1:]
                if len(body) == 3 and CONTRACTION.fullmatch(body):
                    more[1] = 2  # without its last letter it is no contraction, and falls into two words
            counts += [before + n for n in more]
        return array("h", [b - a for a, b in zip(counts, counts[1:])]).tobytes()

    def plain(self, text: str) -> bytes:
        """The steps of a text without special strings."""
        known, out = self.known, []
        for unit in UNIT.findall(text):
            steps = known.get(unit)
            if steps is None:
                steps = self.steps(unit)
                if len(unit) <= LONGEST:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[unit] = steps
            out.append(steps)
        return b"".join(out)

    def prefix_steps(self, text: str) -> bytes:
        """For each character, how many tokens more the text has with it than before it (16-bit numbers)."""
        out, at = [], 0
        for mark in self.special.finditer(text) if self.special else ():
            steps = self.plain(text[at:mark.end() - 1])
            counts = np.frombuffer(steps, np.int16)
            without = mark.start() - at
            out += [steps, np.int16(1 - counts[without:].sum()).tobytes()]
            at = mark.end()
        return b"".join([*out, self.plain(text[at:])])


_counters: dict[int, PrefixCounter] = {}


def _counter(tokenizer: str) -> PrefixCounter:
    """One counter for each worker process and vocabulary."""
    key = hash(tokenizer)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PrefixCounter(tokenizer)
    return _counters[key]


def prefix_counts(text: Column, tokenizer: str) -> Column:
    """The token counts of all prefixes of each text, to be stored beside it; empty for a null or empty text.

    The binary value has two bytes for each character: by how many tokens (16 bits, signed,
    lowest byte first) it changes the count. ``tokenizer`` is the text of the vocabulary's .json file.
    """

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        counter = _counter(tokenizer)
        return pd.Series([counter.prefix_steps(t) if t else b"" for t in texts], dtype=object)

    return counted(text)


def counts_at(stored: bytes) -> np.ndarray:
    """Token count of each prefix, from that of no character to that of the whole text."""
    return np.concatenate([[0], np.frombuffer(stored, "<i2").cumsum(dtype=np.int64)])


def token_budget(counts: Column, max_tokens: int) -> Column:
    """Struct of n_tokens, the count of the whole text, and chars_within, the length of its longest beginning
    of at most ``max_tokens`` tokens, both read from stored counts."""

    @F.pandas_udf("n_tokens long, chars_within long")
    def answered(rows: pd.Series) -> pd.DataFrame:
        counts = [counts_at(r) for r in rows]
        return pd.DataFrame({"n_tokens": [int(c[-1]) for c in counts],
                             "chars_within": [int(np.flatnonzero(c <= max_tokens)[-1]) for c in counts]}, dtype="int64")

    return answered(counts)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds the context, and how much of it fits."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_budget(prefix_counts(F.col("text"), tokenizer), TOKENS_IN_CONTEXT).alias("budget"))
    return counted.select("doc_id", "n_bytes", "budget.n_tokens", (F.col("budget.n_tokens") > TOKENS_IN_CONTEXT).alias(
        "over_limit"), F.col("budget.chars_within").alias("chars_within_limit"))
