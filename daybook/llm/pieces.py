"""SentencePiece-style merge encoding with seeded merge-dropout, and its exact decoding."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from sentencepiece import SentencePieceProcessor

from daybook.llm.corpus import read_table

SPACE = "▁"
#: Merges never join a space to what stands before it, so these parts are encoded on their own.
PARTS = re.compile(" *[^ ]+| +")
#: Texts encoded at once.
TEXTS = 200
PLACE = (1 << 32) - 1
#: Parts of one length that are merged at once, and the longest such part. Longer ones are merged alone.
PARTS_AT_ONCE, LONGEST = 10_000, 24
#: Decisions that are made ahead for a part that is merged alone.
AHEAD = 16
#: Stands for a pair that makes no piece, or whose merge was skipped. Real ranks are smaller.
NO_MERGE = (1 << 31) - 1
#: Odd numbers that spread the bits of a 64-bit hash.
SPREAD = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)
BITS_64 = (1 << 64) - 1


class PieceCodec:
    """Merge encoder and decoder over the vocabulary of a SentencePiece model with byte fallback.

    ``dropout`` is the chance that a candidate merge is skipped. Whether it is depends on a hash
    of the seed, the text, the place of the word in it and the merge's turn among those of the
    word. So the same seed always gives a text the same pieces, another seed or text other
    ones, and no random numbers are kept. All of them decode to the same text. With dropout 0
    the pieces are those of the model itself.
    """

    def __init__(self, model: bytes, seed: int = 0, dropout: float = 0.1) -> None:
        pieces = SentencePieceProcessor(model_proto=model)
        self.seed, self.limit = seed, np.uint64(round(dropout * (1 << 53)))
        ids = range(pieces.get_piece_size())
        self.bytes_at = {i: int(pieces.id_to_piece(i)[3:5], 16) for i in ids if pieces.is_byte(i)}
        usual = [i for i in ids if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
        self.text_of = {i: pieces.id_to_piece(i) for i in usual}
        self.id_of = {text: i for i, text in self.text_of.items()}
        self.merged = sorted(self.id_of, key=lambda text: -pieces.get_score(self.id_of[text]))
        self.rank = {text: rank << 32 for rank, text in enumerate(self.merged)}
        self.byte_id = {b: i for i, b in self.bytes_at.items()}
        # A symbol is the id of a piece, or, above all ids, a character that is no piece.
        self.size = len(ids)
        self.edge = self.size + 0x110000
        self.symbol_at = np.arange(self.size, self.edge)
        for text, i in self.id_of.items():
            if len(text) == 1:
                self.symbol_at[ord(" " if text == SPACE else text)] = i
        self.symbol_at[ord(SPACE)] = self.size + ord(SPACE)
        self.merged_id = np.array([self.id_of[text] for text in self.merged])
        halves = [(self.symbol(text[:cut]), self.symbol(text[cut:]), rank) for rank, text in enumerate(self.merged)
                  for cut in range(1, len(text)) if self.is_symbol(text[:cut]) and self.is_symbol(text[cut:])]
        left, right, ranks = np.array(sorted(halves)).T
        self.pairs = np.append(left * (self.edge + 1) + right, 1 << 62)
        self.pair_rank = np.append(ranks, NO_MERGE).astype(np.int32)
        self.decoded = [bytes([self.bytes_at[i]]) if i in self.bytes_at else
                        self.text_of.get(i, "").replace(SPACE, " ").encode() for i in ids]

    def is_symbol(self, text: str) -> bool:
        return len(text) == 1 or text in self.id_of

    def symbol(self, text: str) -> int:
        """The symbol of a piece or of a single character."""
        return self.id_of[text] if text in self.id_of else self.size + ord(text[-1])

    def skipped(self, keys: np.ndarray, first: int, count: int) -> np.ndarray:
        """For each key, whether the merges at turn ``first`` and after are skipped, ``count`` of them."""
        turns = np.arange(first + 1, first + count + 1, dtype=np.uint64) * np.uint64(SPREAD[0])
        x = keys[:, None] + turns
        for shift, factor in ((30, SPREAD[1]), (27, SPREAD[2])):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return (x ^ (x >> np.uint64(31))) >> np.uint64(11) < self.limit

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair of symbols makes, or NO_MERGE."""
        pairs = left * (self.edge + 1) + right
        places = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[places] == pairs, self.pair_rank[places], np.int32(NO_MERGE))

    def merge_rows(self, symbols: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many parts of one length together, each in a row of its own.

        The agenda has the rank of each pair of neighbours. In each turn, every row takes its
        best pair, the leftmost on a tie, and merges or skips it. Returns the symbols and
        which of them are left; a merged piece stands where its left half began.
        """
        count, width = symbols.shape
        step = width + 2  # an edge, which makes no piece, stands on both sides
        table = np.full((count, step), self.edge)
        table[:, 1:-1] = symbols
        ranks = np.full((count, step), NO_MERGE, dtype=np.int32)
        ranks[:, 1:width] = self.pair_ranks(symbols[:, :-1], symbols[:, 1:])
        line, agenda, left = table.reshape(-1), ranks.reshape(-1), np.ones(count * step, dtype=bool)
        after, before = np.arange(1, count * step + 1), np.arange(-1, count * step - 1)
        rows, turn = np.arange(count), 0
        while rows.size:
            at = rows * step + ranks[rows].argmin(1)
            going = agenda[at] < NO_MERGE
            rows, at = rows[going], at[going]
            skip = self.skipped(keys[rows], turn, 1)[:, 0]
            turn += 1
            agenda[at[skip]] = NO_MERGE
            at = at[~skip]
            right, ahead = after[at], before[at]
            behind = after[right]
            line[at] = both = self.merged_id[agenda[at]]
            left[right], agenda[right] = False, NO_MERGE
            after[at], before[behind] = behind, at
            agenda[ahead], agenda[at] = self.pair_ranks(line[ahead], both), self.pair_ranks(both, line[behind])
        return table[:, 1:-1], left.reshape(count, step)[:, 1:-1]

    def spelled(self, symbols: np.ndarray) -> np.ndarray:
        """Ids of symbols; a character that is no piece is spelled in bytes."""
        other = symbols >= self.size
        if not other.any():
            return symbols.astype(np.int32)
        spelled = [[self.byte_id[b] for b in chr(s - self.size).encode("utf-8", "surrogatepass")]
                   for s in symbols[other].tolist()]
        counts = np.ones(len(symbols), dtype=np.int64)
        counts[other] = [*map(len, spelled)]
        ids = np.repeat(symbols, counts)
        ids[np.repeat(other, counts)] = [*chain.from_iterable(spelled)]
        return ids.astype(np.int32)

    def encode_part(self, part: str, key: int) -> list[int]:
        """Ids of a part of any length."""
        return self.spelled(np.array(self.merge_part(part, key))).tolist()

    def merge_part(self, part: str, key: int) -> list[int]:
        """Symbols of a part of any length: merges leave the agenda, a heap, best first, then leftmost."""
        # A literal U+2581 stays a blank-free mark of its own, which only bytes can spell.
        pieces = [SPACE if c == " " else "\0" + c if c == SPACE else c for c in part]
        rank, merged, n = self.rank, self.merged, len(pieces)
        # An entry holds the rank of the merged piece, then the place of its left half.
        agenda = [rank[two] + i for i, two in enumerate(map(add, pieces, pieces[1:])) if two in rank]
        heapify(agenda)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        pieces.append("")
        skips: list[bool] = []
        turn = 0
        while agenda:
            entry = heappop(agenda)
            i, two = entry & PLACE, merged[entry >> 32]
            j = after[i]
            if pieces[i] + pieces[j] != two:
                continue  # a half has changed since
            if turn == len(skips):
                skips += self.skipped(np.array([key], dtype=np.uint64), turn, max(AHEAD, turn))[0].tolist()
            turn += 1
            if skips[turn - 1]:
                continue
            pieces[i], pieces[j] = two, ""
            k, h = after[j], before[i]
            after[i], after[j] = k, n
            before[k] = i
            if (wide := two + pieces[k]) in rank and k < n:
                heappush(agenda, rank[wide] + i)
            if h >= 0 and (wide := pieces[h] + two) in rank:
                heappush(agenda, rank[wide] + h)
        return [self.symbol(piece) for piece in pieces if piece]

    def part_keys(self, text: str, first: int, count: int) -> np.ndarray:
        """Keys of the parts at place ``first`` and after: they depend on the seed, the text and the place."""
        start = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), self.seed & BITS_64)
        return np.uint64(start) + np.arange(first, first + count, dtype=np.uint64) * np.uint64(SPREAD[3])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. As the model does, a space is put before a text that is not empty."""
        split = [PARTS.findall(" " + text) if text else [] for text in texts]
        parts = [*chain.from_iterable(split)]
        if not parts:
            return [np.array([], dtype=np.int32) for _ in texts]
        keys = np.concatenate([self.part_keys(text, 0, len(own)) for text, own in zip(texts, split)])
        symbols = self.symbol_at[np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        left = np.ones(len(symbols), dtype=bool)
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        starts = np.cumsum(lengths) - lengths
        for length in range(2, LONGEST + 1):
            same = np.flatnonzero(lengths == length)
            for at in range(0, len(same), PARTS_AT_ONCE):
                some = same[at:at + PARTS_AT_ONCE]
                places = starts[some, None] + np.arange(length)
                symbols[places], left[places] = self.merge_rows(symbols[places], keys[some])
        for long in np.flatnonzero(lengths > LONGEST).tolist():
            found, start = self.merge_part(parts[long], int(keys[long])), starts[long]
            symbols[start:start + len(found)] = found
            left[start + len(found):start + lengths[long]] = False
        ends = np.cumsum([len(text) + 1 if text else 0 for text in texts])
        return [self.spelled(symbols[end - len(text) - 1:end][left[end - len(text) - 1:end]]) if text else
                np.array([], dtype=np.int32) for text, end in zip(texts, ends.tolist())]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.decoded.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "surrogatepass")[1:]


_codecs: dict[tuple, PieceCodec] = {}


def _codec(model: bytes, seed: int, dropout: float) -> PieceCodec:
    """One codec for each worker process and setting."""
    key = (hash(model), seed, dropout)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model, seed, dropout)
    return _codecs[key]


def decode(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; null for null."""

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        codec = _codec(model, 0, 0.0)
        return pd.Series([None if r is None else codec.decode(r) for r in rows], dtype=object)

    return decoded(ids)


def encoded_documents(docs: DataFrame, tokenizers: str, seed: int = 0, dropout: float = 0.1) -> DataFrame:
    """``docs`` with piece_ids, n_pieces and lossless added or replaced.

    ``lossless`` says that the ids were decoded and gave the text again. A null text has null
    ids and 0 pieces, an empty one no ids. The model file is read on the driver. Texts are
    encoded in small groups, so a worker holds few of them at a time.
    """
    model = Path(tokenizers, "piece_bpe_32k.model").read_bytes()
    docs = docs.drop("piece_ids", "n_pieces", "lossless")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model, seed, dropout)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                rows = batch.slice(at, TEXTS)
                texts = rows.column("text").to_pylist()
                ids = codec.encode([t or "" for t in texts])
                yield pa.RecordBatch.from_arrays([
                    *rows.columns,
                    pa.array([None if t is None else i for t, i in zip(texts, ids)], type=pa.list_(pa.int32())),
                    pa.array(map(len, ids), type=pa.int32()),
                    pa.array([codec.decode(i) == (t or "") for t, i in zip(texts, ids)])],
                    names=[*rows.schema.names, "piece_ids", "n_pieces", "lossless"])

    added = T.StructType().add("piece_ids", T.ArrayType(T.IntegerType())).add(
        "n_pieces", T.IntegerType()).add("lossless", T.BooleanType())
    return docs.mapInArrow(encoded, T.StructType([*docs.schema.fields, *added.fields]))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document under seed 0, and whether they decode to its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encoded_documents(docs, os.environ["TOKENIZER_DIR"]).select(
        "doc_id", "n_pieces", "piece_ids", "lossless")
