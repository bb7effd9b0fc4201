"""Aligned tokens against a plain alignment with the tokenizer libraries. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daybook.llm import alignment
from daybook.llm.alignment import GAP, Fragment, TokenPair, aligned_texts, document_alignment, parts_of
from daybook.llm.token_counts import byte_signs

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", None, " ", "a", "\n", "  two  spaces ", "a▁b", "nul\0nul", "café \U0001f600 über 一二三", "x" * 900, "<|endoftext|> <s> </s>",
       "The quick brown fox, and the lazy dog.", "The quick brown fox, and the lazy dog.", "tab\tand\n line \x1c \x1cx", "<0x41> 1234"]


@pytest.fixture(scope="module")
def files():
    with open(f"{FOLDER}/byte_bpe_50k.json") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def plainly(files):
    """A function from a text to its groups [(ids of A, ids of B)], token by token."""
    a, b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    signs = byte_signs()

    def groups(text):
        if not text:
            return []
        e = a.encode(" " + text, add_special_tokens=False)
        side_a = [(i, bytes(signs[c] for c in t)) for i, t in zip(e.ids, e.tokens)]
        side_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                  for i in b.encode(text) for p in [b.id_to_piece(i)]]
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (side_a, side_b)):
            return []
        found, at = [([], [])], [0, 0]
        while side_a or side_b:
            k = int(at[0] > at[1])
            i, token = (side_a, side_b)[k].pop(0)
            found[-1][k].append(i)
            at[k] += len(token)
            if at[0] == at[1]:
                found.append(([], []))
        return found[:-1]

    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)


def texts():
    rng = random.Random(2)
    words = ["the", "running", "über", "x一y", "1,000.50", "don't", "\n", "", "?!", "Weltanschauungen", "\t", "naïveté"]
    return ODD + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 400))) for _ in range(60)]


@pytest.mark.parametrize("part, margin", [(100_000, 1_000), (40, 12), (7, 30)])
def test_groups_are_those_of_a_plain_alignment_however_texts_are_cut(spark, files, plainly, monkeypatch, part, margin):
    monkeypatch.setattr(alignment, "PART", part)
    monkeypatch.setattr(alignment, "MARGIN", margin)
    pair = TokenPair(*files)
    for text in texts():
        found = [pair.fragment(*p) for p in parts_of(" " + (text or ""))]
        groups = plainly(text)
        if not groups:
            assert None in found
            continue
        whole = sum((f[0] for f in found), Fragment())
        assert whole.tail == ("", "") and ";".join(filter(None, ["|".join(whole.head), whole.groups])) == written(groups)
        assert [sum(f[k] for f in found) for k in (1, 2)] == [sum(len(g[k]) for g in groups) for k in (0, 1)]
        assert [p for f in found for p in f[3].tolist()] == [a[-1] << 32 | b[-1] for a, b in groups]


def test_fragments_join_in_any_order(files):
    text = " one running text without end, and 12 more words of it"
    ends = [0, 3, 4, 5, 9, 20, 21, 40, len(text)]
    parts = [TokenPair(*files).fragment(text, a, b)[0] for a, b in zip(ends, ends[1:])]
    whole, rng = sum(parts, Fragment()), random.Random(1)
    assert any(p.groups is None for p in parts)
    for _ in range(50):
        left = list(parts)
        while len(left) > 1:
            i = rng.randrange(len(left) - 1)
            left[i:i + 2] = [left[i] + left[i + 1]]
        assert left == [whole]


def test_no_piece_goes_across_a_gap(files):
    pair = TokenPair(*files)
    assert not any(GAP.search(t.decode("utf-8", "replace") + "x") for t in (*pair.bytes_a.values(), *pair.bytes_b.values()))


def test_documents(spark, tmp_path, plainly):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, "no id", "x"), (3, "same id", "x"), (500, "a word " * 120_000, "x"),
                                                           (501, "long ▁ " * 20_000, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, pairs string").write.parquet(f"{tmp_path}/documents.parquet")
    groups = [plainly(t) if len(t or "") < 500_000 else None for _, t, _ in rows]
    few = plainly("a word " * 40)  # the long text goes on like this
    groups[-2] = few[:2] * 120_000 + few[80:]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    wanted = Counter()
    for (doc_id, _, _), g in zip(rows, groups):
        links = [(a[-1], b[-1]) for a, b in g]
        wanted[doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g),
               sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
               hashlib.sha256(written(g).encode()).hexdigest() if g else ""] += 1
    assert Counter(map(tuple, document_alignment(spark, str(tmp_path)).collect())) == wanted


def test_empty_table(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_texts(empty, *files).agg(F.count("*")).first()[0] == 0
