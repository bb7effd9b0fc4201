"""Token counts of prefixes against the tokenizer library. All texts are made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

from daybook.llm.token_counts import PrefixCounter, counts_at, prefix_counts, token_budget

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a", "  two  spaces ", "tab\tand\n\nline \n x", "don't we're '  's\n'll 'x rock'n'roll", "café \U0001f600 über 一二三",
       "nul\0nul", "-" * 90 + "=" * 30, "a <|endoftext|>b  <|endoftext|><|endoftext|> <|endof", "1,000.50 x1y2   　z",
       "aaaaaaaaaaaaaaaaa bbbbbbbbbb", "  \n  \t word", "The quick brown fox!? (and the dog)"]


@pytest.fixture(scope="module")
def counter():
    with open(PATH) as file:
        return PrefixCounter(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def assert_all_prefixes(counter, library, text):
    wanted = [len(e.ids) for e in library.encode_batch([text[:i] for i in range(len(text) + 1)], add_special_tokens=False)]
    assert counts_at(counter.prefix_steps(text)).tolist() == wanted, repr(text)


def test_every_prefix_of_odd_texts(counter, library):
    for text in ODD:
        assert_all_prefixes(counter, library, text)


def test_every_prefix_of_random_texts(counter, library):
    rng = random.Random(3)
    parts = ["'", "s", "re", " ", "  ", "\n", "th", "ing", "é", "一", "9", "!", "-", "<|endoftext|>", "<|", "A", "tion", "\t"]
    for _ in range(300):
        assert_all_prefixes(counter, library, "".join(rng.choice(parts) for _ in range(25)))


def test_budgets_from_stored_counts(spark, library):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None, "word " * 50_000, ODD[5], ODD[5]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    with open(PATH) as file:
        found = docs.select("doc_id", token_budget(prefix_counts(docs["text"], file.read()), 7).alias("b")).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row["doc_id"]][1] or ""
        within = row["b"]["chars_within"]
        assert row["b"]["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert len(library.encode(text[:within]).ids) <= 7
        assert all(len(library.encode(text[:i]).ids) > 7 for i in range(within + 1, min(len(text), within + 40) + 1))
    assert docs.limit(0).select(prefix_counts(docs["text"], "{}")).count() == 0
