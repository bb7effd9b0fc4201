"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from daybook.llm.collocations import OVERLAP, WordHashes, chunk_dictionary, chunks_of, collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def counted_plainly(rows, least, best=2000):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", folded):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, times in counts.items():
        candidates = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (times[p[:k]] + times[p[k:]]), k, times[p[:k]], times[p[k:]])
                                        for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(kept)[:best])]
    return out


def made_up_rows():
    rng = random.Random(5)
    words = ["the", "old", "New", "york", "ship", "sea", "É", "über", "a", "b\x1cc", "x y", "of"]
    shared = " ".join(rng.choice(words) for _ in range(120)) + ". The end of a very old story!"
    rows = []
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" "] * 8 + [", ", "\t", ".\n", "  "]) for _ in range(rng.randint(0, 90)))
        rows.append((i, text + (shared if i % 3 == 0 else ""), rng.choice(["en", "en", "de", None]), "x", 1))
    rows += [(900, None, "en", "x", 1), (901, "", "en", "x", 1), (902, "....,,,;", "fr", "x", 1),
             (903, "la " * 5000, "en", "x", 1), rows[3], rows[3], (None, "word", "und", "x", 1)]
    return rows


@pytest.mark.parametrize("best", [2000, 7])
def test_phrases_match_a_plain_count(spark, best):
    rows = made_up_rows()
    found = collocations(spark.createDataFrame(rows, SCHEMA), least=10, best=best)
    assert sorted(map(tuple, found.collect())) == sorted(counted_plainly(rows, 10, best))


def test_no_phrases_in_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_passages_give_the_same_chunks_and_every_word_counts_once(spark):
    rng = random.Random(6)
    passage = " ".join(f"w{rng.randint(0, 3000)}" for _ in range(4000))
    rows = [(i, f"start {i} {passage}", "en", "x", 1) for i in range(20)]
    found = chunk_dictionary(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) < 20 + 4000 / 20 and max(r["times"] for r in found) == 20
    assert sum(r["words"] * r["times"] for r in found) == 20 * 4002
    chunks = list(chunks_of(passage, WordHashes()))
    assert sum(len(c.split()) - OVERLAP * is_open for c, is_open, _ in chunks) == 4000
