"""Personal data in text: patterns, word lists and context vote on spans; their reliabilities are estimated."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.llm.corpus import read_table
from daybook.llm.gazetteer import (GIVEN_NAMES, NOT_PERSONS, OPENERS, STREETS_AFTER, STREETS_BEFORE, STREETS_WITHIN,
                                   SURNAMES)

#: Kinds in the order in which spans with the same start are listed. The first four are certain by their pattern.
KINDS = ("email", "ip", "card", "phone", "secret", "local_phone", "account", "name", "address")
CERTAIN = 4

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9+(])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
SECRET = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/-]{20,}+=*")

UPPER = "A-ZÀ-ÖØ-ÞČŁŚŠŻŽ"
#: Capitalised words in a row, with initials and particles between them.
CAPITALISED = re.compile(rf"(?<![\w@.-])[{UPPER}][\w'’-]*+(?: (?:[{UPPER}]\.|(?:(?:de|la|del|van|von|der|den|di|da) ){{0,2}}[{UPPER}][\w'’-]*+))+")
TITLED = re.compile(rf"\b(?:Mrs?|Ms|Miss|Dr|Prof|Herrn?|Frau|Mme|Monsieur|Madame|Señora?|Dear)\b\.? ([{UPPER}][\w'’-]++(?: [{UPPER}][\w'’-]++){{0,2}})")
HOUSE_NUMBER = re.compile(r"(?<![\w.,:/+-])[0-9]{1,5}[a-zA-Z]?(?![\w/:-]|[.,][0-9])")
STREET_AFTER_NUMBER = re.compile(
    rf",? (?:(?:[{UPPER}0-9][\w'’.-]{{0,30}} ){{1,4}}(?i:{'|'.join(STREETS_AFTER)})\b"
    rf"|(?i:{'|'.join(STREETS_BEFORE)})(?: (?:de|du|des|la|le|les|l'|d')){{0,2}}(?: ?[{UPPER}][\w'’-]{{0,30}}){{1,3}})")
STREET_BEFORE_NUMBER = re.compile(
    rf"(?:\b(?i:{'|'.join(STREETS_BEFORE)})(?: (?:de|del|la|las|los|el|di)){{0,2}}(?: [{UPPER}][\w'’-]{{0,30}}){{1,3}}"
    rf"|\b[{UPPER}][\w-]{{1,30}}(?i:{'|'.join(map(re.escape, STREETS_WITHIN))})),? \Z")
#: What may follow a street and number: a postal code with a town, or a town with a postal code.
TOWN = re.compile(rf",? (?:[0-9]{{4,5}} [{UPPER}][\w-]{{1,30}}|(?:[{UPPER}][\w-]{{1,30}},? ){{1,3}}[0-9]{{5}}(?:-[0-9]{{4}})?)\b")

#: Words before a span that speak for its kind.
CUES = {
    "secret": re.compile(r"(?i)\b(?:token|secret|password|passwd|pwd|api_?key|apikey|key|bearer)\b"),
    "local_phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|cell|fax|whatsapp)\b"),
    "account": re.compile(r"(?i)\b(?:card|visa|mastercard|amex|iban|account|konto|compte|cuenta)\b"),
    "name": re.compile(r"(?i)\b(?:name|mr|mrs|ms|miss|dr|dear|contact|signed|regards|sincerely|herrn?|frau|monsieur|madame|señora?)\b"),
    "address": re.compile(r"(?i)\b(?:address|lives?|living|resides?|home|ship|deliver|adresse|wohnt|wohnhaft|habite|dirección|vive)\b"),
}
#: First digits of payment cards.
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35")
CONTEXT = 30
#: Words that may follow a given name up to its surname: further names, initials and particles.
LONGEST_NAME = 4
#: Kinds for which a missing cue says nothing, since most of them have none.
SELDOM_CUED = ("name", "address")

#: Signs of a span and its surroundings that the final classifier uses besides the votes: more than 20 characters, half
#: of them digits, other marks among them, at the start of a line or sentence, and within a line of running text.
SIGNS = 5
BEGINNING = re.compile(r"(?:\A|[\n.!?:;,(\[\"'=])\s*\Z")
GOES_ON = re.compile(r",? [a-z]")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, each at sign looked at once, so that long runs cost linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of e-mail and IP addresses, payment cards and international phone numbers."""
    spans = [(a, b, 0) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((*m.span(), 1))
    for m in DIGIT_CHAIN.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((*m.span(), 2))
    for m in PHONE.finditer(text):
        if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            spans.append((*m.span(), 3))
    return sorted(spans)


def _names(text: str) -> list[tuple[int, int, int, int, int]]:
    """Names of persons: capitalised words of which one is a listed name, or any after a title. A lone given name is none.

    A name goes from a given name to the next surname, if that is near. Without a given name, it is
    a surname and the word before it. Further names of the same run of words follow.
    """
    found = []
    for m in CAPITALISED.finditer(text):
        words = [(w.start() + m.start(), w.end() + m.start(), w[0].lower()) for w in re.finditer(r"[^ ]+", m[0])]
        at = 0
        while at < len(words) - 1:
            given = words[at][2] in GIVEN_NAMES
            ahead = range(at + 1, min(at + 1 + LONGEST_NAME if given else at + 2, len(words)))
            family = next((i for i in ahead if words[i][2].removesuffix("'s").removesuffix("’s") in SURNAMES), None)
            if not given and (family is None or words[at][2] in OPENERS):
                at += 1
                continue
            if family is None:
                last = min(at + 2, len(words) - 1) if words[at + 1][2][1:] == "." else at + 1
            else:
                last = family
            other = any(w[2] in NOT_PERSONS for w in words[at:last + 2])
            listed = 1 if other else 2 if given and family is not None else 0
            end = words[last][1] - 2 * words[last][2].endswith(("'s", "’s"))
            found.append((words[at][0], end, 7, 0 if other else 2 if last - at < 4 else 1, listed))
            at = last + 1
    for m in TITLED.finditer(text):
        known = any(w in GIVEN_NAMES or w in SURNAMES for w in m[1].lower().split())
        found.append((*m.span(1), 7, 2, 2 if known else 0))
    return found


def _addresses(text: str) -> list[tuple[int, int, int, int, int]]:
    """House numbers with a street before or after them, and the town if it follows."""
    found = []
    for m in HOUSE_NUMBER.finditer(text):
        start, end = m.span()
        if after := STREET_AFTER_NUMBER.match(text, end):
            end = after.end()
        elif before := STREET_BEFORE_NUMBER.search(text[max(0, start - 80):start]):
            start -= len(before[0])
        else:
            continue
        town = TOWN.match(text, end)
        found.append((start, town.end() if town else end, 8, 2 if town else 0, 2))
    return found


def _signs(text: str, start: int, end: int) -> int:
    """The signs of a span as bits; see SIGNS."""
    span = text[start:end]
    digits = sum(map(str.isdigit, span))
    bits = (len(span) > 20, 2 * digits >= len(span), digits + sum(map(str.isalpha, span)) + span.count(" ") < len(span),
            BEGINNING.search(text, max(0, start - 3), start) is not None or start == 0, GOES_ON.match(text, end) is not None)
    return sum(bit << i for i, bit in enumerate(bits))


def possible_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, end, kind number, evidence) of further spans clear of the certain ones.

    The evidence is the votes, times the number of combinations of signs, plus the signs. Votes
    are three ternary digits: pattern, word list and context, each 0 (no opinion), 1 (against)
    or 2 (for).
    """
    found = []
    for m in SECRET.finditer(text):
        s = m[0]
        classes = any(map(str.isdigit, s)) + any(map(str.isalpha, s))
        if classes == 2:
            mixed = 2 if sum(map(str.isdigit, s)) * 8 >= len(s) else 1
            plain = 2 if re.fullmatch(r"(?i)[0-9a-f]{32,}", s) else 1 if "/" in s else 0
            found.append((*m.span(), 4, mixed, plain))
    for m in LOCAL_PHONE.finditer(text):
        found.append((*m.span(), 5, 2 if m[0][0] == "(" else 0, 1 if m[0].lstrip("(")[0] in "01" else 2))
    for m in DIGIT_CHAIN.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and not _luhn(digits):
                found.append((*m.span(), 6, 1, 2 if digits.startswith(ISSUERS) else 1))
    found += _names(text) + _addresses(text)
    result, starts = [], [a for a, _, _ in taken]
    ends = list(accumulate((b for _, b, _ in taken), max))
    for a, b, kind, pattern, listed in sorted(found):
        before = bisect_left(starts, b)  # certain spans that start before this one ends
        if before and ends[before - 1] > a:
            continue
        context = 2 if CUES[KINDS[kind]].search(text, max(0, a - CONTEXT), a) else 0 if KINDS[kind] in SELDOM_CUED else 1
        result.append((a, b, kind, (pattern * 9 + listed * 3 + context << SIGNS) + _signs(text, a, b)))
    return result


def _votes(evidence: int) -> tuple[int, ...]:
    votes = evidence >> SIGNS
    return votes // 9, votes // 3 % 3, votes % 3


@dataclass(frozen=True)
class SpanModel:
    """The (kind number, evidence) of possible spans that are probably personal data, with that probability."""

    accepted: dict[tuple[int, int], float] = field(default_factory=dict)


def _find(text: str | None, model: SpanModel) -> list[tuple[int, int, int]]:
    certain = certain_spans(text or "")
    more = [(a, b, k) for a, b, k, evidence in possible_spans(text or "", certain) if model.accepted.get((k, evidence), 0) >= 0.5]
    return sorted(certain + more, key=lambda s: (s[0], s[2], s[1]))


def estimate_reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability of the positive class for each pattern of votes, by expectation-maximisation.

    ``counts`` has how often each pattern (0 no opinion, 1 against, 2 for) occurs. Each
    labeler has one chance of each opinion in either class; labelers err independently.
    It starts from the majority of votes, a little in favour of abiding by each labeler.
    """
    patterns = list(counts)
    votes, n = np.array(patterns), np.array([counts[p] for p in patterns], dtype=float)
    belief = (1 + (votes == 2).sum(axis=1)) / (2 + (votes > 0).sum(axis=1))
    for _ in range(rounds):
        logs = []
        for share in (belief, 1 - belief):
            weight = n * share
            chance = np.stack([((votes == v) * weight[:, None]).sum(axis=0) + 1 for v in range(3)])
            chance /= chance.sum(axis=0)
            logs.append(np.log((weight.sum() + 1) / (n.sum() + 2)) + sum(
                np.log(chance[votes[:, j], j]) for j in range(votes.shape[1])))
        belief = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return {p: float(b) for p, b in zip(patterns, belief)}


def _design(evidence: np.ndarray) -> np.ndarray:
    """One row for each evidence: a constant, each vote as -1, 0 or 1, and each sign as 0 or 1."""
    votes = np.stack([(evidence >> SIGNS) // n % 3 for n in (9, 3, 1)], axis=1)
    signs = evidence[:, None] >> np.arange(SIGNS) & 1
    return np.concatenate([np.ones((len(evidence), 1)), (votes == 2) * 1.0 - (votes == 1), signs], axis=1)


def fit_spans(docs: DataFrame) -> SpanModel:
    """Count the evidence over all texts, estimate which labelers are right, and train the span classifier.

    Only the counts, at most 27 x 32 for each kind, come to the driver. The estimate sees the votes
    alone. The classifier, a logistic regression weighted by the counts, learns it from the votes and
    from signs of the span and its surroundings, so that these decide where the votes hardly do.
    """
    combinations = 27 << SIGNS

    @F.pandas_udf("array<int>")
    def voted(texts: pd.Series) -> pd.Series:
        return pd.Series([[k * combinations + e for _, _, k, e in possible_spans(t, certain_spans(t))] if t else []
                          for t in texts])

    rows = docs.select(F.explode(voted("text")).alias("vote")).groupBy("vote").count().collect()
    accepted, every = {}, np.arange(combinations)
    for kind in range(CERTAIN, len(KINDS)):
        found = {r["vote"] % combinations: r["count"] for r in rows if r["vote"] // combinations == kind}
        if not found:
            continue
        votes: Counter[tuple[int, ...]] = Counter()
        for evidence, count in found.items():
            votes[_votes(evidence)] += count
        truth = estimate_reliabilities(votes)
        design = _design(np.array([*found]))
        n, y = np.array([*found.values()], float), np.array([truth[_votes(e)] for e in found])
        w = np.zeros(design.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
            hessian = (design * (n * p * (1 - p))[:, None]).T @ design + np.eye(len(w))
            w += np.linalg.solve(hessian, design.T @ (n * (y - p)) - w)
        chances = 1 / (1 + np.exp(-np.clip(_design(every) @ w, -30, 30)))
        accepted |= {(kind, e): float(chance) for e, chance in enumerate(chances) if chance >= 0.5}
    return SpanModel(accepted)


def personal_spans(text: Column, model: SpanModel) -> Column:
    """Array of (start, end, kind) in code points, end exclusive, by start, then kind; empty for a null text."""

    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in _find(t, model)] for t in texts])

    return found(text)


def masked(text: Column, model: SpanModel) -> Column:
    """Each text with its personal data replaced by the kind in angle brackets; overlapping spans become one."""

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t, _find(t, model)) for t in texts], dtype=object)

    return replaced(text)


def mask(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    if not spans:
        return text
    parts, free = [], 0
    for start, end, kind in spans:
        if start >= free:
            parts += [text[free:start], f"<{KINDS[kind]}>"]
        free = max(free, end)
    return "".join(parts) + text[free:]


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the certain spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_spans(docs)).alias("found"))
    certain = ", ".join(f"'{k}'" for k in KINDS[:CERTAIN])
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.selectExpr(
        "doc_id", *[f"cast(size(filter(found, s -> s.kind = '{k}')) AS long) AS n_{k}" for k in KINDS[:CERTAIN]],
        f"sha2({written.format(f'filter(found, s -> s.kind IN ({certain}))')}, 256) AS base_sha256",
        f"{written.format('found')} AS spans")
