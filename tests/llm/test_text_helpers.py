"""Text helpers of the corpus operators, without Spark. All texts are made up for the tests."""

import os
import random
import re
import time

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from daybook.llm.html_text import page_text
from daybook.llm.personal_data import KINDS, certain_spans, estimate_reliabilities, mask, possible_spans
from daybook.llm.pieces import PieceCodec
from daybook.llm.toxicity import segments

ODD_TEXTS = ["", " ", "a", "  two  spaces ", "tab\tand\nline", "a▁b", "nul\0nul", "café \U0001f600", "x" * 3000,
             "The quick brown fox, and the lazy dog."]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_without_dropout_are_those_of_the_model(model):
    pieces = SentencePieceProcessor(model_proto=model)
    texts = [t for t in ODD_TEXTS if "▁" not in t and "\0" not in t]
    assert [i.tolist() for i in PieceCodec(model, dropout=0).encode(texts)] == [pieces.encode(t) for t in texts]


def test_dropout_varies_by_seed_and_decodes_to_the_text(model):
    first, again, other = (PieceCodec(model, seed, 0.3) for seed in (1, 1, 2))
    a, b, c = (codec.encode(ODD_TEXTS) for codec in (first, again, other))
    assert all(np.array_equal(x, y) for x, y in zip(a, b))
    assert not all(np.array_equal(x, y) for x, y in zip(a, c))
    for ids in (a, c):
        assert [first.decode(i) for i in ids] == ODD_TEXTS


def test_texts_and_single_parts_agree(model):
    words = ["running", "über", "x一y", "1,000.50", "don't", "▁", "nul\0nul"]
    for dropout in (0, 1):
        codec = PieceCodec(model, 5, dropout)
        for text in (" ".join(words), " ".join(words[:5])):
            assert codec.encode([text])[0].tolist() == [
                i for word in text.split(" ") for i in codec.encode_part(" " + word, 0)]


def merged_step_by_step(codec, part, key):
    """Merge the best pair of neighbours, the leftmost on a tie, unless its turn is skipped, until none is left."""
    pieces, refused, turn = [(i, "▁" if c == " " else c) for i, c in enumerate(part)], set(), 0
    while True:
        pairs = [(codec.rank[a + b], i, n) for n, ((i, a), (_, b)) in enumerate(zip(pieces, pieces[1:]))
                 if a + b in codec.rank and (i, a + b) not in refused]
        if not pairs:
            return [codec.id_of[p] for _, p in pieces]
        _, start, n = min(pairs)
        both = pieces[n][1] + pieces[n + 1][1]
        if codec.skipped(np.array([key], dtype=np.uint64), turn, 1)[0, 0]:
            refused.add((start, both))
        else:
            pieces[n:n + 2] = [(start, both)]
        turn += 1


@pytest.mark.parametrize("dropout", [0.1, 0.5])
def test_merges_are_skipped_by_hash_as_in_a_simple_merge_loop(model, dropout):
    rng = random.Random(3)
    words = "running international the unbelievable aaaaaaaa mississippi misunderstandings of bananas".split()
    codec = PieceCodec(model, 7, dropout)
    for _ in range(60):
        text = " ".join(rng.choices(words, k=rng.randrange(1, 40)))
        parts = (" " + text).split(" ")[1:]
        want = [i for part, key in zip(parts, codec.part_keys(text, 0, len(parts)).tolist())
                for i in merged_step_by_step(codec, " " + part, key)]
        assert codec.encode([text])[0].tolist() == want


@pytest.mark.parametrize("mark", ["", " ▁"])
def test_dropout_splits_a_word_in_several_ways_within_a_text_and_between_texts(model, mark):
    codec = PieceCodec(model, 0, 0.1)
    whole = PieceCodec(model, 0, 0).encode(["running"])[0].tolist()
    assert len(whole) == 1
    assert len({tuple(codec.encode([f"running {i}{mark}"])[0][:2].tolist()) for i in range(200)}) > 2
    assert 0.3 < codec.encode(["running " * 2000 + mark])[0].tolist().count(whole[0]) / 2000 < 0.9


def test_segments_match_brute_force_maximum():
    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, -1.0, 2.0, 3.0]) for _ in range(30)]
        found = segments([(i, s) for i, s in enumerate(scores) if s > 0], -1.0)
        best = max(sum(scores[a:b]) for a in range(30) for b in range(a, 31))
        assert max([s for s, _, _ in found], default=0) == pytest.approx(best)
        assert all(sum(scores[a:b + 1]) == pytest.approx(s) for s, a, b in found)


def test_page_text_keeps_the_article_only():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
        <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
        <article><h1>A &amp; B</h1><p>First   line<br>goes on.<p>Short.<div id="comments"><p>Nice!</p></div></article>
        <footer>&copy; me</footer>"""
    assert page_text(page) == "A & B\nFirst line goes on.\nShort."
    assert page_text(None) == page_text("") == ""


def test_short_blocks_follow_their_neighbours_without_an_article_element():
    long = "This is the text of a page and it goes on for a while, as the text of a page is wont to do in the end."
    links = "".join(f'<li><a href="/{i}">Entry {i}</a></li>' for i in range(5))
    assert page_text(f"<ul>{links}</ul><p>{long}</p><p>Short.</p>") == f"{long}\nShort."


@pytest.mark.parametrize("start, end", [
    ('<div class="content has-sidebar">', "</div>"), ('<article class="post category-social">', "</article>"),
    ('<form action="/page">', "</form>"), ('<div class="widget"><article>', "</article></div>"),
    ('<div class="text-widget">', "</div>"), ('<div class="sponsored">', "</div>")])
def test_marked_wrappers_do_not_hide_the_article(start, end):
    long = "This is the text of a page and it goes on for a while, as the text of a page is wont to do in the end."
    aside = '<div class="share"><p>Share this</p></div><form><label>Your mail</label></form>'
    if "form" in start:
        aside = '<div class="share"><p>Share this</p></div>'
    assert page_text(f"<body>{start}<h1>Title</h1><p>{long}</p>{aside}<p>{long}</p>{end}</body>") == f"Title\n{long}\n{long}"


def test_long_comments_and_notices_stay_out():
    long = "This is the text of a page and it goes on for a while, as the text of a page is wont to do in the end."
    other = '<div class="{}"><article class="comment-body"><p>I think that this is not the way it was and ' + long + "</p></article></div>"
    page = f"<p>{long}</p>" + other.format("comments") + other.format("cookie-notice")
    assert page_text(page) == page_text(f"<article>{page}</article>") == long


@pytest.mark.parametrize("long", [
    "Questa è la pagina di un sito che non ha altro testo, e per questo la storia della città continua qui per molto tempo.",
    "Tämä teksti kertoo kaupungista, jonka vanhat talot seisovat joen rannalla, missä ihmiset kävelevät iltaisin pitkään.",
    "这座城市的老房子沿着河岸排列，人们晚上常常在那里散步。" * 4])
def test_pages_in_other_languages_have_text(long):
    links = "".join(f'<li><a href="/{i}">{i}</a></li>' for i in range(5))
    assert page_text(f"<ul>{links}</ul><p>{long}</p><p>{long}</p>") == f"{long}\n{long}"


@pytest.mark.parametrize("mark", ['div class="notice"', 'div class="sidebar"', 'ul class="menu"', "form",
                                  'div class="popup"', 'div class="toolbar"', 'div class="share"'])
def test_long_marked_parts_go_and_linked_article_text_stays(mark):
    long = "The committee said that it was not the first time and that they are to be heard in this case by the end of May."
    part = f"<{mark}><p>{long}</p></{mark.split()[0]}>"
    article = f'<h2><a href="x">A linked head</a></h2><p>{long}</p>{part}<p>{long}</p><ul><li><a href="y">Linked item</a></ul>'
    assert page_text(f"{part}<article>{article}</article>{part}") == f"A linked head\n{long}\n{long}\nLinked item"
    assert page_text(f"{part}<article><p>Short.</p></article>") == "Short."
    assert page_text(f"{part}<p>{long}</p><p>{long}</p>") == f"{long}\n{long}"


def test_long_pages_and_texts_take_linear_time():
    start = time.perf_counter()
    page_text("<b>x" * 50_000 + "</i>" * 50_000 + "<p>a" * 20_000)
    text = "mail a@b.co and the key abcdef0123456789abcdef0123456789, or Alice Miller. " * 60_000
    assert len(possible_spans(text, certain_spans(text))) == 120_000
    assert time.perf_counter() - start < 60


def test_every_name_of_a_run_is_found():
    # All persons are made up for the test.
    def names(text):
        return [text[a:b] for a, b, kind, _ in possible_spans(text, []) if KINDS[kind] == "name"]

    assert names("Alice Miller Peter Smith Robert Brown") == ["Alice Miller", "Peter Smith", "Robert Brown"]
    assert names("TODAY ALICE MILLER MET PETER SMITH AND MARY ANN JONES") == ["ALICE MILLER", "PETER SMITH", "MARY ANN JONES"]


def plain_certain_spans(text):
    """The four kinds by their plain patterns, searched from left to right."""
    def digits(s):
        return [int(c) for c in s if c.isdigit()]

    def card(s):
        d = digits(s)[::-1]
        return 14 <= len(d) <= 19 and sum(d[::2] + [sum(divmod(2 * x, 10)) for x in d[1::2]]) % 10 == 0

    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", card),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    return sorted((*m.span(), k) for k, (pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text) if holds(m[0]))


def test_certain_spans_equal_those_of_the_plain_patterns():
    rng = random.Random(11)
    bits = ["a", "b.c", "@", ".", "-", " ", "1", "25", "4111 1111 1111 1111", "192.168.0.1", "+49 ", "(30) ", "x@y.zz", "é", "\n", "300"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randrange(1, 14)))
        assert sorted(certain_spans(text), key=lambda s: (s[0], s[1], s[2])) == plain_certain_spans(text), text


def test_certain_spans():
    text = "Write to a@b@c.org or +1 (212) 555-0100, host 10.0.0.300 or 10.0.0.3, card 4111 1111 1111 1111."
    assert [(text[a:b], k) for a, b, k in certain_spans(text)] == [
        ("b@c.org", 0), ("+1 (212) 555-0100", 3), ("10.0.0.3", 1), ("4111 1111 1111 1111", 2)]
    assert mask("hi a@b.org!", certain_spans("hi a@b.org!")) == "hi <email>!"
    assert certain_spans("1" * 50_000 + "a" * 50_000 + "@") == []


def test_reliabilities_follow_the_agreeing_labelers():
    belief = estimate_reliabilities({(2, 2, 2): 90, (1, 1, 1): 90, (2, 2, 1): 10, (1, 1, 2): 10})
    assert belief[2, 2, 1] > 0.5 > belief[1, 1, 2]
