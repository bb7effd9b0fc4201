"""Main text of web pages by two-pass block rules."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.llm.corpus import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
#: Elements that never hold article text.
HIDDEN = frozenset("head title script style noscript template svg math iframe object canvas audio video button "
                   "select textarea nav aside footer menu dialog".split())
#: Words in class, id or role that mark adverts, comments and notices, which often hold running text of their own.
FOREIGN = frozenset("ad ads advert advertisement adverts comment comments consent cookie cookies disqus newsletter promo "
                    "promoted related replies respond sponsor sponsored subscribe".split())
#: Those and the words that mark menus, toolbars and the like.
MARKED = FOREIGN | frozenset("banner breadcrumb breadcrumbs footer masthead menu modal nav navbar navigation notice "
                             "pagination popup share sharing sidebar social toolbar widget".split())
#: Words that make a name say what an element has or is about, as in has-sidebar, comments-open or category-social.
ABOUT = frozenset("has with no without open closed enabled disabled category tag".split())
#: Frequent words of running text in English, French, German, Spanish, Italian, Portuguese, Dutch, Swedish, Danish,
#: Polish, Czech, Turkish, Indonesian, Russian, Ukrainian, Greek and Arabic.
STOP_WORDS = frozenset(
    "the of and to in is that it was for on are as with be at by this from or an have not "
    "le la les des et est une un du que qui dans pour pas sur au avec en il "
    "der die das und ist von den mit zu nicht ein eine auf sich des dem im für als auch "
    "el los las una por con del se su para como más de y lo no es "
    "il di che è per non sono della gli anche o os as um uma não do da em mais "
    "het een van dat niet op te zijn met voor och att det som på är av för inte og til ikke af "
    "w z na i że nie się jest jak v že se je ve bir bu için ile da yang dan ini itu dengan untuk "
    "и в не на что с по как это к і у що та до και το να της του η ο في من على أن إلى".split())

LONG, SOME_STOP_WORDS, MANY_LINKS = 80, 0.1, 0.5


@dataclass(eq=False)
class Part:
    """A form or marked element. ``foreign`` ones are adverts, comments and notices, or stand in one.

    ``size`` is the length of the article text that it seems to hold. Its mark holds, so that it
    is ``closed``, unless that is most of the page's.
    """

    outer: Part | None
    foreign: bool
    in_article: bool
    size: int = 0
    closed: bool = True


@dataclass
class Block:
    """A run of text between block tags. ``inside`` is True in an article, False in a hidden element, else None."""

    inside: bool | None
    part: Part | None
    text: str = ""
    linked: int = 0


class BlockParser(HTMLParser):
    """Splits a page into blocks and notes for each where it stands and how much of it is links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[bool | None, Part | None]]] = []  # elements, and where their text stands
        self.count: Counter[str] = Counter()  # how many of each are open
        self.open_blocks: list[int] = []  # where block elements stand among the open ones
        self.marked: list[Part] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(*(self.open[-1][1] if self.open else (None, None)), text, self.linked))
        self.parts, self.linked = [], 0

    def close_from(self, at: int) -> None:
        self.count.subtract(tag for tag, _ in self.open[at:])
        del self.open[at:]
        while self.open_blocks and self.open_blocks[-1] >= at:
            self.open_blocks.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            # A new block ends an open paragraph with its inline parts, and the body ends the head.
            if self.open_blocks and self.open[self.open_blocks[-1]][0] == "p":
                self.close_from(self.open_blocks[-1])
            if tag == "body":
                self.close_from(0)
        inside, part = self.open[-1][1] if self.open else (None, None)
        names = [set(re.findall("[a-z]+", name)) for k, v in attrs if v and k in ("class", "id", "role")
                 for name in v.lower().split()]
        marks = {w for words in names if not words & ABOUT for w in words & MARKED}
        if inside is not False:
            article = tag in ("article", "main")
            if tag in HIDDEN or tag == "header" and inside is None:
                inside = False
            elif tag == "form" or tag != "body" and marks and not (article and not marks & FOREIGN):
                self.end_block()
                part = Part(part, bool(marks & FOREIGN) or bool(part and part.foreign), bool(inside))
                self.marked.append(part)
            elif article and not inside and not (part and part.foreign):
                part = None  # the page's own article, whatever the elements around it are called
            inside = inside if inside is False else inside or article or None
        if tag not in INLINE:
            self.open_blocks.append(len(self.open))
        self.open.append((tag, (inside, part)))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.count[tag]:
            return
        at = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag)
        outer = self.open[at - 1][1] if at else (None, None)
        if tag not in INLINE or self.open[-1][1] != outer:
            self.end_block()
        self.close_from(at)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.count["a"]:
            self.linked += len("".join(data.split()))


def mostly_links(block: Block) -> bool:
    return block.linked > MANY_LINKS * len(block.text.replace(" ", ""))


def has_stop_words(text: str) -> bool:
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= SOME_STOP_WORDS * len(words)


def running_text(blocks: list[Block]) -> list[bool]:
    """Which blocks are long and have few links and many stop words.

    If no such block of the page has many, its language is not in the list, and length and links decide.
    """
    long = [b.inside is not False and len(b.text) >= LONG and not mostly_links(b) for b in blocks]
    listed = [is_long and has_stop_words(b.text) for b, is_long in zip(blocks, long)]
    return listed if any(listed) else long


def open_main_parts(blocks: list[Block], running: list[bool], marked: list[Part]) -> None:
    """Override the marks of parts that hold most of the page's text, which are wrappers with an unlucky name.

    In a page with an article, no part beside it is one.
    """
    total, article = 0, False
    for block, runs in zip(blocks, running):
        if runs or block.inside:
            total += len(block.text)
            if block.part:
                block.part.size += len(block.text)
        article |= bool(block.inside) and block.part is None
    for part in reversed(marked):
        if part.outer:
            part.outer.size += part.size
    for part in marked:
        part.closed = 2 * part.size <= total or article and not part.in_article or bool(part.outer and part.outer.closed)


def decide(block: Block, running: bool, foreign: bool) -> bool | None:
    """First pass: True for article text, False for the rest, None for a short block without a sign.

    Links speak against a block outside articles only. ``foreign`` also reads adverts, comments and
    notices that hold most of the text.
    """
    if block.inside is False or block.part and (block.part.closed or block.part.foreign and not foreign):
        return False
    if block.inside:
        return True
    if mostly_links(block):
        return False
    return running if len(block.text) >= LONG else None


def inherit(labels: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks take the label of the nearest decided one; text wins a tie, or if none is decided."""
    def distances(row: list[bool | None]) -> list[tuple[int, bool]]:
        far, label, out = len(row) + 1, True, []
        for x in row:
            far, label = (0, x) if x is not None else (far + 1, label)
            out.append((far, not label))
        return out

    before, after = distances(labels), distances(labels[::-1])[::-1]
    return [not min(a, b)[1] for a, b in zip(before, after)]


def page_text(html: str | None) -> str:
    """Article text of a page, one line for each block; empty for a null or empty page or one without article text.

    Adverts, comments and notices are read only where the page has no other text.
    """
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    running = running_text(parser.blocks)
    open_main_parts(parser.blocks, running, parser.marked)
    for foreign in (False, True):
        labels = inherit([decide(b, runs, foreign) for b, runs in zip(parser.blocks, running)])
        if any(labels):
            break
    return "\n".join(b.text for b, kept in zip(parser.blocks, labels) if kept)


def main_text(html: Column) -> Column:
    """Article text of each page."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([page_text(p) for p in pages], dtype=object)

    return extracted(html)


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
