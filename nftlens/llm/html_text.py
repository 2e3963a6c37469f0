"""Main text of web pages by two passes over their blocks.

The first pass judges each block (a paragraph, heading, list item, ...) alone:
by the element it stands in, by the share of its text in links, by its length
and by how many of its words are stop words.  Blocks too short or too
doubtful to judge are left open.  The second pass gives those the verdict of
the nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from nftlens.session import ship_package

#: Elements that begin and end blocks.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead title tr ul".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas audio video head title".split())
#: Elements of page furniture.
FURNITURE = frozenset("nav footer aside menu dialog button select option textarea label".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class or id that mark page furniture.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|masthead|menu"
    r"|modal|nav\w*|newsletter|pagination|popup|promo\w*|reply|replies|sharing|sidebar"
    r"|sponsor\w*|subscribe|toolbar|widget"
    # These also begin the names of real sections, such as "related-work".
    r"|(?:notice|related|share|social)(?![_-](?!(?:articles?|bar|block|box|buttons?|content|icons?|items?|links?|list"
    r"|media|news|pages|posts?|products|reads?|section|share|sharing|stories|topics|widgets?|wrapper)\b)))"
    r"(?:$|[\s_-]|\d)", re.IGNORECASE)
#: Inside a paragraph, only these marks hide anything.
ADVERT = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsored)(?:$|[\s_-]|\d)", re.IGNORECASE)
#: Styles that keep an element from being shown.
NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

#: A tag that the end of the page cuts off.
CUT_OFF = re.compile(r"<[/!a-zA-Z][^<>]*\Z")

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has he in is it its of on or that the this to was were will with not but they "
    "der die das den dem ein eine und ist in zu von mit auf für nicht im sich auch es an werden aus er hat dass sie "
    "le la les un une des du de et est dans que qui pour pas sur au avec ce il sont plus par ne se "
    "el los las y en que es por con para una del al lo como más pero sus se no su".split())

SENTENCE_END = re.compile(r"[.!?…。！？।؟][\"'”»)\]]*$")

MOST_LINKS = 0.2
SHORT, LONG = 70, 200
FEW_STOPS, MANY_STOPS = 0.10, 0.25

#: A mark on so much of a page's text says nothing there; "comments" alone needs more than "comments-open".
MOST_TEXT, ALL_TEXT = 0.5, 0.9
#: The mark of a form, which some pages put around everything.
FORM = "<form>"


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    furniture: bool = False
    article: bool = False
    marks: frozenset[str] = frozenset()
    text: str = ""


class Blocks(HTMLParser):
    """Collects the blocks of a page in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.block = Block()
        #: Open elements: (tag, hidden, furniture, article, marks).
        self.open: list[tuple[str, bool, bool, bool, frozenset[str]]] = [("", False, False, False, frozenset())]
        self.links = 0

    def cut(self) -> None:
        if self.block.parts:
            self.block.text = " ".join("".join(self.block.parts).split())
            if self.block.text:
                self.blocks.append(self.block)
        _, _, furniture, article, marks = self.open[-1]
        self.block = Block(furniture=furniture, article=article, marks=marks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.block.parts.append(" ")
        if tag in VOID:
            return
        if tag in ("article", "main", "h1"):  # no navigation holds these: its end was forgotten
            navs = [i for i, x in enumerate(self.open) if x[0] == "nav"]
            if navs:
                del self.open[navs[0]:]
        if tag in ("p", "li", "td", "th", "dt", "dd") and self.open[-1][0] == tag:
            self.open.pop()  # these end where the next one starts
        _, hidden, furniture, article, marks = self.open[-1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = hidden or any(k == "hidden" and (v or "").lower() != "until-found"
                               or k == "style" and NOT_SHOWN.search(v or "") for k, v in attrs)
        if tag not in BLOCKS | HIDDEN | FURNITURE:
            self.open.append((tag, hidden or bool(ADVERT.search(names)), furniture, article, marks))
            return
        if tag == "form":
            marks |= {FORM}
        if tag not in ("html", "body") and MARKS.search(names):
            marks |= {name for name in names.lower().split() if MARKS.search(name)}
        page_header = tag == "header" and not article
        inside = tag in ("article", "main")
        self.open.append((tag, hidden or tag in HIDDEN,
                          furniture or tag in FURNITURE or page_header, article or inside, marks))
        if tag in BLOCKS:
            self.links = 0
            self.cut()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break
        if tag in BLOCKS:
            self.links = 0
            self.cut()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.block.parts.append(data)
            if self.links:
                self.block.linked += len(data)


def apply_marks(blocks: list[Block]) -> None:
    """Marks make furniture of what they stand on, but for those on most of the
    page's text: they name a layout or a state, as "no-sidebar" does."""
    texts = [b for b in blocks if not b.furniture]
    texts = [b for b in texts if b.article] or texts
    sizes: Counter[str] = Counter()
    for block in texts:
        for mark in block.marks:
            sizes[mark] += len(block.text) - min(block.linked, len(block.text))
    whole = sum(len(b.text) - min(b.linked, len(b.text)) for b in texts)
    empty = [mark for mark, size in sizes.items()
             if size > whole * (ALL_TEXT if MARKS.fullmatch(mark) else MOST_TEXT)]

    def counts(mark: str) -> bool:
        if mark in empty:
            return False
        for known in empty:  # "x-widget-menu" still says menu where "x-widget" says nothing
            mark = mark.removeprefix(known)
        return mark == FORM or bool(MARKS.search(mark))

    furniture = {mark for block in blocks for mark in block.marks}
    furniture = {mark for mark in furniture if counts(mark)}
    for block in blocks:
        block.furniture = block.furniture or not furniture.isdisjoint(block.marks)


def stop_words(text: str) -> tuple[int, int]:
    """How many words of a text are stop words, and how many there are."""
    words = [w.strip(".,;:!?\"'()").lower() for w in text.split()]
    return sum(w in STOP_WORDS for w in words), len(words)


def known_language(blocks: list[Block]) -> bool:
    """Whether the stop words fit the text of a page."""
    found = [stop_words(b.text) for b in blocks if not b.furniture and len(b.text) >= SHORT]
    return sum(n for n, _ in found) >= FEW_STOPS * sum(n for _, n in found)


def verdict(block: Block, known: bool) -> bool | None:
    """Whether a block alone is main text; None if it can't be told.  Stop words
    count only in a ``known`` language; elsewhere long blocks and sentences are text."""
    size = len(block.text)
    if block.furniture:
        return False
    if block.linked > MOST_LINKS * size and not (block.article and size > LONG):
        return False if size >= SHORT or not block.article else None
    if size < SHORT:
        return None
    if block.article:
        return True
    if not known:
        return True if size >= LONG or SENTENCE_END.search(block.text) else None
    stops, n = stop_words(block.text)
    if stops >= MANY_STOPS * n:
        return True
    return False if stops < FEW_STOPS * n and size >= LONG else None


def main_text(html: str) -> str:
    """Main text of a page: its blocks joined by spaces."""
    parser = Blocks()
    parser.feed(CUT_OFF.sub("", html))
    parser.close()
    parser.cut()
    blocks = parser.blocks
    apply_marks(blocks)
    known = all(b.article or b.furniture for b in blocks) or known_language(blocks)
    first = [verdict(b, known) for b in blocks]
    before, last = [], None
    for v in first:
        last = v if v is not None else last
        before.append(last)
    after, last = [], None
    for v in reversed(first):
        last = v if v is not None else last
        after.append(last)
    kept = []
    for block, own, left, right in zip(blocks, first, before, reversed(after)):
        if own is None:
            # Between two different neighbours, the element decides.
            own = left if left == right else block.article or None in (left, right) and bool(left or right)
            own = own if own is not None else True
            own = own or block.article and not block.linked
        if own:
            kept.append(block.text)
    return " ".join(kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` (its code points) for
    every row of ``pages``.

    Character references are decoded, white space in a block becomes one
    space, and blocks are joined in order by one space.  A null or empty page,
    or one without main text, gives an empty text; repeated rows and repeated
    or null ids are read row by row; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    narrow = pages.select(id_col, url_col, html_col)
    schema = T.StructType([*narrow.schema[:2], T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return narrow.mapInArrow(extract, schema)
