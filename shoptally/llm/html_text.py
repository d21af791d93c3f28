"""Main text of web pages by rules on their blocks, in two passes.

A page is cut into blocks at its block elements.  Blocks of menus, headers,
footers, sidebars, notices, adverts, forms and comments leave by the element
that holds them.  Missing end tags are filled in as browsers do, and a broken
page takes no longer than a sound one.  The first pass judges the rest by length, by the share of
their words that are links and by the share that are stop words.  Short blocks
and those that these rules can't tell, such as headlines and tables, take the
verdict of the nearest block that has one in the second.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoptally.llm.shipping import ship_package

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his if in is it its not of on or she that the their they this
to was we were which will with you
aber als am an auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat im in ist mit
nach nicht noch oder sich sie sind so über um und uns von vor war wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu
que qui sa se ses son sont sur un une vous
al como con de del el ella en entre es esta este la las lo los más me mi muy no nos o para pero por que se ser si sin
sobre su sus también un una y ya
""".split())

# Elements that end a block of text, and those whose content isn't shown as text: with markup inside, or without.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot
th thead tr ul
""".split())
HIDDEN = frozenset("button canvas noscript object select svg template".split())
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements that end when the next of their group begins, and those that hold the group.
ITEMS = {"li": "li", "dt": "dd", "dd": "dd", "td": "td", "th": "td", "tr": "tr", "thead": "tbody", "tbody": "tbody",
         "tfoot": "tbody"}
HOLDERS = {"ul": ("li",), "ol": ("li",), "menu": ("li",), "dl": ("dd",), "table": ("td", "tr", "tbody")}

# Elements that hold something else than the article, by name, or by a part of a class, id or role.
OUTSIDE = frozenset("nav header footer aside form menu dialog fieldset".split())
OUTSIDE_NAMES = re.compile(
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|form|header|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|reply|replies|search|share|"
    r"sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)")
STATES = frozenset("has is no with without".split())  # "has-sidebar" says what an element holds, not what it is
MOST_OF_PAGE = 0.9  # an element with so much of a page's text is a wrapper, whatever its class

_MARKUP = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|(!--)|[!?])")
_VALUE_OR_END = re.compile(r"=\s*([\"'])|>")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LINK = re.compile(r"\bhref\s*=", re.I)
_EDGES = re.compile(r"^\W+|\W+$")


class Tag(NamedTuple):
    before: str  # the text since the last tag
    name: str  # in small letters; empty for a comment or the like, and at the end
    closing: bool = False
    attributes: str = ""


def tags(page: str) -> Iterator[Tag]:
    """The page's tags with the text before each, without comments, scripts and the like.

    Each character is looked at a fixed number of times, however broken the page
    is: what was once sought in vain is not sought again.
    """
    missing: set[str] = set()
    in_small_letters = None

    def find(text: str, at: int, within: str) -> int:
        found = -1 if text in missing else within.find(text, at)
        if found < 0:
            missing.add(text)
        return found

    def tag_end(at: int) -> int:
        """Where the tag's > is: not in a quoted value, unless a quote was left open."""
        inside = at
        while "open quote" not in missing and (found := _VALUE_OR_END.search(page, inside)):
            if not found[1]:
                return found.start()
            inside = page.find(found[1], found.end()) + 1
            if not inside:
                missing.add("open quote")
        return find(">", at, page)

    at = 0
    while found := _MARKUP.search(page, at):
        before, start = page[at:found.start()], found.end()
        if found[3]:
            end = find("-->", start, page)
            at = end + 3 if end >= 0 else find(">", start, page) + 1 or len(page)
            yield Tag(before, "")
            continue
        end = tag_end(start)
        if end < 0:
            break  # no tag ends any more: the rest is text
        at, name = end + 1, (found[2] or "").lower()
        attributes = page[start:end]
        if name in RAW and not found[1]:
            if in_small_letters is None:  # only ASCII letters, so that places stay the same
                in_small_letters = page.translate(_SMALL)
            end = find(f"</{name}", at, in_small_letters)
            at = end if end >= 0 else len(page) if name in ("script", "style") else at
            yield Tag(before, "")
        elif name not in RAW:
            yield Tag(before, name, bool(found[1]), attributes)
        else:
            yield Tag(before, "")
    yield Tag(page[at:], "")


_SMALL = {i: i + 32 for i in range(65, 91)}


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links


class Element(NamedTuple):
    name: str
    kind: str  # "outside" the article, "hidden", "named" after what is outside, or ""
    first: int  # the number of blocks before it


class Walk:
    """Gathers the blocks of a page, tag by tag."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = 0
        self.open: list[Element] = []
        self.counts: Counter[str] = Counter()  # open elements by name and by kind
        self.items = {group: [None] for group in ITEMS.values()}  # per holder, the place of its open item
        self.named: list[tuple[int, int]] = []
        self.link: tuple[int, bool] | None = None  # how many elements were open before it, and whether a paragraph was
        self.paragraph = False

    def take(self, text: str) -> None:
        if text and not self.counts["kind hidden"]:
            self.text.append(text)
            self.linked += len(text.strip()) * (self.link is not None)

    def end_block(self) -> None:
        joined = " ".join(html.unescape("".join(self.text)).split())
        if joined and not self.counts["kind outside"]:
            self.blocks.append(Block(joined, self.linked))
        self.text.clear()
        self.linked = 0

    def close(self, depth: int) -> None:
        """Close all elements but the first ``depth``."""
        while len(self.open) > depth:
            name, kind, first = self.open.pop()
            self.counts[name] -= 1
            self.counts[f"kind {kind}"] -= 1
            if kind == "named":
                self.named.append((first, len(self.blocks)))
            for group in HOLDERS.get(name, ()):
                self.items[group].pop()
            if name in ITEMS:
                self.items[ITEMS[name]][-1] = None
        if self.link and self.link[0] > depth:
            self.link = None

    def kind(self, name: str, attributes: str) -> str:
        if name in HIDDEN:
            return "hidden"
        if name in OUTSIDE and not (name == "header" and self.counts["article"] + self.counts["main"]):
            return "outside"
        if name not in ("html", "body", "article", "main"):
            for found in _NAMED.findall(attributes):
                for word in "".join(found).lower().split():
                    parts = re.split("[^a-z]+", word)
                    if parts[0] not in STATES and any(OUTSIDE_NAMES.fullmatch(x) for x in parts):
                        return "named"
        return ""

    def read(self, tag: Tag) -> None:
        self.take(tag.before)
        name = tag.name
        if name == "a":
            self.link = (len(self.open), self.paragraph) if not tag.closing and _LINK.search(tag.attributes) else None
        elif name in ("", "br"):
            self.take(" ")
        elif name in HIDDEN or name in BLOCKS:
            if name in BLOCKS and not self.counts["kind hidden"]:
                self.end_block()
                if name == "p" and self.link and self.link[1]:
                    self.link = None  # it was left open in the paragraph before
                self.paragraph = name == "p" and not tag.closing
            if tag.closing:
                if self.counts[name]:
                    while self.open[-1].name != name:
                        self.close(len(self.open) - 1)
                    self.close(len(self.open) - 1)
            elif name not in VOID and name != "p" and not (name in HIDDEN and tag.attributes.endswith("/")):
                if name in ITEMS and self.items[ITEMS[name]][-1] is not None:
                    self.close(self.items[ITEMS[name]][-1])
                kind = self.kind(name, tag.attributes)
                if name in ITEMS:
                    self.items[ITEMS[name]][-1] = len(self.open)
                for group in HOLDERS.get(name, ()):
                    self.items[group].append(None)
                self.open.append(Element(name, kind, len(self.blocks)))
                self.counts[name] += 1
                self.counts[f"kind {kind}"] += 1


def page_blocks(page: str) -> list[Block]:
    """The page's blocks outside menus and the like, in order, without markup."""
    walk = Walk()
    for tag in tags(page):
        walk.read(tag)
    walk.end_block()
    walk.close(0)
    before = list(accumulate((len(x.text) for x in walk.blocks), initial=0))
    outside = [0] * (len(walk.blocks) + 1)
    for first, last in walk.named:
        if before[last] - before[first] < MOST_OF_PAGE * before[-1]:
            outside[first] += 1
            outside[last] -= 1
    return [block for block, out in zip(walk.blocks, accumulate(outside)) if not out]


def main_text(page: str | None, short: int = 70, most_linked: float = 0.5, least_stops: float = 0.12) -> str:
    """The page's main text, its blocks joined by an empty line."""
    blocks = page_blocks(page or "")
    verdicts: list[bool | None] = []
    for block in blocks:
        found = [_EDGES.sub("", word).lower() for word in block.text.split()]
        if block.linked > most_linked * len(block.text):
            verdicts.append(False)
        elif len(block.text) >= short and sum(word in STOP_WORDS for word in found) >= least_stops * len(found):
            verdicts.append(True)
        else:
            verdicts.append(None)
    decided = [i for i, verdict in enumerate(verdicts) if verdict is not None]
    kept, after = [], 0
    for i, block in enumerate(blocks):
        while after < len(decided) and decided[after] < i:
            after += 1
        near = decided[max(after - 1, 0):after + 1]
        # Of two at the same distance the one that is main text counts; without any, the block stays.
        nearest = min(near, key=lambda j: (abs(j - i), not verdicts[j]), default=None)
        if nearest is None or verdicts[nearest]:
            kept.append(block.text)
    return "\n\n".join(kept)


def _extracted(batches):
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()),
                                          pa.array([len(x) for x in texts], pa.int64())], ["row", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and ``n_chars``, its length in code points.

    A null or empty page has an empty text.  Other columns stay as they are, but
    for former ones named ``text`` and ``n_chars``; one row comes out for each.
    """
    ship_package(pages.sparkSession)
    others = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    row = F.struct(*others) if others else F.struct(F.lit(0).alias("none"))
    pages = pages.select(row.alias("row"), F.col("html").cast("string"))
    kept = pages.schema["row"].dataType.simpleString()
    return (pages.mapInArrow(_extracted, f"row {kept}, text string, n_chars long")
            .select(*(F.col("row").getField(c).alias(c) for c in others), "text", "n_chars"))
