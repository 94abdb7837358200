"""Main text of web pages by tag-path ratios.

Text length, punctuation and linked text are summed per root-to-leaf tag path
of a page.  Long, punctuated text marks content; the ratios are smoothed over
neighbouring paths and fused into one score, and the paths above a threshold
show where the article is.  Elements that pages name as menus, footers, notices,
adverts, forms or comments do not count, with two exceptions: a name that may as
well tell a topic is overruled by text like the article's, and any name where
nearly all text of the page is in its element, which then frames the article.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

# Elements that hold no article text.
HIDDEN = set(
    "head script style noscript template nav footer aside button select textarea "
    "iframe object svg canvas audio video dialog menu".split()
)
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text flows on in the block around them.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var ruby rt rp".split()
)
# Opening one of these ends an open one of the listed kind.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
LISTS = {"ul", "ol", "dl", "table"}
# Words in class, id or role that name something beside the article.
BESIDE = set(
    "nav navbar navigation menu breadcrumb breadcrumbs footer sidebar aside complementary notice "
    "notices cookie cookies consent gdpr banner alert popup modal ad ads advert adverts "
    "advertisement advertising sponsor sponsored promo promotion form search login signup subscribe "
    "newsletter comment comments reply replies respond disqus share sharing social related "
    "recommended pagination pager contentinfo".split()
)
# Those of them that also occur in topics, such as "social-history" or "search-engines".
TOPICAL = set(
    "menu notice notices cookie cookies consent banner alert ad ads advertising promotion form "
    "search reply replies share sharing social related recommended".split()
)
# Words that say nothing about a topic, so that "social-links" names links for sharing.
PLAIN = set(
    "area bar block body bottom box btn button buttons card center col column container content "
    "footer global header icon icons id inner item items left link links list main message outer "
    "page panel post posts primary right row secondary section site text title top widget wrap "
    "wrapper".split()
)
SITE_HEADER = {"header", "masthead", "topbar"}
ARTICLE = {"article", "main"}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
WHITE = re.compile(r"\s+")
WORDS = re.compile(r"[a-z]+")
# Names that say what an element has or lacks, not what it is.
HAS = re.compile(r"\b(?:has|with|no|without)[-_]+[a-z]+")
# Share of the best path's score that marks content outside the article element.
THRESHOLD = 0.25


def _named_beside(named: str, in_article: bool) -> tuple[bool, bool]:
    """Whether names put an element beside the article, and whether they may tell a topic."""
    beside = certain = False
    if not named:
        return beside, certain
    for name in HAS.sub(" ", named.lower()).split():
        words = set(WORDS.findall(name))
        found = words & BESIDE or (words & SITE_HEADER if not in_article else set())
        beside |= bool(found)
        certain |= bool(found) and (bool(found - TOPICAL) or words <= BESIDE | PLAIN)
    return beside, beside and not certain


class Path(NamedTuple):
    """A root-to-leaf path of tags and names, known by the number of the path before its last step."""

    parent: int
    in_article: bool


class Frame(NamedTuple):
    """An element named as something beside the article, and the frame around it."""

    parent: int
    topical: bool


class Block(NamedTuple):
    path: int
    frame: int
    text: str
    linked: int
    marks: int


class Element(NamedTuple):
    """An open element."""

    tag: str
    path: int
    frame: int
    hidden: bool
    # Place in the open elements of the nearest list, list item or table part.
    scope: int


OUTSIDE = Element("", -1, -1, False, -1)


class _Blocks(HTMLParser):
    """Collects the blocks that may be content, with their paths and frames.

    Paths and frames refer to the one around them by number, -1 for none, so a
    deeply nested page takes no more room than its elements.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.n_open: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.paths: list[Path] = []
        self.numbers: dict[tuple[int, str], int] = {}
        self.frames: list[Frame] = []
        self.parts: list[str] = []
        self.links = self.linked = 0

    def inner(self) -> Element:
        return self.open[-1] if self.open else OUTSIDE

    def end_block(self) -> None:
        text = WHITE.sub(" ", "".join(self.parts)).strip()
        if text:
            around = self.inner()
            path = around.path if self.open else self.path_of(-1, "", "")
            marks = len(PUNCTUATION.findall(text))
            self.blocks.append(Block(path, around.frame, text, self.linked, marks))
        self.parts, self.linked = [], 0

    def path_of(self, parent: int, tag: str, named: str) -> int:
        number = self.numbers.setdefault((parent, f"{tag}.{named}"), len(self.paths))
        if number == len(self.paths):
            within = parent >= 0 and self.paths[parent].in_article
            self.paths.append(Path(parent, within or tag in ARTICLE))
        return number

    def close_from(self, place: int) -> None:
        self.n_open.subtract(e.tag for e in self.open[place:])
        del self.open[place:]

    def close_ended(self, tag: str) -> None:
        """Close what the start of ``tag`` ends: a paragraph, or items of the same list."""
        if self.open and self.open[-1].tag == "p":
            self.close_from(len(self.open) - 1)
        ends = ENDS.get(tag, ())
        place = self.inner().scope if ends else -1
        while place >= 0 and self.open[place].tag not in LISTS:
            outer = self.open[place - 1].scope if place else -1
            if self.open[place].tag in ends:
                self.close_from(place)
            place = outer

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if tag in INLINE or tag in VOID:
            self.links += tag == "a"
            if tag in ("br", "hr", "img"):
                self.parts.append(" ")
            if tag in VOID or tag == "a" or not _named_beside(named, True)[0]:
                return
        self.end_block()
        self.links = 0
        self.close_ended(tag)
        around = self.inner()
        path = self.path_of(around.path, tag, named)
        in_article = self.paths[path].in_article
        hidden = around.hidden or tag in HIDDEN or tag == "header" and not in_article
        frame = around.frame
        if not hidden and tag not in ("html", "body", "main"):
            beside, topical = _named_beside(named, in_article)
            if tag == "form" or beside and not (tag == "article" and topical):
                self.frames.append(Frame(frame, topical and tag != "form"))
                frame = len(self.frames) - 1
        scope = len(self.open) if tag in ENDS or tag in LISTS else around.scope
        self.open.append(Element(tag, path, frame, hidden, scope))
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.n_open[tag] > 0:
            self.end_block()
            self.close_from(next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k].tag == tag))

    def handle_data(self, data: str) -> None:
        if not self.inner().hidden:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.links else 0


class Ratio(NamedTuple):
    """Unlinked characters, punctuation marks and number of some blocks."""

    length: int = 0
    marks: int = 0
    blocks: int = 0

    def with_block(self, block: Block) -> Ratio:
        unlinked = max(0, len(block.text) - 2 * block.linked)
        return Ratio(self.length + unlinked, self.marks + block.marks, self.blocks + 1)

    def plus(self, other: Ratio) -> Ratio:
        return Ratio(*(a + b for a, b in zip(self, other)))

    def score(self) -> float:
        """Text length times punctuation, per block."""
        return self.length * (1 + self.marks / self.blocks) / self.blocks if self.blocks else 0.0


def _without_frames(page: _Blocks) -> list[Block]:
    """The blocks outside elements that are named as beside the article.

    A name is overruled where its element has nearly all unlinked text of the page and
    no article element is left outside, or where the name may tell a topic and the
    text in it is like that outside.
    """
    own = [Ratio() for _ in range(len(page.frames) + 1)]  # the last is the text in no frame
    has_article = [False] * len(own)
    for block in page.blocks:
        own[block.frame] = own[block.frame].with_block(block)
        has_article[block.frame] |= page.paths[block.path].in_article
    within = own[:-1]
    inner: list[list[int]] = [[] for _ in own]
    for k in range(len(page.frames) - 1, -1, -1):
        parent = page.frames[k].parent
        inner[parent].append(k)
        if parent >= 0:
            within[parent] = within[parent].plus(within[k])
    kept, outside, article = {-1}, own[-1], has_article[-1]
    largest_first = [(-within[k].length, k) for k in inner[-1]]
    heapq.heapify(largest_first)
    while largest_first:
        size, k = heapq.heappop(largest_first)
        frames_all = not article and outside.length < THRESHOLD * -size
        like_text = page.frames[k].topical and within[k].score() >= THRESHOLD * outside.score() > 0
        if frames_all or like_text:
            kept.add(k)
            outside, article = outside.plus(own[k]), article or has_article[k]
            for child in inner[k]:
                heapq.heappush(largest_first, (-within[child].length, child))
    return [block for block in page.blocks if block.frame in kept]


def path_scores(blocks: list[Block]) -> dict[int, float]:
    """Fused ratio of each path: smoothed text length times smoothed punctuation, per block."""
    sums: dict[int, Ratio] = {}
    for block in blocks:
        sums[block.path] = sums.get(block.path, Ratio()).with_block(block)

    def smooth(values: list[float]) -> list[float]:
        around = [values[0], *values, values[-1]]
        return [(a + 4 * b + c) / 6 for a, b, c in zip(around, around[1:], around[2:])]

    lengths = smooth([r.length / r.blocks for r in sums.values()])
    marks = smooth([r.marks / r.blocks for r in sums.values()])
    return {path: n * (1 + m) for path, n, m in zip(sums, lengths, marks)}


def _article_home(paths: list[Path], best: int) -> int:
    """The outermost article element around a path, or else the path's parent."""
    home = best
    while paths[home].in_article and paths[home].parent >= 0 and paths[paths[home].parent].in_article:
        home = paths[home].parent
    return home if paths[home].in_article else max(paths[best].parent, -1)


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if there is none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = _without_frames(page)
    if not blocks:
        return ""
    scores = path_scores(blocks)
    best = max(scores, key=scores.__getitem__)
    home = _article_home(page.paths, best)
    named = page.paths[best].in_article
    at_home: list[bool] = []
    for number, path in enumerate(page.paths):  # a path's parent has a smaller number
        at_home.append(home in (number, -1) or path.parent >= 0 and at_home[path.parent])
    linked: Counter[int] = Counter()
    for block in blocks:
        linked[block.path] += 2 * block.linked - len(block.text)
    return "\n".join(
        block.text
        for block in blocks
        if at_home[block.path]
        and (named or linked[block.path] <= 0)
        or not named
        and scores[block.path] >= THRESHOLD * scores[best]
    )


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per page its id, url, main ``text`` and the text's length ``n_chars``.

    A null or empty page gives an empty text.  Character references are decoded,
    white space inside a block becomes one blank, and blocks are joined by line
    breaks in page order.  Repeated rows stay repeated; other columns are ignored.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    rows = pages.select(id_col, url_col, pages[html_col].alias("html"))
    kinds = dict(rows.dtypes)
    schema = f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string, n_chars long"
    return rows.mapInPandas(extract, schema)
