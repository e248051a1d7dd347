"""The main text of web pages.

The standard library's parser streams a page's tags and texts, from which text blocks are made. Each block's ratio of
text to tags is smoothed over its neighbours with a Gaussian; blocks above a threshold form the content regions. A region's
container keeps its blocks, so a one-word paragraph survives between long ones, but not menus: blocks of links in a row where
the smoothed ratio is low. Where articles hold most of the text, text beside them is another story. Menus, notices, adverts,
forms, reader comments and the like are also left out by their tags, roles or class names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements without main text.
APART = frozenset("head title nav header footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu".split())
#: Elements that begin a new block.
BLOCKS = frozenset(
    "address article blockquote body center dd details dialog div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
) | APART
#: Elements that hold blocks of one kind.
CONTAINERS = frozenset("article body div main section td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing: those that a start tag ends, and those it doesn't look beyond.
_LIST = BLOCKS - frozenset("p div address li dd dt".split())
ENDED_BY = {
    "li": (frozenset(["li"]), _LIST),
    "dd": (frozenset(["dd", "dt"]), _LIST),
    "dt": (frozenset(["dd", "dt"]), _LIST),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "th": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "option": (frozenset(["option"]), BLOCKS),
}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main "
    "menu nav ol p pre section summary table ul".split()
)
#: Whole class names, ids and roles that mark an element as something else than main text. Parts of longer names don't count,
#: as "related-work" or "side-effects" name main text, but for names of a kind of block, such as "cookie-notice".
OTHER_TEXT = re.compile(
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|menu|nav\w*|breadcrumbs?|header|footer|notice|cookies?|consent|alert|"
    r"comments?|replies|disqus|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|popup|modal|widget|complementary|contentinfo|"
    r"(?:cookies?|consent|privacy)[_-](?:notice|banner|consent|bar|popup)|(?:site|page|main|top|left|right)[_-](?:header|footer|nav|navigation|menu|sidebar)|"
    r"(?:ads?|advert|sponsor|promo)[_-](?:banner|box|container|slot|unit|wrapper)|(?:share|social)[_-](?:buttons?|links|bar)|"
    r"(?!has|with|no|show|hide)[a-z]+[_-](?:ads?|comments?)|(?:related|recommended)[_-](?:posts|articles|links|stories)|comments?[_-](?:list|section|area|form)|newsletter[_-](?:signup|form|box))[_-]?\d*",
    re.IGNORECASE,
)
#: The same for an article, whose other names may be its topics.
OTHER_ARTICLE = re.compile(r"(?:(?!has|with|no|show|hide)[a-z]+[_-])?(?:ads?|comments?)|advert\w*|sponsor\w*|reply|related|teaser", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Standard deviation of the Gaussian, in blocks.
SPREAD = 1.0


@dataclass
class Block:
    text: str
    tags: int
    container: int
    #: Characters of links, and whether the block is in an article or main element.
    linked: int
    inside: bool


class BlockParser(HTMLParser):
    """Collects a page's blocks outside elements that never hold main text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int]] = []  # tag, whether text is left out inside, container
        self.depth: dict[str, int] = {}
        self.texts: list[str] = []
        self.tags = self.containers = self.linked = 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self.texts).split()):
            inside = bool(self.depth.get("article") or self.depth.get("main"))
            self.blocks.append(Block(text, max(1, self.tags), self.open[-1][2] if self.open else 0, self.linked, inside))
        self.texts, self.tags, self.linked = [], 0, 0

    def _close(self, tag: str) -> None:
        while self.open:
            last = self.open.pop()[0]
            self.depth[last] -= 1
            if last == tag:
                return

    def _end_open(self, ended: frozenset[str], limits: frozenset[str]) -> None:
        """End the innermost of some elements, and what is open inside it, unless a limit is in between."""
        for tag, _, _ in reversed(self.open):
            if tag in ended:
                self._close(tag)
                return
            if tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
        self.tags += 1
        if tag in ENDED_BY:
            self._end_open(*ENDED_BY[tag])
        if tag in ENDS_PARAGRAPH:
            self._end_open(frozenset(["p"]), BLOCKS)
        if tag in VOID:
            if tag == "br":
                self.texts.append(" ")
            return
        _, out, container = self.open[-1] if self.open else ("", False, 0)
        names = [n for k, v in attrs if v and k in ("class", "id", "role") for n in v.split()]
        # A heading group inside an article belongs to it.
        apart = tag in APART and not (tag == "header" and self.depth.get("article"))
        judged = tag not in ("html", "body", "main") and not (tag in HEADINGS and self.depth.get("article"))
        out = out or apart or (judged and any((OTHER_ARTICLE if tag == "article" else OTHER_TEXT).fullmatch(n) for n in names))
        if tag in CONTAINERS and not self.depth.get("article") and not self.depth.get("main"):
            self.containers += 1
            container = self.containers
        self.open.append((tag, out, container))
        self.depth[tag] = self.depth.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if self.depth.get(tag):
            self._close(tag)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Take ``<![...>`` for a comment, as browsers do; the standard parser gives up on malformed ones."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][1]:
            self.texts.append(data)
            if self.depth.get("a"):
                self.linked += len(data.strip())

    def finish(self) -> list[Block]:
        self.close()
        self._end_block()
        return self.blocks


def smoothed_ratios(blocks: list[Block]) -> tuple[np.ndarray, np.ndarray]:
    """Each block's ratio of text to tags, as it is and smoothed over its neighbours."""
    ratios = np.array([len(b.text) / b.tags for b in blocks])
    reach = int(3 * SPREAD)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    # At the ends, the weights of the neighbours that exist count.
    return ratios, np.convolve(ratios, kernel)[reach:-reach] / np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]


def content_containers(blocks: list[Block], ratios: np.ndarray, smooth: np.ndarray, threshold: float) -> set[int]:
    """The containers with a block whose ratio of text to tags reaches the threshold, both its own and the smoothed one.

    Where no article or main element holds the text, the smoothed ratio alone decides, and all between two such blocks
    belongs to them, but for containers that are mostly links.
    """
    # A menu doesn't become content by standing next to it.
    kept = {b.container for b, s in zip(blocks, np.minimum(ratios, smooth), strict=True) if s >= threshold}
    if any(b.inside for b in blocks):
        return kept
    sizes, linked = Counter(), Counter()
    for b in blocks:
        sizes[b.container] += len(b.text)
        linked[b.container] += b.linked
    texts = [k for k, b in enumerate(blocks) if smooth[k] >= threshold and 2 * linked[b.container] <= sizes[b.container]]
    if not texts:
        return kept
    return {b.container for b in blocks[texts[0] : texts[-1] + 1] if 2 * linked[b.container] <= sizes[b.container]}


def content_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the content regions, without menus in them and stories beside them."""
    ratios, smooth = smoothed_ratios(blocks)
    threshold = min(smooth.std(), np.minimum(ratios, smooth).max())
    containers = content_containers(blocks, ratios, smooth, threshold)
    links = [2 * b.linked > len(b.text) and s < threshold for b, s in zip(blocks, smooth, strict=True)]
    # A single link may be a heading or a source.
    menu = [own and (before or after) for before, own, after in zip([False, *links], links, [*links[1:], False], strict=False)]
    kept = [b for b, m in zip(blocks, menu, strict=True) if b.container in containers and not m]
    inside = [b for b in kept if b.inside]
    return inside if 2 * sum(len(b.text) for b in inside) >= sum(len(b.text) for b in kept) else kept


def main_text(html: str | None) -> str:
    """A page's main text: its blocks in page order, two line ends between them; empty if there is none."""
    parser = BlockParser()
    parser.feed(html or "")
    blocks = parser.finish()
    return "\n\n".join(b.text for b in content_blocks(blocks)) if blocks else ""


def with_main_text(pages: DataFrame, html: str = "html", to: str = "text") -> DataFrame:
    """Replace column ``html`` by ``to``, the main text of each page. Null and empty pages have an empty text.

    A column already named ``to`` is replaced; repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in (html, to)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("__html")]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, to])

    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField(to, T.StringType())])
    return pages.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{html}`").alias("__html")).mapInArrow(run, schema)
