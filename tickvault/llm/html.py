"""Main text of web pages by two passes of block rules.

The first pass classifies each block of text by itself: almost nothing but links makes it boilerplate, enough
length and enough stop words make it content, and short blocks and those with many links stay open. The second pass
gives open blocks the label of the nearest decided block of the same page region. On pages in
languages whose stop words aren't known, length and links decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import map_texts
from tickvault.session import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from has have in is it not of on or that the this to was were will with you
    als auch auf aus bei das dem den der des die ein eine einer für im ist mit nicht sich sie und von werden wie zu
    au aux ce dans de des du elle en est et il la le les ne nous par pas pour qu que qui se sur un une vous
    al como con del el es la las lo los más no para pero por que se su sus un una y
    """.split()
)

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul
    """.split()
)
#: Elements that never hold a page's main text.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form head menu nav select".split())
#: The same, by a word of an element's class, id or role.
BOILERPLATE_NAMES = frozenset(
    """
    ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies disclaimer footer menu modal nav navbar navigation newsletter notice popup promo promotion related
    replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split()
)
CONTENT_TAGS = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

SHORT_BLOCK = 70
#: Above the first share of link text a block is open, and above the second it is links alone.
LINK_DENSITY, MOST_LINKS = 0.3, 0.8
STOP_WORD_DENSITY = 0.15
#: A page with fewer stop words than this is in a language that ``STOP_WORDS`` doesn't cover.
KNOWN_LANGUAGE_DENSITY = 0.05



def markup(attributes: str) -> regex.Pattern:
    """A comment, an element whose content is no text, or a tag with its name and attributes."""
    return regex.compile(
        r"<!--.*?(?:-->|\Z)"
        r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
        rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{attributes})>"
        r"|<[/!?][^>]*>",
        regex.DOTALL | regex.IGNORECASE,
    )


MARKUP = markup(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+")
#: The same without quotes: a tag ends at the next closing bracket.
UNQUOTED_MARKUP = markup(r"[^>]*+")
NAMES = regex.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", regex.IGNORECASE)
NAME_WORD = regex.compile(r"[a-z]+")
WORD = regex.compile(r"\p{L}+")


@dataclass
class Block:
    """A run of text between block elements; ``region`` numbers the article or rest it is in."""

    text: str
    link_chars: int
    region: int
    in_content: bool
    boilerplate: bool
    heading: bool
    listed: bool

    def __post_init__(self) -> None:
        words = WORD.findall(self.text.lower())
        self.words, self.stop_words = len(words), sum(map(STOP_WORDS.__contains__, words))

    def label(self, known_language: bool) -> bool | None:
        """Whether the block is main text, or None if it can't say by itself.

        Links alone are boilerplate outside of articles, and in lists. Stop words count in known languages only.
        """
        only_links = self.link_chars > MOST_LINKS * len(self.text)
        if self.boilerplate or only_links and (self.listed or not self.in_content):
            return False
        if self.heading or len(self.text) < SHORT_BLOCK or self.link_chars > LINK_DENSITY * len(self.text):
            return None
        if not known_language or self.stop_words >= STOP_WORD_DENSITY * self.words > 0:
            return True
        return None if self.in_content else False


def markup_of(html: str) -> Iterator[regex.Match]:
    """Tags, comments and elements without text, in order.

    The time is in proportion to the page's length: no tag is looked for after the last closing bracket, and
    once a tag's quotes swallow the rest of the page, quotes no longer count.
    """
    at, last, pattern = html.find("<"), html.rfind(">"), MARKUP
    while at >= 0:
        match = None
        if at < last or html.startswith("<!--", at):
            match = pattern.match(html, at)
            if match is None and pattern is MARKUP and (match := UNQUOTED_MARKUP.match(html, at)):
                pattern = UNQUOTED_MARKUP
        if match:
            yield match
        at = html.find("<", match.end() if match else at + 1)


def is_boilerplate(tag: str, attributes: str, in_content: bool) -> bool:
    """Whether an element's name or attributes mark it as something around the main text."""
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_content:
        return True
    if tag in ("html", "body", *CONTENT_TAGS) or "=" not in attributes:
        return False
    names = " ".join(map("".join, NAMES.findall(attributes))).lower()
    return not BOILERPLATE_NAMES.isdisjoint(NAME_WORD.findall(names))


def blocks_of(html: str) -> list[Block]:
    """The page's blocks in order, with character references decoded."""
    blocks: list[Block] = []
    pieces: list[str] = []
    open_counts: Counter[str] = Counter()
    # Open elements: name, whether boilerplate, whether main content, region.
    open_tags, regions, linked, in_link, at = [("", False, False, 0)], 0, 0, False, 0

    def close_block() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            _, boilerplate, content, region = open_tags[-1]
            heading = any(name in HEADINGS for name, *_ in open_tags[-3:])
            blocks.append(Block(text, linked, region, content, boilerplate, heading, open_tags[-1][0] == "li"))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(unescape(text))
            linked += len(pieces[-1]) if in_link else 0

    for match in markup_of(html):
        add(html[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "a":
            in_link = not match["end"]
        elif tag == "br":
            pieces.append(" ")
        if tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS:
            close_block()
            in_link = False
        if not tag or tag in VOID_TAGS or match["attributes"].endswith("/"):
            continue
        if match["end"]:
            while open_counts[tag]:
                closed, *_ = open_tags.pop()
                open_counts[closed] -= 1
                if closed == tag:
                    break
        elif tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS:
            if tag == open_tags[-1][0] and tag in ("p", "li", "td", "tr", "dd", "dt"):
                open_tags.pop()  # their end tags may be left out
                open_counts[tag] -= 1
            _, boilerplate, content, region = open_tags[-1]
            boilerplate = boilerplate or is_boilerplate(tag, match["attributes"], content)
            if tag in CONTENT_TAGS:
                regions += 1
                content, region = True, regions
            open_tags.append((tag, boilerplate, content, region))
            open_counts[tag] += 1
    add(html[at:])
    close_block()
    return blocks


def main_text(html: str | None) -> str:
    """The main text's blocks in page order, two line ends between them."""
    blocks = blocks_of(html or "")
    words, stop_words = (sum(getattr(block, c) for block in blocks) for c in ("words", "stop_words"))
    known_language = stop_words >= KNOWN_LANGUAGE_DENSITY * words
    labels = [block.label(known_language) for block in blocks]
    kept = []
    # For each block, the nearest decided one on either side: its distance and label.
    before, after = [None] * len(blocks), [None] * len(blocks)
    for nearest, order in ((before, range(len(blocks))), (after, range(len(blocks) - 1, -1, -1))):
        last: dict[int, int] = {}
        for i in order:
            if labels[i] is not None and not blocks[i].boilerplate:
                last[blocks[i].region] = i
            elif (j := last.get(blocks[i].region)) is not None:
                nearest[i] = abs(i - j), not labels[j]
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            sides = [side for side in (before[i], after[i]) if side]
            # Content wins a tie; a region without a decided block counts by its kind.
            label = not min(sides)[1] if sides else block.in_content
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, carry: Iterable[str] = ("page_id", "url")) -> DataFrame:
    """The columns ``carry`` of each page and ``text``, its main text from the whole ``html``.

    A null or empty page, and one without main text, gives an empty text. Repeated rows stay.
    """

    def extract(rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(html) for html in rows["html"].to_pylist()], pa.string())]

    return map_texts(pages, extract, "text string", carry, ["html"])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
