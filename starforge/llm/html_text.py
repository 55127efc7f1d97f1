"""Main text of web pages, by scoring the element tree.

Every block with text of its own passes points for length and commas to its ancestors, half as many at each
step up, discounted by the share of its text inside links.  An article element around the best container is kept with
the siblings that score well enough; without one, all that lies beside the best container is kept except lists of links,
and the headings above it.  Navigation, notices, adverts, forms and comments are left out before.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starforge.llm.words import slices
from starforge.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
SKIPPED = frozenset("head script style template noscript iframe object svg canvas nav header footer aside form button select textarea dialog".split())
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
SKIPPED_NAMES = frozenset(
    """ad ads adbox advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies respond share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split())
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
#: Words that leave the meaning of a name as it is: "main-menu" is a menu, but "with-sidebar" is no sidebar.
PLAIN_NAMES = frozenset(
    """area bar block bottom box buttons container content form global inner items left links list main outer page post posts primary right
    secondary section signup site slot top wrap wrapper""".split())
#: Words that say what an element is whatever stands beside them, as in "user-comments" or "ad-300x250" ...
TELLING_NAMES = frozenset("ad ads advert advertisement advertising comment comments consent cookie cookies newsletter popup promo sidebar sponsored".split())
#: ... unless one of these tells that the element only has or lacks such a part.
RELATION_NAMES = frozenset("and closed count enabled free has hide layout no off on open status with without".split())
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIBLING_SHARE = 0.2
LEVELS = 4


class Node:
    """An element: its children are texts and elements, in page order."""

    __slots__ = ("tag", "parent", "block", "children", "skipped", "names", "around_article", "size", "score")

    def __init__(self, tag: str, parent: Node | None, skipped: bool):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        #: The nearest element, itself included, that is not part of a line of text.
        self.block: Node = parent.block if parent is not None and tag in INLINE else self
        self.around_article, self.size = False, 0
        self.children: list[Node | str] = []
        self.names: frozenset[str] = frozenset()
        self.score = 0.0


class TreeBuilder(HTMLParser):
    """Builds the tree, closing what the page leaves open; character references are decoded."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("html", None, False)
        self.named: list[Node] = []
        self.open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self.leave("p", ENDS_PARAGRAPH - {"p"})
        elif tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self.leave(tag, frozenset(("ul", "ol", "dl", "table")))
        if tag in ("html", "body"):
            return
        child = Node(tag, self.node, self.node.skipped or tag in SKIPPED or hidden(attrs))
        if not child.skipped and (names := names_beside(attrs)):
            child.names = names
            self.named.append(child)
        self.node.children.append(child)
        if tag in ARTICLES and not child.skipped:
            outer = self.node
            while outer is not None and not outer.around_article:
                outer.around_article, outer = True, outer.parent
        if tag not in VOID:
            self.node = child
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.leave(tag, frozenset())

    def leave(self, tag: str, barriers: frozenset[str]) -> None:
        """Leave the nearest open ``tag``, unless a barrier element lies between."""
        node = self.node
        while self.open[tag] and node.parent is not None and node.tag not in barriers:
            if node.tag == tag:
                while self.node is not node.parent:
                    self.open[self.node.tag] -= 1
                    self.node = self.node.parent
                return
            node = node.parent

    def handle_data(self, data: str) -> None:
        self.node.children.append(data)


def hidden(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's attributes mark it as hidden or as something beside the article."""
    for name, value in attrs:
        value = (value or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in SKIPPED_ROLES:
            return True
        if name == "style" and "display:none" in value.replace(" ", ""):
            return True
    return False


def names_beside(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """The names on the lists that a class name or id of an element stands for; longer names with a telling word count as a whole."""
    found: set[str] = set()
    for name, value in attrs:
        if name in ("class", "id") and value:
            for whole in value.lower().split():
                pieces = set(re.findall("[a-z0-9]+", whole))
                if pieces <= SKIPPED_NAMES | PLAIN_NAMES:
                    found |= pieces & SKIPPED_NAMES
                elif pieces & TELLING_NAMES and not pieces & RELATION_NAMES:
                    found.add(whole)
    return frozenset(found)


def text_size(top: Node) -> tuple[int, int]:
    """Characters of the kept text below an element, and how many of them lie in links."""
    sizes = [(len(item), linked) for item, _, linked in walk(top) if isinstance(item, str) and not item.isspace()]
    return sum(size for size, _ in sizes), sum(size for size, linked in sizes if linked)


def skip_named(root: Node, named: list[Node]) -> None:
    """Skip elements by name, but go into one that the article itself lies in.

    That is one around the page's only article element or, where no text but headings and links lies outside such
    elements, the one with the most text.  Readers' comments are always skipped.
    """
    for node in named:
        node.skipped = not COMMENT_NAMES.isdisjoint(node.names)
    kept = [(item, parent) for item, parent, _ in walk(root)]
    for item, parent in reversed(kept):
        parent.size += item.size if isinstance(item, Node) else len(item.strip())
    top, in_article = root, False
    while top is not None:
        beside, plain = [], False
        stack = [top]
        while stack:
            for item in stack.pop().children:
                if isinstance(item, str):
                    plain = plain or not item.isspace()
                elif item.names and not item.skipped:
                    beside.append(item)
                elif not item.skipped and item.tag != "a" and item.tag not in HEADINGS:
                    in_article = in_article or item.tag in ARTICLES
                    stack.append(item)
        around = [] if in_article else [node for node in beside if node.around_article]
        top = max(around or ([] if plain else beside), key=lambda node: node.size, default=None)
        for node in beside:
            node.skipped = node is not top


def walk(top: Node) -> Iterator[tuple[Node | str, Node, bool]]:
    """Every kept text and element below ``top`` in page order, with its parent and whether it lies in a link."""
    stack: list[tuple[Node | str, Node, bool]] = [(child, top, False) for child in reversed(top.children)]
    while stack:
        item, parent, linked = stack.pop()
        if isinstance(item, Node):
            if item.skipped:
                continue
            linked = linked or item.tag == "a"
            yield item, parent, linked
            stack.extend((child, item, linked) for child in reversed(item.children))
        else:
            yield item, parent, linked


def text_of(top: Node) -> str:
    """The kept text below an element: blocks and line breaks part words, and white space becomes single spaces."""
    parts, block = [], top
    for item, parent, _ in walk(top):
        if isinstance(item, Node):
            if item.tag not in INLINE:
                parts.append(" ")
        else:
            if parent.block is not block:
                parts.append(" ")
                block = parent.block
            parts.append(item)
    return " ".join("".join(parts).split())


def best_containers(root: Node) -> list[Node]:
    """The element with the most points, after its article if it has one, with the siblings worth keeping."""
    blocks: dict[Node, list[float]] = {}
    for item, parent, linked in walk(root):
        if isinstance(item, str) and not item.isspace():
            sums = blocks.setdefault(parent.block, [0, 0, 0])
            sums[0] += len(item)
            sums[1] += item.count(",")
            sums[2] += len(item) if linked else 0
    if not blocks:
        return []
    scored: dict[Node, None] = {}
    for block, (size, commas, linked) in blocks.items():
        points = (1 + commas + size / 100) * (1 - linked / size)
        target, share = block.parent or block, 1.0
        for _ in range(LEVELS):
            target.score += points * share
            scored[target] = None
            if target.parent is None:
                break
            target, share = target.parent, share / 2
    best = max(scored, key=lambda node: node.score)
    article = next((node for node in ancestors(best) if node.tag in ARTICLES), None)
    best = article or best
    if best.parent is None:
        return [best]
    if article is None:
        return with_surroundings(best)
    enough = SIBLING_SHARE * best.score
    return [c for c in best.parent.children if isinstance(c, Node) and not c.skipped
            and (c is best or c.score >= enough or c.tag == "p" and c in blocks and blocks[c][0] > 80 and blocks[c][2] < blocks[c][0] / 4)]


def with_surroundings(best: Node) -> list[Node]:
    """The parent of the best container without its lists of links, after the headings that stand above it."""
    for child in best.parent.children:
        if isinstance(child, Node) and child is not best and child.tag not in INLINE and not child.skipped:
            size, linked = text_size(child)
            child.skipped = child.tag not in HEADINGS and 2 * linked > size
    kept, node = [best.parent], best.parent
    while node.parent is not None:
        before = node.parent.children[:node.parent.children.index(node)]
        kept = [c for c in before if isinstance(c, Node) and c.tag in HEADINGS and not c.skipped] + kept
        node = node.parent
    return kept


def ancestors(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


def main_text(html: str | None) -> str:
    """The article text of one page; empty for a null, empty or textless page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    skip_named(builder.root, builder.named)
    return " ".join(filter(None, map(text_of, best_containers(builder.root))))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages (page_id, url, html)``.

    Nothing of the article is cut or dropped.  A null or empty page has an empty text; a page cut off in the middle
    is read as far as it goes; repeated rows give repeated results.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array(map(len, texts), pa.int64())], schema=schema)

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_text(read_table(spark, tables_dir, "pages"))
