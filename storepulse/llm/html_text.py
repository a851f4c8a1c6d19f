"""The main text of web pages, without what their sites put around it.

The pages of a host are aligned with its commonest page tree by simple tree matching. A text
that most of them have at the same aligned place is template; places whose texts vary hold
content. Elements and names tell varying surroundings, such as menus and adverts, apart.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from storepulse.llm.linking import possibly_among
from storepulse.llm.storage import stored

#: A text is part of a host's template if so many of its pages have it at the same place, ...
LEAST_PAGES = 3
#: ... and this share of all its pages that have such a place.
TEMPLATE_SHARE = 0.5
#: A page of which the template would take more than this share is a version of another article, and is kept whole.
MOST_REMOVED = 0.5
#: Elements nested deeper are taken for children of the one at this depth when trees are aligned.
TREE_DEPTH = 60

INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
RAW = re.compile(r"<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[!?][^>]*>", re.I | re.S)
TAG = re.compile(r"<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^\"'<>]|\"[^\"]*\"|'[^']*')*+)>")
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements, and whole names in the class, id or role of others, that hold no main text.
AROUND = frozenset("head nav footer aside button select dialog menu".split())
AROUND_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|page|main|top|bottom|left|right|header|footer|primary|secondary|global|post|entry|article|google|js|social|cookie)[-_]+)*"
    r"(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notice|alert|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|site-?header|page-?header|comments?|replies|respond|disqus|"
    r"share|sharing|social|related|recommended|subscribe|newsletter|signup|login|search|popup|modal|complementary|contentinfo)"
    r"(?:[-_]+(?:\d+|ads?|area|banner|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|lists?|menu|message|notice|"
    r"outer|panel|posts?|section|slot|text|thread|top|unit|widget|wrap|wrapper))*(?!\S)",
    re.I,
)


class Node:
    """An element or a text (`#`) in the tree of a page.

    `never` marks surroundings by element, `named` by name; a name can be overruled.
    `within` is the article or main element around it, and `anchor` stands for it as a
    parent when trees are aligned.
    """

    __slots__ = ("name", "parent", "parts", "never", "named", "around", "within", "depth", "anchor", "text")

    def __init__(self, name: str, parent: Node | None, never: bool = False, named: bool = False) -> None:
        self.name, self.parent, self.never, self.named = name, parent, never, named
        self.parts: list[str] = []
        self.around, self.text = False, ""
        outer = parent.within if parent else ""
        self.within = "article" if "article" in (name, outer) else "main" if name == "main" else outer
        self.depth = parent.depth + 1 if parent else 0
        self.anchor: Node = self if self.depth <= TREE_DEPTH or parent is None else parent.anchor


def _mark(nodes: list[Node]) -> None:
    for node in nodes:
        node.around = node.never or node.named or node.parent is not None and node.parent.around


def _spare_article(nodes: list[Node]) -> None:
    """Take the marks by name from what holds the article, if every article is inside such an element.

    The article is the one with the most text, and only if it has more than all that is
    not marked; otherwise it is a comment or a teaser.
    """
    articles = [node for node in nodes if node.name in ("article", "main") and not node.named]
    if not articles or any(not node.around for node in articles):
        return
    sizes: Counter[Node] = Counter()
    barred = set()
    for node in nodes:
        if node.never or node.parent in barred:
            barred.add(node)
    for node in reversed(nodes):
        sizes[node] += sum(map(len, node.parts))
        if node.parent and not node.never and not node.named:
            sizes[node.parent] += sizes[node]
    article = max((node for node in articles if node not in barred), key=sizes.__getitem__, default=None)
    if article and sizes[article] > sum(sum(map(len, node.parts)) for node in nodes if not node.around):
        above: Node | None = article
        while above:
            above.named, above = False, above.parent
        _mark(nodes)


def parse(page: str) -> list[Node]:
    """The nodes of a page in page order.

    Inline elements belong to the text around them, whatever their names. A paragraph ends
    where the next block begins, and a closing tag closes all that is open inside its element.
    """
    here = Node("", None)
    nodes, open_names, text, at = [here], Counter(), None, 0
    page = RAW.sub(lambda m: "" if m[1] is None else " ", page)

    def add(part: str) -> None:
        nonlocal text
        if text is None:
            text = Node("#", here)
            nodes.append(text)
        text.parts.append(part)

    for tag in TAG.finditer(page):
        if tag.start() > at:
            add(page[at : tag.start()])
        at = tag.end()
        name = tag[2].lower()
        if name == "br":
            add(" ")
        if name in VOID or name in INLINE:
            continue
        if tag[1]:
            if open_names[name]:
                while here.name != name:
                    open_names[here.name] -= 1
                    here = here.parent
                open_names[name] -= 1
                here, text = here.parent, None
            continue
        if here.name == "p":
            open_names["p"] -= 1
            here = here.parent
        named = name == "form"
        if tag[3] and name not in HEADINGS and name not in ("html", "body"):
            # Sections of an article often have ids made from their headings.
            trusted = ("class", "role") if here.within == "article" else ("class", "role", "id", "aria-label")
            named |= any(AROUND_NAMES.search(a or b or c) for kind, a, b, c in ATTRIBUTE.findall(tag[3]) if kind.lower() in trusted)
        here = Node(name, here, name in AROUND or name == "header" and not here.within, named)
        open_names[name] += 1
        nodes.append(here)
        text = None
    if at < len(page):
        add(page[at:])
    _mark(nodes)
    _spare_article(nodes)
    return nodes


def page_blocks(page: str) -> list[Node]:
    """The texts of a page's articles, else of its main element, else of all that is not marked as surroundings.

    Their references are decoded and each white space run is one space.
    """
    found = []
    for node in parse(page):
        if node.parts and not node.around:
            node.text = " ".join(html.unescape("".join(node.parts)).split())
            if node.text:
                found.append(node)
    for within in ("article", "main"):
        if kept := [node for node in found if node.within == within]:
            return kept
    return found


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The main text of a page without the blocks whose numbers are in `template`, unless they are most of it."""
    texts = [node.text for node in page_blocks(page)]
    own = [text for i, text in enumerate(texts) if i not in template]
    if sum(map(len, own)) < (1 - MOST_REMOVED) * sum(map(len, texts)):
        own = texts
    return " ".join(own)


def layout(blocks: list[Node]) -> tuple[str, list[int]]:
    """The tree above the blocks, written as `name(child child)`, and which of its texts `#` each block is.

    Siblings with equal trees, such as paragraphs or list items, are one repeated child.
    """
    if not blocks:
        return "", []
    children: dict[Node, list[Node]] = {}
    for node in blocks:
        while node.parent:
            above = node.parent.anchor
            known = above in children
            children.setdefault(above, []).append(node)
            if known:
                break
            node = above
    root = node
    while root.parent:
        root = root.parent.anchor
    trees: dict[Node, str] = {}

    def write(node: Node) -> str:
        if node in children:
            trees[node] = f"{node.name}({' '.join(dict.fromkeys(map(write, children[node])))})"
        else:
            trees[node] = "#"
        return trees[node]

    numbers: dict[Node, int] = {}

    def number(node: Node, first: int) -> None:
        if node not in children:
            numbers[node] = first
            return
        starts: dict[str, int] = {}
        for child in children[node]:
            if trees[child] not in starts:
                starts[trees[child]] = first
                first += trees[child].count("#")
            number(child, starts[trees[child]])

    write(root)
    number(root, 0)
    return trees[root], [numbers[node] for node in blocks]


class Tree(NamedTuple):
    """A tree read back from its written form; `number` counts texts, `path` names the elements above."""

    name: str
    path: str
    number: int
    children: list[Tree]


def read_layout(written: str) -> tuple[Tree, list[Tree]]:
    """The tree of a written layout, and its texts."""
    texts: list[Tree] = []
    last = root = Tree("", "", -1, [])
    open_trees = []
    for token in re.findall(r"[()#]|[^\s()#]+", written):
        if token == "(":
            open_trees.append(last)
        elif token == ")":
            last = open_trees.pop()
        else:
            above = open_trees[-1]
            last = Tree(token, f"{above.path}/{token}", len(texts), [])
            above.children.append(last)
            if token == "#":
                texts.append(last)
    return root, texts


def match_trees(a: Tree, b: Tree) -> tuple[int, tuple]:
    """Simple tree matching: how many nodes correspond at most, in order, and nested pairs of the numbers of texts that do."""
    if a.name != b.name:
        return 0, ()
    if a.name == "#":
        return 1, (a.number, b.number)
    row: list[tuple[int, tuple]] = [(0, ())] * (len(b.children) + 1)
    for x in a.children:
        below = [row[0]]
        for j, y in enumerate(b.children):
            best = max(row[j + 1], below[j], key=lambda found: found[0])
            size, pairs = match_trees(x, y)
            if size and row[j][0] + size > best[0]:
                best = row[j][0] + size, (row[j][1], pairs)
            below.append(best)
        row = below
    return row[-1][0] + 1, row[-1][1]


def _key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def aligned_places(written: str, wrapper: str) -> list[int]:
    """A key for the place of each text of a layout: that of the wrapper's text it corresponds to, else of its own path."""
    a, texts = read_layout(written)
    b, others = read_layout(wrapper)
    found = [_key(text.path) for text in texts]
    waiting = [match_trees(a, b)[1]]
    while waiting:
        pairs = waiting.pop()
        if pairs and isinstance(pairs[0], int):
            found[pairs[0]] = _key(f"{pairs[1]} {others[pairs[1]].path}")
        else:
            waiting.extend(pairs)
    return found


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(page, host, layout, numbers, texts): each page's layout, and for each block its number there and its text's key."""
    for batch in batches:
        pages = [page_blocks(page) for page in batch.column(2).to_pylist()]
        layouts, numbers = zip(*map(layout, pages), strict=True) if pages else ((), ())
        texts = [[_key(node.text) for node in blocks] for blocks in pages]
        columns = [pa.array(layouts, pa.string()), pa.array(numbers, pa.list_(pa.int32())), pa.array(texts, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["page", "host", "layout", "numbers", "texts"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, layout, n, places) of (host, layout, n, wrapper)."""
    for batch in batches:
        pairs = zip(batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True)
        places = pa.array([aligned_places(*pair) for pair in pairs], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], places], ["host", "layout", "n", "places"])


def template_blocks(pages: DataFrame) -> DataFrame:
    """(page, template): the numbers of the blocks that belong to the host's template, for pages that have such.

    `pages` has (page, host, html). Trees are aligned once for each different layout of a
    host, and texts are counted over all of its pages.
    """
    outlines = stored(pages.where("host != '' and html is not null").select("page", "host", "html").mapInArrow(
        _outlines, "page long, host string, layout string, numbers array<int>, texts array<long>"
    ).where("layout != ''"))
    layouts = outlines.groupBy("host", "layout").agg(F.count("*").alias("n"))
    wrappers = layouts.groupBy("host").agg(F.max(F.struct("n", "layout"))["layout"].alias("wrapper"))
    layouts = stored(layouts.join(wrappers, "host").select("host", "layout", "n", "wrapper").mapInArrow(
        _places, "host string, layout string, n long, places array<long>"
    ))
    of = layouts.select("host", "n", F.explode(F.array_distinct("places")).alias("place")).groupBy("host", "place").agg(F.sum("n").alias("of"))
    placed = outlines.join(layouts.drop("n"), ["host", "layout"]).select(
        "page", "host", F.expr("transform(numbers, (number, i) -> struct(places[number] as place, texts[i] as text))").alias("blocks")
    )
    counted = placed.select("host", F.explode(F.array_distinct("blocks")).alias("block")).groupBy("host", "block.place", "block.text")
    shared = counted.agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES).join(of, ["host", "place"])
    shared = shared.where(F.col("n") >= TEMPLATE_SHARE * F.col("of")).select("host", "place", "text")
    blocks = placed.select("page", "host", F.posexplode("blocks").alias("number", "block")).select("page", "host", "number", "block.*")
    return blocks.join(shared, ["host", "place", "text"]).groupBy("page").agg(F.collect_set("number").alias("template"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
        texts = [main_text(page or "", frozenset(template or ())) for page, template in rows]
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of each whole page, empty if it has none.

    What most pages of a host have at the same place of their aligned trees is its template
    and is left out, unless it is most of the page: then the page is a version of another
    one. So are menus, headers, footers, adverts, forms, notices, comments and the like by
    their element or name. A null html is empty; pages without a host have no template.
    `pages` needs `page_id`, `url` and `html`; other columns are not read, and repeated rows
    give repeated results.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    pages = pages.withColumn("host", F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)))
    pages = pages.withColumn("page", F.xxhash64("page_id", "url", "html"))
    templates = stored(template_blocks(pages))
    # Pages stay where they are read, but for those that hold some template.
    ids = templates.select("page")
    joined = possibly_among(pages, "page", ids).join(templates, "page", "left").select("page_id", "url", "html", "template")
    others = possibly_among(pages, "page", ids, how="left_anti").select("page_id", "url", "html", F.lit(None).cast("array<int>").alias("template"))
    return joined.union(others).mapInArrow(_texts, "page_id long, url string, text string, n_chars long")
