"""Main text of web pages by a graphical model over the element tree.

Every block element is content or boilerplate.  Its tag, class, id and text
speak for one or the other, and so do its parent and children: a potential on
each edge says how often the two agree.  Sum-product message passing, once from
the leaves up and once from the root down, gives each element's exact
probability of being content.  All potentials are counted on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.sources.tables import read_table

#: Elements that run inside a block; `br` parts words but not blocks.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
#: Their contents are never page text.
HIDDEN = frozenset("head noscript object script select style svg template textarea title".split())
#: An open element of the key is closed by the start of any of these.
CLOSED_BY = {
    "p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                   "ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]), "head": frozenset(["body"])}
#: As in browsers, quotes only count right after an equals sign, and a tag that never ends reaches to the end of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'>][^\s>]*+)?+)*+)(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
LABEL = "data-content"


@dataclass
class Node:
    """A block element; `text` holds (place in the page, text) of its own runs."""
    tag: str
    parent: int
    attributes: str = ""
    text: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0


def parse(page: str) -> list[Node]:
    """The page's block elements, parents before children; broken markup is closed as it must be."""
    nodes, open_nodes, place, at, in_link = [Node("root", -1)], [0], 0, 0, False

    def add_text(raw: str) -> None:
        if raw:
            node = nodes[open_nodes[-1]]
            node.text.append((place, raw))
            node.linked += len(raw) * in_link

    for token in _TOKEN.finditer(page):
        add_text(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not token[2]
            elif tag == "br":
                add_text(" ")
            continue
        place += 1
        in_link = False
        if token[2]:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if nodes[open_nodes[depth]].tag == tag:
                    del open_nodes[depth:]
                    break
            continue
        while tag in CLOSED_BY.get(nodes[open_nodes[-1]].tag, ()):
            open_nodes.pop()
        nodes.append(Node(tag, open_nodes[-1], token[4] or ""))
        if tag not in VOID and not (token[4] or "").endswith("/"):
            open_nodes.append(len(nodes) - 1)
    add_text(page[at:])
    return nodes


def features(node: Node) -> list[str]:
    """What speaks for or against an element by itself."""
    found = [node.tag]
    for value in _NAMES.findall(node.attributes):
        found += {f".{word}" for word in re.findall(r"[a-z]+", value.lower())}
    length = sum(len(text) for _, text in node.text)
    if length:
        found.append("links" if 2 * node.linked > length else "long" if length > 120 else "short")
    return found


@dataclass
class ContentModel:
    """Log odds of each feature, and how child and parent agree: edge[parent][child]."""
    weights: dict[str, float]
    edge: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each element's probability of being content."""
        own = []
        for node in nodes:
            odds = math.exp(max(-30.0, min(30.0, sum(self.weights.get(f, 0.0) for f in features(node)))))
            own.append([1 / (1 + odds), odds / (1 + odds)])
        (e00, e01), (e10, e11) = self.edge
        up = [(1.0, 1.0)] * len(nodes)  # from each element to its parent
        belief = [list(o) for o in own]
        for i in range(len(nodes) - 1, 0, -1):
            b0, b1 = belief[i]
            m0, m1 = e00 * b0 + e01 * b1, e10 * b0 + e11 * b1
            up[i] = m0, m1 = m0 / (m0 + m1), m1 / (m0 + m1)
            above = belief[nodes[i].parent]
            above[0] *= m0
            above[1] *= m1
            total = above[0] + above[1]
            above[0], above[1] = above[0] / total + 1e-300, above[1] / total + 1e-300
        for i in range(1, len(nodes)):
            p0, p1 = belief[nodes[i].parent]
            p0, p1 = p0 / up[i][0], p1 / up[i][1]
            b0, b1 = belief[i][0] * (e00 * p0 + e10 * p1), belief[i][1] * (e01 * p0 + e11 * p1)
            belief[i] = [b0 / (b0 + b1) + 1e-300, b1 / (b0 + b1) + 1e-300]
        return [b[1] for b in belief]


def fit(pages: Iterable[str]) -> ContentModel:
    """Count the potentials on pages whose content elements carry the attribute `data-content`.

    The label holds for everything below; `data-content="no"` ends it.
    """
    seen, edges = (Counter(), Counter()), [[1.0, 1.0], [1.0, 1.0]]
    for page in pages:
        nodes = parse(page)
        labels = [0] * len(nodes)
        for i, node in enumerate(nodes[1:], 1):
            inherited = labels[node.parent]
            labels[i] = inherited if LABEL not in node.attributes else int(f'{LABEL}="no"' not in node.attributes)
            seen[labels[i]].update(features(node))
            edges[inherited][labels[i]] += 1
    totals = [sum(counts.values()) for counts in seen]
    weights = {f: math.log((seen[1][f] + 0.3) / (totals[1] + 1)) - math.log((seen[0][f] + 0.3) / (totals[0] + 1))
               for f in seen[0].keys() | seen[1].keys()}
    return ContentModel(weights, tuple(tuple(n / sum(row) for n in row) for row in edges))


#: Labelled pages in the layouts that web sites use; all made up for training.
_LONG = "A long paragraph of running text, as the body of an article has it, with several clauses and a full stop. " * 2
_ARTICLE = f"<h1>Heading</h1><p>{_LONG}<p>{_LONG}<h2>Part</h2><p>Short one.<ul><li>{_LONG}<li>Point</ul>" \
           f"<blockquote><p>{_LONG}</blockquote><p>{_LONG}<pre>code</pre><table><tr><td>Cell</table>"
_MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About us</a></ul>"
LABELLED_PAGES = tuple(
    f"<html><head><title>x</title></head><body>{before}{start}{LABEL}>{_ARTICLE}{inside}</{end}>{after}</body></html>"
    for start, end in (("<article ", "article"), ("<main ", "main"), ('<div class="article-body content" ', "div"),
                       ('<div id="post entry" ', "div"), ('<section class="story text" ', "section"),
                       ("<article class=post ", "article"))
    for before, inside, after in (
        (f"<nav>{_MENU}</nav><div class=ad>Buy this now.</div>", "", "<footer>&copy; site, all rights reserved</footer>"),
        (f"<header class=header><h1>Site</h1><p>Motto</p></header><div class='menu nav'>{_MENU}</div>",
         f"<aside {LABEL}=\"no\" class='related sidebar'><h2>More</h2>{_MENU}</aside>",
         f"<section class='comments' id=comments><h2>Comments</h2><div class=comment><p>{_LONG}</div>"
         "<div class=comment><p>Nice.</div></section><footer><p>Imprint</p></footer>"),
        (f"<div class='cookie notice banner' role=alert><p>{_LONG}</p></div><header>{_MENU}</header>",
         f"<div {LABEL}=\"no\" class='advert ad sponsored promo'><p>Buy.</div>",
         f"<aside class=sidebar><h2>Latest</h2>{_MENU}<p>{_LONG}</p></aside><form class='form newsletter subscribe'><p>"
         "Your address<label>Mail</label><button>Send</button></form><div class='footer copyright'>Imprint</div>"),
        ("<div role=navigation class=breadcrumb><a href=/>Home</a></div><div class='popup modal notice'><p>Hello.</div>",
         f"<div {LABEL}=\"no\" class='share social'>{_MENU}</div><form {LABEL}=\"no\"><p>Vote<button>Go</button></form>",
         f"<div class='comments comment discussion' id=disqus><ul><li class=comment><p>{_LONG}</ul></div>"
         "<footer class=footer><ul><li>Terms</ul></footer>")))


def main_text(page: str, model: ContentModel) -> str:
    """The text of the content blocks in page order, with single spaces."""
    nodes = parse(page)
    hidden, runs = [False] * len(nodes), []
    for i, (node, chance) in enumerate(zip(nodes, model.marginals(nodes))):
        hidden[i] = node.tag in HIDDEN or i > 0 and hidden[node.parent]
        if chance >= 0.5 and not hidden[i]:
            runs += node.text
    blocks: dict[int, list[str]] = {}
    for place, text in sorted(runs, key=lambda run: run[0]):
        blocks.setdefault(place, []).append(text)
    joined = (" ".join(html.unescape("".join(block)).split()) for block in blocks.values())
    return " ".join(block for block in joined if block)


def extract_pages(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """The main text of every page and its length in code points.

    Reads `page_id`, `url` and `html`; a null or empty page has an empty
    text.  Without a model, one is fitted on the labelled pages above.
    """
    model = model or fit(LABELLED_PAGES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", model) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")) \
        .mapInArrow(run, "page_id long, url string, text string, n_chars long")


def run_extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all stored pages."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
