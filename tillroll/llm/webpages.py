"""Main text of web pages by belief propagation on the page's tree.

Every block element (paragraph, list, section and so on) is a node that either
belongs to the article or not.  What a node looks like (tag, words in its
class, links, length) speaks for one side, and the side of its parent and its
children speaks too.  Messages pass once up and once down the tree; after that
each node knows its exact marginal probability.  Counts over labelled pages
train the potentials.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import map_text, read_table

#: Elements that end a block of text; all others flow inside one.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split())
#: Elements whose text never shows on the page, or is part of a control.
HIDDEN = frozenset("""annotation annotation-xml button canvas datalist head iframe noscript object script select style svg
    template textarea title""".split())
#: Elements that can stand in a head; any other one, or text, ends it.
_IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that starts here ends an open element of these kinds, unless a container stands between.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "body": {"head"}}
_CONTAINERS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A block element: what it looks like, its blocks, and its text pieces in page order."""

    tag: str
    names: str = ""
    label: str = ""
    parent: Block | None = None
    children: list[Block] = field(default_factory=list)
    chars: int = 0
    linked: int = 0


class PageTree(HTMLParser):
    """Blocks of a page in order, and its text as runs that belong to one block each.

    Missing and stray end tags are mended the way browsers do it, near enough
    for text: a block ends an open paragraph, a list item the one before it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Block("html")
        self.blocks, self.runs = [self.root], []
        self._open: list[tuple[str, Block]] = [("html", self.root)]
        #: Where in the list of open elements those of each tag stand.
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._hidden = self._links = 0
        self._fresh = True
        self.feed(html)
        self.close()

    def _pop(self, count: int) -> None:
        for tag, _ in self._open[len(self._open) - count:]:
            self._places[tag].pop()
            self._hidden -= tag in HIDDEN
            self._links -= tag == "a"
            self._fresh |= tag in BLOCKS
        del self._open[len(self._open) - count:]

    def _end(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element of these tags, if no container is open inside it."""
        found, stop = (max((self._places[tag][-1] for tag in kind if self._places[tag]), default=0) for kind in (tags, within))
        if found > stop:
            self._pop(len(self._open) - found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self._open[-1][0] == "head" and tag not in _IN_HEAD:
            self._pop(1)
        if tag in BLOCKS:
            self._end({"p"}, {"td", "th", "li", "div", "article", "section", "blockquote"})
        if tag in _ENDS:
            self._end(_ENDS[tag], _CONTAINERS.get(tag, frozenset()))
        block = self._open[-1][1]
        if tag in BLOCKS:
            values = dict(attrs)
            names = " ".join(values.get(key) or "" for key in ("class", "id", "role"))
            block = Block(tag, names.lower(), values.get("data-label") or "", block)
            block.parent.children.append(block)
            self.blocks.append(block)
            self._fresh = True
        if tag in _EMPTY:
            if tag == "br":
                self.handle_data(" ")
            return
        self._places[tag].append(len(self._open))
        self._open.append((tag, block))
        self._hidden += tag in HIDDEN
        self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        self._end({tag})

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and data.strip():
            self._pop(1)
        if self._hidden:
            return
        block = self._open[-1][1]
        if self._fresh or not self.runs:
            self.runs.append((block, []))
            self._fresh = False
        self.runs[-1][1].append(data)
        block.chars += len(data)
        block.linked += len(data) * (self._links > 0)


def _looks(block: Block, chars: int, linked: int) -> list[str]:
    """Features of a block; ``chars`` and ``linked`` cover everything inside it."""
    share = linked / chars if chars else 0
    return [f"links {math.ceil(3 * share)}", f"size {min(chars, 1000).bit_length() // 2}",
            *{f"name {word}" for word in _WORD.findall(block.names)}]


def _totals(tree: PageTree) -> list[tuple[int, int]]:
    """Characters and linked characters inside each block, its blocks included."""
    sums = {id(b): [b.chars, b.linked] for b in tree.blocks}
    for block in reversed(tree.blocks[1:]):
        for k in (0, 1):
            sums[id(block.parent)][k] += sums[id(block)][k]
    return [tuple(sums[id(b)]) for b in tree.blocks]


@dataclass
class ContentModel:
    """Potentials: log odds of the article for each look, and what a child's side owes to its parent's."""

    odds: dict[str, float]
    #: For each tag, the chance that it belongs to the article: under a parent outside, and inside.
    child: dict[str, tuple[float, float]]

    def marginals(self, tree: PageTree) -> list[float]:
        """Probability of each block, in page order, that it belongs to the article."""
        place = {id(b): i for i, b in enumerate(tree.blocks)}
        own = [math.exp(min(30.0, max(-30.0, sum(self.odds.get(look, 0.0) for look in _looks(b, *total)))))
               for b, total in zip(tree.blocks, _totals(tree))]
        links = [self.child.get(b.tag, self.child[""]) for b in tree.blocks]
        up = [1.0] * len(own)  # odds that a block's message gives to its parent
        for i in range(len(own) - 1, 0, -1):
            outside, inside = links[i]
            up[i] = (1 - inside + inside * own[i]) / (1 - outside + outside * own[i])
            parent = place[id(tree.blocks[i].parent)]
            own[parent] = min(1e30, max(1e-30, own[parent] * up[i]))
        belief = own[:]
        belief[0] *= links[0][0] / (1 - links[0][0])
        for i in range(1, len(own)):
            outside, inside = links[i]
            rest = belief[place[id(tree.blocks[i].parent)]] / up[i]  # the parent's odds without this child
            belief[i] = min(1e30, own[i] * (outside + inside * rest) / (1 - outside + (1 - inside) * rest))
        return [b / (1 + b) for b in belief]

    def extract(self, html: str | None) -> str:
        """The article's text: one line for each block, white space inside a block as one blank."""
        tree = PageTree(html or "")
        kept = {id(b) for b, p in zip(tree.blocks, self.marginals(tree)) if p >= 0.5}
        lines = (" ".join("".join(parts).split()) for block, parts in tree.runs if id(block) in kept)
        return "\n".join(line for line in lines if line)


#: Layouts of the labelled pages, made up for training.  ``data-label`` marks where the article begins (main) or is
#: interrupted (other); S, P, L stand for a short text, a paragraph and a list of links, X for one to eight paragraphs.
LAYOUTS = """
<body><nav><ul>L</ul></nav><div class="ad">S</div><article data-label="main"><h1>S</h1>X</article><footer>S S</footer>
<body><header class="site-header"><a href="/">S</a><nav class="menu">L</nav></header><main><article class="post" data-label="main"><header><h1>S</h1></header>X<h2>S</h2>X<section class="comments" id="comments" data-label="other"><h3>S</h3><div class="comment"><p>P</p></div><div class="comment"><p>P</p></div></section></article></main><aside class="sidebar"><h3>S</h3><ul>L</ul></aside><footer class="footer"><p>S</p></footer>
<body><div id="header"><h2>S</h2><ul class="nav">L</ul></div><div id="content" data-label="main"><h1>S</h1>X<blockquote><p>P</p></blockquote>X</div><div id="sidebar"><p>P</p><ul>L</ul></div><div id="footer"><p>S</p></div>
<body><div class="cookie notice banner" role="alert"><p>P</p></div><div class="container"><div class="entry content" data-label="main"><h1>S</h1>X<ul><li>S</li><li>P</li></ul>X<div class="advert advertisement" data-label="other"><p>S</p></div>X</div><div class="related"><h3>S</h3><ul>L</ul></div></div><footer>L</footer>
<body><header>S</header><main data-label="main"><h1>S</h1>X<table><tr><th>S</th><td>S</td></tr><tr><th>S</th><td>S</td></tr></table>X<form class="newsletter subscribe" data-label="other"><p>S</p><label>S</label></form></main><div class="comments" id="disqus"><ol><li><p>P</p></li><li><p>P</p></li></ol></div><footer>S</footer>
<body><nav class="breadcrumb">L</nav><section class="article body text" data-label="main"><h1>S</h1><h2>S</h2>X<figure><figcaption>S</figcaption></figure>X<ol><li>P</li><li>P</li></ol><pre>P</pre></section><section class="share social"><ul>L</ul></section><div class="popup modal consent"><p>P</p></div><div class="promo sponsored"><p>P</p></div><footer class="copyright">S</footer>
<body data-label="main"><nav data-label="other"><ul>L</ul></nav><h1>S</h1>X<ul><li>P</li><li>S</li></ul>X<footer data-label="other"><p>S</p></footer>
<body><div class="page"><div class="top menu">L</div><div class="story main" role="main" data-label="main"><h1>S</h1><div><p>P</p><p>S</p></div><aside class="ad" data-label="other"><p>P</p></aside><div>X</div></div><form class="search"><p>S</p></form><div class="widget tags">L</div></div><footer>P</footer>
"""


def labelled_pages(count: int = 350, seed: int = 3) -> list[str]:
    """Training pages: the layouts filled with texts of random words and lengths."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        linked = high > 8 and draw.random() < 0.2
        return '<a href="#">word word</a> ' * linked + " ".join("word" * draw.randint(1, 2)
                                                               for _ in range(draw.randint(low, high)))

    def fill(match: re.Match) -> str:
        if match[0] == "S":
            return words(1, 8)
        if match[0] == "P":
            return words(5, 60)
        if match[0] == "L":
            return "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(draw.randint(2, 9)))
        return "".join(f"<p>{words(1, draw.choice((4, 30, 200)))}</p>" for _ in range(draw.randint(1, 8)))

    layouts = LAYOUTS.strip().split("\n")
    return [re.sub(r"\b[SPLX]\b(?![^<]*>)", fill, layouts[i % len(layouts)]) for i in range(count)]


def train_content_model(pages: list[str]) -> ContentModel:
    """Count looks and parent-child pairs over labelled pages, with one count added to each."""
    looks = (Counter(), Counter())
    pairs, sizes = Counter(), Counter()
    for page in pages:
        tree = PageTree(page)
        side: dict[int, bool] = {}
        for block, total in zip(tree.blocks, _totals(tree)):
            above = bool(block.parent) and side[id(block.parent)]
            side[id(block)] = here = {"main": True, "other": False}.get(block.label, above)
            looks[here].update(_looks(block, *total))
            sizes[here] += 1
            if block.parent:
                pairs.update([(block.tag, above, here), ("", above, here)])
    odds = {look: math.log((looks[1][look] + 1) / (sizes[1] + 2)) - math.log((looks[0][look] + 1) / (sizes[0] + 2))
            for look in looks[0] | looks[1]}
    child = {tag: tuple((pairs[tag, above, True] + 0.5) / (pairs[tag, above, True] + pairs[tag, above, False] + 1)
                        for above in (False, True)) for tag in {"", "html", *(tag for tag, _, _ in pairs)}}
    return ContentModel(odds, child)


def extract_pages(pages: DataFrame, model: ContentModel, html: str = "html") -> DataFrame:
    """Append ``text``, the article of each whole page; empty for null pages and those without one."""
    return map_text(pages, [("text", "string")], lambda: lambda texts: [list(map(model.extract, texts))], text=html)


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    made = extract_pages(pages, train_content_model(labelled_pages()))
    return made.withColumn("n_chars", F.length("text").cast("long"))
