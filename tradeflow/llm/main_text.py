"""Main text of HTML pages: boosted trees score DOM nodes, a tree-wide decoding picks them.

Every element gets features of its subtree (text, links, density), its tag and attribute words,
its depth and its siblings. Boosted trees turn them into the odds that it belongs to the article.
One labelling of the whole tree is then chosen: it follows the odds of each node and pays for every child
that differs from its parent, so a paragraph does not drop out of a kept article by chance, while
an advert inside it still does.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.boosted_trees import BoostedTrees
from tradeflow.llm.text import small_batches

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Never shown as text.
_HIDDEN = frozenset("head title script style noscript template iframe object svg canvas".split())
#: Tags that can stand in a head; the start of any other one ends it.
_IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
#: Tags whose start ends an open element of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_TAGS = (("article", "main"), ("p", "blockquote", "pre"), ("h1", "h2", "h3", "h4", "h5", "h6"), ("div", "section"),
         ("ul", "ol", "li", "dl"), ("a",), ("nav", "menu"), ("header",), ("footer",), ("aside",),
         ("form", "button", "input", "select", "textarea", "label", "fieldset"), ("table", "tr", "td"))
_UNWANTED = frozenset("ad ads advert advertisement sponsored promo banner nav navbar navigation menu breadcrumb header masthead footer "
                      "sidebar side widget cookie cookies consent notice gdpr comment comments reply disqus share social related "
                      "recommended subscribe newsletter login signup search popup modal form".split())
_WANTED = frozenset("article articlebody content main post entry story body text".split())
#: Cost of a child that is kept or dropped unlike its parent, in log odds.
_CHANGE = 1.5


class _Node:
    __slots__ = ("tag", "words", "parent", "depth", "place", "children", "chars", "links", "tags", "marks", "start")

    def __init__(self, tag, words, parent):
        self.tag, self.words, self.parent = tag, words, parent
        self.depth = parent.depth + 1 if parent else 0
        self.place = parent.children if parent else 0
        self.children = self.chars = self.links = self.tags = self.marks = self.start = 0


class Page(HTMLParser):
    """The elements of a page in document order, and its text in pieces: block number, node number, text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        root = _Node("html", (), None)
        self.nodes, self.open, self.at = [root], [0], {root: 0}
        self.hidden = self.block = self.total = 0
        self.names: Counter[str] = Counter()
        self.pieces: list[tuple[int, int, str]] = []
        self.feed(html)
        self.close()
        for node in reversed(self.nodes[1:]):
            up = node.parent
            up.chars += node.chars
            up.links += node.links
            up.marks += node.marks
            up.tags += node.tags + 1

    def _end(self, upto: int) -> None:
        for i in self.open[upto:]:
            self.hidden -= self.nodes[i].tag in _HIDDEN
            self.names[self.nodes[i].tag] -= 1
        del self.open[upto:]

    def _leave_head(self) -> None:
        """End the head if it is still open here; its end tag may be left out."""
        while self.nodes[self.open[-1]].tag == "head":
            self._end(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in _IN_HEAD:
            self._leave_head()
        if tag not in _INLINE:
            self.block += 1
            closes = _CLOSES.get(tag, ())
            for k in range(len(self.open) - 1, 0, -1) if any(self.names[name] for name in ("p", *closes)) else ():
                name = self.nodes[self.open[k]].tag
                if name == "p" or name in closes:
                    self._end(k)
                    break
                if name not in _INLINE:
                    break
        if tag in ("html", "body"):
            return
        if tag == "br":
            self.handle_data(" ")
        words = tuple(re.findall(r"[a-z]+", " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")).lower())) if attrs else ()
        parent = self.nodes[self.open[-1]]
        node = _Node(tag, words, parent)
        parent.children += 1
        node.start = self.total
        self.nodes.append(node)
        if tag not in _VOID:
            self.open.append(len(self.nodes) - 1)
            self.hidden += tag in _HIDDEN
            self.names[tag] += 1

    def handle_startendtag(self, tag, attrs):
        before = len(self.nodes)
        self.handle_starttag(tag, attrs)
        # Only drawings and formulas have elements that close themselves; elsewhere the slash means nothing.
        if (self.names["svg"] or self.names["math"]) and self.open[-1] >= before:
            self._end(len(self.open) - 1)

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.block += 1
        for k in range(len(self.open) - 1, 0, -1) if self.names[tag] else ():
            if self.nodes[self.open[k]].tag == tag:
                self._end(k)
                break

    def handle_data(self, data):
        if self.hidden and data.strip():
            self._leave_head()
        if self.hidden:
            return
        number = self.open[-1]
        self.pieces.append((self.block, number, data))
        size = len(data)
        if size > 1:
            node = self.nodes[number]
            node.chars += size
            self.total += size
            node.marks += data.count(".") + data.count(",") + data.count("?") + data.count("!")
            if self.names["a"]:
                node.links += size

    def unknown_decl(self, data):
        pass

    def features(self) -> np.ndarray:
        rows, inherited = [], {}
        for node in self.nodes:
            up = node.parent or node
            bad = sum(w in _UNWANTED for w in node.words)
            good = sum(w in _WANTED for w in node.words)
            above = inherited.get(up, (0, 0))
            inherited[node] = (above[0] + bad, above[1] + good)
            siblings = max(up.children - 1, 0)
            rows.append((node.chars, node.links / (node.chars + 1), node.chars / (node.tags + 1), node.depth, node.place,
                         siblings, node.chars / (up.chars + 1), (up.chars - node.chars) / (siblings + 1),
                         node.start / (self.total + 1), node.marks / (node.chars + 1), bad, good, *inherited[node],
                         *(node.tag in group for group in _TAGS), *(up.tag in group for group in _TAGS)))
        return np.array(rows, np.float32)

    def text(self, log_odds: np.ndarray) -> str:
        """The blocks of the kept nodes; white space within a block is one blank."""
        keep = self.choose(log_odds)
        blocks: dict[int, list[str]] = {}
        for block, number, data in self.pieces:
            if keep[number]:
                blocks.setdefault(block, []).append(data)
        joined = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n\n".join(b for b in joined if b)

    def choose(self, log_odds: np.ndarray) -> list[bool]:
        """The best labelling of the whole tree: sums upwards, choices downwards."""
        gain, place = log_odds.tolist(), self.at
        place.update((node, i) for i, node in enumerate(self.nodes))
        # The value of keeping minus the value of dropping a node, with the best of its subtree.
        for i in range(len(gain) - 1, 0, -1):
            gain[place[self.nodes[i].parent]] += min(max(gain[i], -_CHANGE), _CHANGE)
        keep = [gain[0] > 0]
        for i, node in enumerate(self.nodes[1:], 1):
            keep.append(gain[i] > (-_CHANGE if keep[place[node.parent]] else _CHANGE))
        return keep


def _labels(page: Page) -> np.ndarray:
    """What the markup itself says of each node: 1 in the article, 0 outside of it or in an unwanted part."""
    out: dict[_Node, int] = {}
    for node in page.nodes:
        inside = out.get(node.parent, 0)
        if node.tag in ("article", "main") or "articlebody" in node.words:
            inside = 1
        if node.tag in ("nav", "header", "footer", "aside", "form", "button", "menu") or _UNWANTED.intersection(node.words):
            inside = 0
        elif node.parent and out[node.parent] == 0 and node.parent.parent and node.tag not in ("article", "main"):
            inside = 0
        out[node] = inside
    return np.array(list(out.values()), np.float64)


#: Kinds of parts that pages have around and in their article.
_PARTS = ("aside class='sidebar'", "form action='/search'", "div class='cookie notice'", "section id='comments'", "header",
          "div class='advert'", "div class='related'", "div class='share'", "div class='newsletter'", "nav", "footer")
_SEED = ("<body><nav><a href='/'>Home</a> <a href='/news'>News</a></nav><article><h1>Notes on the river</h1>"
         "<p>The river rose in spring, and the lower fields were wet for weeks.</p><p>By June, the path was dry again. "
         "People walked it daily, as they had before.</p></article><footer>All rights reserved.</footer></body>")


def _varied(html: str, rng: random.Random) -> str:
    """The page with further parts put around and into its article, their text taken from the page."""
    sentences = [s for s in re.split(r"<[^>]*>", html) if len(s) > 20] or ["More"]
    for _ in range(rng.randint(0, 3)):
        part = rng.choice(_PARTS)
        body = "".join(f"<p>{rng.choice(sentences)[:rng.choice((30, 120, 400))]}</p>" for _ in range(rng.randint(1, 3)))
        if "form" in part:
            body = "<label>Name</label><input name='q'><button>Send</button>"
        at = rng.choice(("<article", "</article>", "<footer"))
        html = html.replace(at, f"<{part}>{body}</{part.split()[0]}>{at}", 1)
    return html


def fit_main_text_model(pages: DataFrame, sample_pages: int = 300, variants: int = 3) -> BoostedTrees:
    """Learn from pages whose markup names their article (``article``, ``main``).

    At most about ``sample_pages`` pages with ``html`` are used, chosen by hash; each also in ``variants``
    forms with more parts such as forms, notices and comments, half of them without telling tags. A built-in
    page is among them, so the model is usable even if no page is marked.
    """
    marked = pages.select("html").where(F.col("html").rlike("<(article|main)[ >]"))
    share = sample_pages / max(marked.count(), 1)
    if share < 1:
        marked = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(1_000_000 * share) + 1)
    # Long pages say no more than others; the sample stays small on the driver.
    rows = marked.where(F.length("html") < 200_000).limit(2 * sample_pages).toLocalIterator()
    rng, xs, ys = random.Random(7), [], []
    for html in [_SEED, *sorted(r.html for r in rows)]:
        for variant in range(variants + 1):
            page = Page(_varied(html, rng) if variant else html)
            label = _labels(page)
            if variant % 2:
                # Many sites use plain elements for everything.
                for node in page.nodes:
                    if node.tag in ("article", "main", "nav", "header", "footer", "aside"):
                        node.tag = "div"
                        node.words = node.words if rng.random() < 0.7 else ()
            xs.append(page.features())
            ys.append(label)
    return BoostedTrees().fit(np.concatenate(xs), np.concatenate(ys))


def main_text(spark: SparkSession, html: Column, model: BoostedTrees) -> Column:
    """The article of each whole page: blocks joined by two line feeds; empty for null or empty pages."""
    small_batches(spark)
    held = spark.sparkContext.broadcast(model)

    def run(pages: pa.Array) -> pa.Array:
        out: list[str] = []
        group: list[Page] = []

        def flush():
            if group:
                features = [p.features() for p in group]
                odds = held.value.log_odds(np.concatenate(features))
                bounds = np.cumsum([len(f) for f in features])[:-1]
                out.extend(p.text(o) for p, o in zip(group, np.split(odds, bounds)))
                group.clear()

        for html in pages:
            group.append(Page(html.as_py() or ""))
            if len(group) == 100:
                flush()
        flush()
        return pa.array(out, pa.string())

    run.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string").asNondeterministic()(html)
