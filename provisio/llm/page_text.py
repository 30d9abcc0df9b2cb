"""Main text of web pages by a tree-structured graphical model.

A page becomes a tree of block elements.  Every element is content or not: its tag, names, share of links and amount of
text speak for either, and so does the state of its parent.  Sum-product messages up and down the tree give each
element's exact marginal probability, and the text of elements that are probably content is the result.

The potentials are counted on labelled pages: pages whose markup says where the article is.  A page built from the word
lists below, with one block of each kind, makes sure that no kind is unknown.

Defined results: a null, empty or contentless page gives an empty text; unclosed tags end where their parent ends, and
an unfinished tag swallows the rest; other columns pass through.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|button)(?=[\s/>]|\Z)[^>]*(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""\s(?:hidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
ID = re.compile(r"""(?:^|\s)id\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol p pre search section
summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that starts ends these open siblings.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements whose own tag says that they are not the article, and words in class, id or role that say so.
SIDE_TAGS = "nav header footer aside form menu dialog fieldset search".split()
SIDE_NAMES = """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
cookies copyright disclaimer discussion footer gdpr header login masthead menu modal nav navbar navigation newsletter
notice notification pagination popup privacy promo promotion recommended related replies respond search share sharing
shoutbox sidebar signup social sponsor sponsored subscribe subscription tags toolbar widget widgets banner complementary
contentinfo""".split()
#: Those of the words that can just as well be what a part of the article is about.  They say nothing in an id that repeats
#: the heading over running text, as in ``<section id="related-work"><h2>Related work</h2>``.
TOPICS = frozenset("""advertisement advertising banner discussion navigation notification privacy promotion recommended
related search sharing social sponsor tags""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_TAGS = ("article", "main")
ARTICLE_NAMES = "article articlebody content entry main post story".split()
#: Elements that hold the whole page.
FRAME = ("html", "body")
TRAINING_PAGES = 500


class Node:
    """A block element: parent's number, tag, name words, letters of text and of link text, children."""

    __slots__ = ("parent", "tag", "names", "letters", "linked", "children")

    def __init__(self, parent: int, tag: str, names: tuple[str, ...]):
        self.parent, self.tag, self.names, self.letters, self.linked, self.children = parent, tag, names, 0, 0, []


def parse_page(page: str) -> tuple[list[Node], list[list[tuple[int, str]]]]:
    """Elements in page order, and blocks of text.  The parts of a block come with the element that each stands in: its
    own, or an inline element whose names say that it is hidden or beside the article."""
    nodes, blocks, parts = [Node(-1, "html", ())], [], []
    open_tags, opened, here, at, topics = [("html", 0)], defaultdict(int), 0, 0, {}

    def close_block() -> None:
        if not parts:
            return
        block, paragraph = [], None
        for owner, same in groupby(parts, itemgetter(0)):
            text = html.unescape("".join(text for _, text in same))
            if letters := len(" ".join(text.split())):
                if nodes[owner].tag in FRAME:
                    owner = paragraph = paragraph or _add(nodes, owner, "p", ())
                nodes[owner].letters += letters
            block.append((owner, text))
        if len(block) > 1 or letters:
            blocks.append(block)
        parts.clear()

    def pop_to(depth: int) -> None:
        nonlocal here
        ended = [tag for tag, _ in open_tags[depth:]]
        if not BLOCKS.isdisjoint(ended):
            close_block()
        for tag in ended:
            opened[tag] -= 1
        del open_tags[depth:]
        here = open_tags[-1][1]

    for m in TOKEN.finditer(page):
        if m.start() > at:
            parts.append((here, page[at:m.start()]))
            nodes[here].linked += (m.start() - at) * (opened["a"] > 0)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in VOID:
            if tag in ("br", "hr", "img"):
                parts.append((here, " "))
        elif m["close"]:
            if opened[tag]:
                pop_to(next(i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag))
            elif tag in BLOCKS:
                close_block()
        elif tag not in BLOCKS:
            hidden = HIDDEN.search(m["attributes"])
            names = _names(m["attributes"]) if m["attributes"] else ()
            if hidden or any(n in SIDE_NAMES for n in names):
                here = _add(nodes, here, tag, names + ("hidden",) * bool(hidden))
            open_tags.append((tag, here))
            opened[tag] += 1
        elif tag not in FRAME or here == 0:
            close_block()
            ended = {"p"} | ENDS.get(tag, set())
            depth = len(open_tags)
            while depth > 1 and (open_tags[depth - 1][0] in ended or open_tags[depth - 1][0] not in BLOCKS and any(
                    t in ended for t, _ in open_tags[max(1, depth - 8):depth - 1])):
                depth -= 1
            if depth < len(open_tags):
                pop_to(depth)
            names = _names(m["attributes"]) + ("hidden",) * bool(HIDDEN.search(m["attributes"]))
            here = _add(nodes, here, tag, names)
            if not TOPICS.isdisjoint(names) and (named := ID.search(m["attributes"])):
                topics[here] = [w.lower() for w in NAME_PART.findall(named[named.lastindex])]
            open_tags.append((tag, here))
            opened[tag] += 1
    parts.append((here, page[at:]))
    close_block()
    if topics:
        _forget_topics(nodes, blocks, topics)
    return nodes, blocks


def _forget_topics(nodes: list[Node], blocks: list[list[tuple[int, str]]], ids: dict[int, list[str]]) -> None:
    """Takes topic words out of the names of article parts whose id (by element) repeats the heading over running text."""
    headings, inside = defaultdict(str), []
    for owner, text in chain.from_iterable(blocks):
        if nodes[owner].tag in HEADINGS:
            headings[owner] += text
    for node in nodes:
        inside.append(node.parent >= 0 and inside[node.parent] or node.tag in ARTICLE_TAGS or any(n in ARTICLE_NAMES for n in node.names))
    letters, linked = [n.letters for n in nodes], [n.linked for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        letters[nodes[i].parent] += letters[i]
        linked[nodes[i].parent] += linked[i]
    for i, words in ids.items():
        heading = i if nodes[i].tag in HEADINGS else next(iter(nodes[i].children), i)
        below = i + 1 if heading == i else i
        if inside[nodes[i].parent] and below < len(nodes) and 2 * linked[below] < letters[below] > letters[heading] * (below == i) and [
                w.lower() for w in NAME_PART.findall(headings[heading])] == words:
            left = Counter(nodes[i].names) - Counter(w for w in words if w in TOPICS)
            nodes[i].names = tuple(left.elements())


def _add(nodes: list[Node], parent: int, tag: str, names: tuple[str, ...]) -> int:
    nodes.append(Node(parent, tag, names))
    nodes[parent].children.append(len(nodes) - 1)
    return len(nodes) - 1


def _names(attributes: str) -> tuple[str, ...]:
    return tuple(w.lower() for m in NAMES.finditer(attributes) for w in NAME_PART.findall(m[m.lastindex])) if "=" in attributes else ()


def node_features(node: Node) -> list[str]:
    """What speaks for or against an element: tag, name words, share of link text and amount of text."""
    found = [f"tag {node.tag}", *(f"name {n}" for n in set(node.names))]
    if node.letters:
        found += [f"links {min(3, 4 * node.linked // node.letters)}", f"letters {min(4, int(math.log(node.letters, 6)))}"]
    return found


def label_page(nodes: list[Node]) -> list[bool] | None:
    """Content or not for every element of a page whose markup names its article or nothing; None for other pages."""
    labels, marked, sides = [], False, 0
    for node in nodes:
        inside = node.parent >= 0 and labels[node.parent]
        named = node.tag in ARTICLE_TAGS or any(n in ARTICLE_NAMES for n in node.names)
        side = node.tag in SIDE_TAGS or "hidden" in node.names or any(n in SIDE_NAMES for n in node.names)
        labels.append(not side and (inside or named))
        marked |= labels[-1]
        sides += side
    if not marked and not sides:
        return [node.tag not in ("html", "body", "head") for node in nodes]
    return labels if marked else None


def lexicon_pages() -> list[str]:
    """Two made-up pages: one block of every kind in the word lists beside and inside an article, and plain paragraphs."""
    words = "Several words of running text stand here. " * 3
    sides = [f"<{t}><p>{words}</p></{t}>" for t in SIDE_TAGS] + [f'<div class="{n}"><p>{words}</p></div>' for n in [*SIDE_NAMES, "hidden"]]
    bodies = [f"<{t}><p>{words}</p><p>{words}</p></{t}>" for t in ARTICLE_TAGS] + [f'<div class="{n}"><p>{words}</p></div>' for n in ARTICLE_NAMES]
    article = f"<article>{f'<p>{words}</p>' * len(sides)}{''.join(sides)}</article>"
    return [f"<body>{''.join(sides)}{''.join(bodies)}{article}</body>", f"<body>{f'<p>{words}</p>' * len(sides)}</body>"]


def fit_page_model(pages: list[str]) -> tuple[dict[str, float], list[list[float]]]:
    """Log-odds of each feature, and the probability of each child state under a parent that is not content, one that
    is, and the page frame, which says nothing about its children."""
    seen, totals, steps = (Counter(), Counter()), [1.0, 1.0], [[1.0, 1.0], [1.0, 1.0], [1.0, 1.0]]
    for page in [*pages, *lexicon_pages() * (1 + len(pages) // 50)]:
        nodes, _ = parse_page(page)
        labels = label_page(nodes)
        for node, label in zip(nodes, labels or ()):
            seen[label].update(node_features(node))
            totals[label] += 1
            if node.parent >= 0:
                steps[2 if nodes[node.parent].tag in FRAME else labels[node.parent]][label] += 1
    odds = {f: math.log((seen[1][f] + 0.001) / totals[1]) - math.log((seen[0][f] + 0.001) / totals[0]) for f in seen[0] | seen[1]}
    return odds, [[x / sum(row) for x in row] for row in steps]


def _table(parent: Node, steps: list[list[float]]) -> tuple[list[float], list[float]]:
    """Chances of a child's states under either state of its parent."""
    return (steps[2], steps[2]) if parent.tag in FRAME else (steps[0], steps[1])


def content_marginals(nodes: list[Node], odds: dict[str, float], steps: list[list[float]]) -> list[float]:
    """Probability that each element is content, by messages from the leaves to the root and back."""
    own = []
    for node in nodes:
        p = 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(odds.get(f, 0.0) for f in node_features(node))))))
        own.append([1 - p, p])
    below, up = own, [(1.0, 1.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        no, yes = below[i]
        table = _table(nodes[nodes[i].parent], steps)
        message = [row[0] * no + row[1] * yes for row in table]
        up[i] = message[0] / sum(message), message[1] / sum(message)
        parent = below[nodes[i].parent]
        parent[0] *= up[i][0]
        parent[1] *= up[i][1]
        if (scale := parent[0] + parent[1]) < 1e-100:
            parent[0], parent[1] = (parent[0] / scale, parent[1] / scale) if scale else (0.5, 0.5)
    whole = [(1.0, 0.0)]
    for i in range(1, len(nodes)):
        parent, (no, yes) = whole[nodes[i].parent], below[i]
        above = [parent[s] / max(up[i][s], 1e-300) for s in (0, 1)]
        table = _table(nodes[nodes[i].parent], steps)
        both = no * (above[0] * table[0][0] + above[1] * table[1][0]), yes * (above[0] * table[0][1] + above[1] * table[1][1])
        total = sum(both) or 1.0
        whole.append((both[0] / total, both[1] / total))
    return [yes for _, yes in whole]


def main_text(page: str | None, odds: dict[str, float], steps: list[list[float]]) -> str:
    """Blocks of the page without the parts that are probably not content, joined by an empty line."""
    if not page:
        return ""
    nodes, blocks = parse_page(page)
    content = content_marginals(nodes, odds, steps)
    kept = ("".join(text for node, text in block if content[node] > 0.5 or text.isspace()) for block in blocks)
    return "\n\n".join(filter(None, (" ".join(text.split()) for text in kept)))


def train_page_model(pages: DataFrame, html_col: str = "html") -> tuple[dict[str, float], list[list[float]]]:
    """Fits on at most TRAINING_PAGES different pages, the same ones in every run; they are chosen by hash alone, so only
    their own text reaches the driver."""
    hashed = pages.where(F.col(html_col).isNotNull()).select(F.xxhash64(html_col).alias("place"), F.col(html_col).alias("page"))
    chosen = hashed.select("place").distinct().orderBy("place").limit(TRAINING_PAGES)
    rows = hashed.join(F.broadcast(chosen), "place").groupBy("place").agg(F.min("page").alias("page")).collect()
    return fit_page_model([r["page"] for r in sorted(rows, key=lambda r: r["place"])])


def extract_main_text(page: Column, model: tuple[dict[str, float], list[list[float]]]) -> Column:
    """The main text of a column of HTML pages."""
    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p, *model) for p in pages.to_pylist()], pa.string())

    return of(page)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", extract_main_text(F.col("html"), train_page_model(pages)).alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
