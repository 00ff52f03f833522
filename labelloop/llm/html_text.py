"""Main text of web pages, chosen by boosted trees over the nodes of each page.

Every element is described by its tag, the words of its class, id and role, its depth,
its place among its siblings, and the density of text, links and tags below it.  Boosted
trees, fitted to made-up pages of many layouts, score how likely an element leads to the
article.  The decision is made for the whole page at once: an element can only be kept if
its parent is, and of all such choices the one with the highest total score is taken, so a
menu cannot contain an article's paragraph nor a rejected box a kept one.

Defined results: a null or empty page has an empty text; markup that is not closed is closed
where its parent ends; comments, scripts and styles hold no text; repeated pages repeat their
result; a column of the input that has the name of a result column is replaced; an empty table
gives no rows.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.llm.boosting import BoostedTrees, fit_boosted_trees
from labelloop.session import table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|[^<]+|<""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|data-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "noscript", "template", "svg", "textarea", "select"}
INLINE = {"a", "abbr", "b", "bdi", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "time", "u", "var"}
#: Elements that end an open paragraph.
ENDS_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4",
          "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
TAGS = [{"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"article", "main"}, {"section", "div"}, {"p", "blockquote", "pre"},
        {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl", "dt", "dd"}, {"table", "tr", "td", "th", "tbody", "thead"},
        {"form", "button", "label", "fieldset"}, {"html", "body"}, {"head", "title", *RAW}, INLINE]
#: Words of class, id and role attributes, by what they speak for.
WORDS = [{"nav", "navigation", "menu", "navbar", "breadcrumb", "breadcrumbs", "pagination", "toc"},
         {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner"},
         {"sidebar", "side", "widget", "related", "recommended", "trending"}, {"comment", "comments", "reply", "replies", "discussion", "respond"},
         {"cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "gdpr"},
         {"footer", "copyright", "legal", "bottom", "contentinfo"}, {"header", "masthead", "top", "logo", "brand"},
         {"share", "social", "tags", "meta", "byline", "author"}, {"article", "content", "post", "entry", "main", "body", "story", "text"}]


class Node:
    """An element with its text pieces and children in page order."""

    __slots__ = ("tag", "words", "parent", "depth", "parts", "label")

    def __init__(self, tag: str, attributes: str, parent: Node | None):
        self.tag, self.parent, self.parts, self.label = tag, parent, [], False
        self.depth = parent.depth + 1 if parent else 0
        self.words = set()
        if "=" in attributes:
            for name, *values in ATTRIBUTE.findall(attributes):
                if name.lower() == "data-label":
                    self.label = True
                else:
                    self.words.update(re.split(r"[^a-z]+", "".join(values).lower()))


def parse(page: str) -> list[Node]:
    """The elements of a page, parents before children; the first is the page itself."""
    top = here = Node("#page", "", None)
    nodes, at = [top], 0
    last = page.rfind(">") + 1  # no tag ends after it
    while at < last and (match := TOKEN.match(page, at)):
        at = match.end()
        piece, tag = match[0], match[2]
        if tag is None:
            if not piece.startswith(("<!", "<?")):
                here.parts.append(html.unescape(piece))
            continue
        tag = tag.lower()
        if match[1]:
            node = here
            while node.parent and node.tag != tag:
                node = node.parent
            if node.parent:  # an end without a start is ignored
                here = node.parent
            elif tag in ("p", "br"):
                here.parts.append(" ")
            continue
        if tag in ENDS_P or tag in ("li", "td", "tr"):
            node = here
            while node.parent and node.tag in INLINE:
                node = node.parent
            if node.parent and (node.tag == "p" and tag in ENDS_P or node.tag == tag and tag in ("li", "td", "tr")):
                here = node.parent
        if tag in VOID:
            here.parts.append("\n" if tag in ("br", "hr") else "")
            continue
        node = Node(tag, match[3], here)
        nodes.append(node)
        here.parts.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>|\Z", re.I).search(page, at)
            at = end.end()
        elif not match[3].endswith("/"):
            here = node
    if not page.startswith("<!--", last):
        here.parts.append(html.unescape(page[max(at, last):]))
    return nodes


def features(nodes: list[Node]) -> np.ndarray:
    """One row per node."""
    place = {id(n): i for i, n in enumerate(nodes)}
    chars, links, tags, commas = (np.zeros(len(nodes)) for _ in range(4))
    flags = len(TAGS) + len(WORDS)
    rows = np.zeros((len(nodes), 2 * flags + 9))
    for i in range(len(nodes) - 1, -1, -1):
        n = nodes[i]
        own = "".join(p for p in n.parts if isinstance(p, str))
        size = len(own) - own.count(" ") if own else 0
        chars[i] += size
        commas[i] += own.count(",") + own.count(".")
        tags[i] += 1
        if n.tag in ("a", "button"):
            links[i] = chars[i]
        if n.parent:
            p = place[id(n.parent)]
            for total in (chars, links, tags, commas):
                total[p] += total[i]
    children = [sum(isinstance(p, Node) for p in n.parts) for n in nodes]
    for i, n in enumerate(nodes):
        row = rows[i]
        for k, group in enumerate(TAGS):
            row[k] = n.tag in group
        for k, group in enumerate(WORDS, len(TAGS)):
            row[k] = not group.isdisjoint(n.words)
        if n.parent:
            up = rows[place[id(n.parent)]]
            # what the tags and attributes of its ancestors say holds for what is inside them
            row[flags:2 * flags] = np.maximum(up[flags:2 * flags], up[:flags])
            share = chars[i] / max(chars[place[id(n.parent)]], 1)
            siblings = children[place[id(n.parent)]]
        else:
            share, siblings = 1.0, 1
        row[-9:] = (math.log1p(chars[i]), links[i] / max(chars[i], 1), chars[i] / tags[i], commas[i] / max(chars[i], 1), n.depth,
                    share, siblings, chars[i] / max(chars[0], 1), math.log1p(sum(len(p) for p in n.parts if isinstance(p, str))))
    return rows


def kept_nodes(nodes: list[Node], scores: np.ndarray) -> set[int]:
    """The choice of nodes with the highest total log-odds in which every kept node has a kept parent."""
    place = {id(n): i for i, n in enumerate(nodes)}
    odds = np.log(np.clip(scores, 1e-6, 1 - 1e-6) / np.clip(1 - scores, 1e-6, 1))
    total = odds.copy()
    for i in range(len(nodes) - 1, 0, -1):
        total[place[id(nodes[i].parent)]] += max(total[i], 0)
    kept = {0}
    for i, n in enumerate(nodes[1:], 1):
        if total[i] > 0 and place[id(n.parent)] in kept:
            kept.add(i)
    return kept


def text_of(nodes: list[Node], kept: set[int]) -> str:
    """The text of the kept nodes in page order; blocks and line breaks separate words, inline elements don't."""
    chosen, out = {id(nodes[i]) for i in kept}, []
    open_parts = [iter(nodes[0].parts)]
    marks = [""]
    while open_parts:
        part = next(open_parts[-1], None)
        if part is None:
            open_parts.pop()
            out.append(marks.pop())
        elif isinstance(part, str):
            out.append(part)
        elif id(part) in chosen:
            mark = "" if part.tag in INLINE else "\n"
            out.append(mark)
            open_parts.append(iter(part.parts))
            marks.append(mark)
    return " ".join("".join(out).split())


def made_up_page(rng: random.Random) -> str:
    """A page with its article labelled; layouts, class names and lengths vary."""
    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
        return text.capitalize() + rng.choice([".", ".", "!", ""])

    def box(tag: str, names: list[str], inside: str) -> str:
        name = rng.choice([*names, ""])
        return f"<{tag}{f' {rng.choice(['class', 'id'])}={chr(34)}{name}{chr(34)}' if name else ''}>{inside}</{tag}>"

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 2)}</a></li>' for _ in range(n)) + "</ul>"

    def block() -> str:
        kind = rng.random()
        if kind < 0.75:
            inner = words(*rng.choice([(1, 4), (1, 12), (5, 90), (20, 90)]))
            return rng.choice([f"<p>{inner}</p>", f"<p>{inner}", f"<p><b>{words(1, 40)}</b> {inner}</p>", f"<p>{inner} <a href='/y'>{words(1, 3)}</a> {words(2, 20)}</p>"])
        if kind < 0.85:
            return f"<h2>{words(1, 8)}</h2>"
        return rng.choice([f"<ul><li>{words(3, 20)}</li><li>{words(3, 20)}</li></ul>", f"<blockquote>{words(5, 40)}</blockquote>", f"<table><tr><td>{words(1, 9)}</td><td>{words(1, 9)}</td></tr></table>"])
    noise = [
        lambda: box("nav", ["menu", "navbar", "site-nav"], links(rng.randint(2, 9))), lambda: f'<div class="{rng.choice(["menu", "nav", "breadcrumbs"])}">{links(rng.randint(2, 7))}</div>',
        lambda: f'<div class="{rng.choice(["ad", "ads", "advert", "sponsored", "promo banner"])}">{words(2, 30)}</div>',
        lambda: box("aside", ["sidebar", "related", "widget"], f"<h3>{words(1, 3)}</h3>" + rng.choice([links(4), f"<p>{words(5, 40)}</p>"])),
        lambda: f'<div class="{rng.choice(["cookie-notice", "consent", "newsletter", "alert notice"])}"><p>{words(4, 30)}</p><button>{words(1, 2)}</button></div>',
        lambda: f'<form><label>{words(1, 3)}</label><input><button>{words(1, 1)}</button></form>',
        lambda: f'<{(t := rng.choice(["section", "div"]))} {rng.choice(["id", "class"])}="{rng.choice(["comments", "comment-list", "discussion"])}"><h3>{words(1, 3)}</h3>' + "".join(f'<div class="comment"><p>{words(3, 50)}</p></div>' for _ in range(rng.randint(1, 4))) + f"</{t}>",
    ]

    def some(most: int) -> str:
        return "".join(rng.choice(noise)() for _ in range(rng.randint(0, most)))
    title = f"<h1>{words(1, 10)}</h1>" if rng.random() < 0.8 else ""
    tag, name = rng.choice([("article", ""), ("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "post entry"), ("div", "article-body")])
    inner = title + "".join(block() for _ in range(rng.randint(1, 9)))
    for child in ("h1", "h2", "p", "b", "a", "ul", "li", "blockquote", "table", "tr", "td"):
        inner = re.sub(rf"<{child}(?=[ >])", f"<{child} data-label=1", inner)
    inside = some(1) if rng.random() < 0.3 else ""
    article = f'<{tag} data-label=1{f" class={chr(34)}{name}{chr(34)}" if name else ""}>{inner}{inside}</{tag}>'
    if rng.random() < 0.3:
        article = f'<div data-label=1 class="{rng.choice(["wrapper", "container", "page", "row"])}">{some(1)}{article}{some(1)}</div>'
    head = box("header", ["top", "masthead"], words(1, 4) + (links(3) if rng.random() < 0.5 else "")) if rng.random() < 0.5 else ""
    foot = box("footer", ["footer", "bottom"], f"&copy; {words(2, 20)}") if rng.random() < 0.8 else f'<div class="footer">{words(2, 20)}</div>'
    return f"<html data-label=1><head><title>{words(1, 9)}</title><style>p{{}}</style></head><body data-label=1>{head}{some(3)}{article}{some(3)}{foot}</body></html>"


def fit_selector(spark: SparkSession, pages: int = 500, seed: int = 5) -> BoostedTrees:
    """Trees that tell elements on the way to the article from others, fitted to ``pages`` made-up pages."""
    rng = random.Random(seed)
    parsed = [parse(made_up_page(rng)) for _ in range(pages)]
    rows = np.concatenate([features(nodes)[1:] for nodes in parsed])
    labels = [int(n.label) for nodes in parsed for n in nodes[1:]]
    return fit_boosted_trees(spark, rows.tolist(), labels, trees=20, depth=5)


def main_text(page: str | None, model: BoostedTrees) -> str:
    """The main text of one page."""
    nodes = parse(page or "")
    return text_of(nodes, kept_nodes(nodes, model.probability(features(nodes))))


def extract_text(pages: DataFrame, page: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) of every page with its main text and n_chars (code points)."""
    model = fit_selector(pages.sparkSession)
    keep = [c for c in (pages.columns if keep is None else keep) if c not in ("text", "n_chars")]
    rows = pages.select(*keep, F.col(page).cast("string").alias("_page"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p, model) for p in batch.column("_page").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=[*keep, "text", "n_chars"])
    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    return rows.mapInArrow(run, ", ".join([*fields, "text string", "n_chars long"]))


def page_text_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(table(spark, sf_dir, "pages"), keep=["page_id", "url"])
