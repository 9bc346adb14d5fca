"""The main text of web pages, by inference on the tree of their elements.

Every block element is content or not. How likely each is depends on what it looks like (its
tag, names in its class or id, the length and link share of its text) and on its parent, as
content elements hold content elements. Messages passed up and down the tree combine both into
exact probabilities. The weights are learned from pages whose markup names their article.
"""

from __future__ import annotations

import math
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.llm.rows import fields, map_rows

SKIPPED = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "canvas", "select", "option", "textarea"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that a start tag ends if they are still open, and those that keep older ones open.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
SCOPES = {"body", "table", "ul", "ol", "dl", "article", "section", "div", "blockquote", "main", "aside", "nav", "footer", "header", "form"}

AROUND = {"nav", "footer", "aside", "form", "button", "menu", "dialog"}
ARTICLE = {"article", "main"}
_BOILERPLATE = regex.compile(
    r"(?<![a-z])(?:ads?|adsbygoogle|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|(?:top|sub|site)nav|menu|breadcrumbs?|pag(?:er|ination)|"
    r"footer|copyright|header|masthead|(?:top|tool|side-?)bar|related|share|social|cookies?|consent|gdpr|notice|alert|disclaimer|popup|modal|"
    r"newsletter|subscribe|comment(?:s|list|form)?|discussion|respond|repl(?:y|ies)|disqus|widget|login|search)(?![a-z])"
)
_TEXT_HEADER = regex.compile(r"(?<![a-z])(?:article|entry|post|story)[-_]header(?![a-z])")
# Parts of names that have such a word but don't mean it: layouts with or without a sidebar, the
# boxes that page builders put around everything, and the header of a text, which has its title.
_LAYOUT = regex.compile(
    r"(?<![a-z])(?:(?:with|without|has|no)[-_][\w-]*|comments?-(?:open|closed)|content-sidebar-wrap|sidebar[\w-]{0,20}layout|(?:elementor|so|panel)-widget|so-panel widget"
    rf")|--[\w-]{{0,20}}sidebar|{_TEXT_HEADER.pattern}"
)
# Surroundings that hold articles of their own: comments, and previews of other pages.
_OTHERS = r"(?:comment(?:s|list)?|repl(?:y|ies)|disqus|related|sponsor\w*|advert\w*)(?![a-z])"
_HOLDS_OTHERS = regex.compile(rf"(?<![a-z]){_OTHERS}|(?<!\S)sidebar(?!\S)")
# An article's names also list its topics, so that only the start of a name tells what it is.
_OTHER_ARTICLE = regex.compile(rf"(?<!\S)(?:div-)?{_OTHERS}")
_HEADER = regex.compile(r"(?<![a-z]|site-)header(?![a-z])")
_CONTENT = regex.compile(r"(?<![a-z])(?:article\w*|content|main|post|entry|story|text|body)(?![a-z])")
_CAPITAL = regex.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_UNFINISHED = regex.compile(r"</?[A-Za-z]|<[!?]")

# What surrounds a page's text has less of it than this. An element with more is a wrapper, whatever
# its name says; among comments and previews only one with nearly everything is.
WRAPPER_SHARE, OTHERS_WRAPPER_SHARE = 0.5, 0.95

# Features of an element and the weight each is expected to have before any page is seen.
PRIOR = {
    "bias": -0.5, "article": 4.0, "around": -5.0, "boilerplate name": -5.0, "content name": 2.0, "page header": -4.0,
    "within article": 3.0, "within around": -8.0, "heading": 0.5, "paragraph": 0.5, "text length": 0.5, "link share": -2.0,
    "no text": 0.5,
}
# Expected log potential of a parent and a child that agree.
AGREEMENT = 1.5


class Element:
    """A block element; ``share`` is its part of the page's text outside links."""

    def __init__(self, parent: int, tag: str, names: str):
        self.parent, self.tag, self.names, self.share = parent, tag, names, 0.0


class PageTree(HTMLParser):
    """Builds the block elements of a page and the runs of text between block borders."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(-1, "body", "")]
        self.open: list[tuple[str, int]] = [("body", 0)]
        self.open_tags = Counter(["body"])
        self.blocks: list[tuple[int, str, float]] = []
        self.run: list[str] = []
        self.linked = self.links = self.skipping = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.blocks.append((self.open[-1][1], text, min(1.0, self.linked / len(text))))
        self.run, self.linked = [], 0

    def close_down_to(self, depth: int) -> None:
        self.end_block()
        for tag, _ in self.open[depth:]:
            self.open_tags[tag] -= 1
            self.links -= tag == "a"
            self.skipping -= tag in SKIPPED
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return  # the end of a head may be left out; only skipped elements in it have text
        if tag in VOID:
            if tag in ("br", "hr", "img"):
                self.run.append(" ")
            return
        if tag in INLINE:
            self.links += tag == "a"
            self.open_tags[tag] += 1
            self.open.append((tag, self.open[-1][1]))
            return
        closes = CLOSES.get(tag, {"p"})
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in closes:
                self.close_down_to(depth)
                break
            if self.open[depth][0] in SCOPES:
                break
        self.end_block()
        names = _CAPITAL.sub("-", " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))).lower()
        self.elements.append(Element(self.open[-1][1], tag, names))
        self.skipping += tag in SKIPPED
        self.open_tags[tag] += 1
        self.open.append((tag, len(self.elements) - 1))

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                if tag in INLINE and all(t in INLINE for t, _ in self.open[depth:]):
                    self.links -= tag == "a"
                    self.open_tags[tag] -= 1
                    del self.open[depth]
                elif tag not in INLINE:
                    self.close_down_to(depth)
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return

    def parse_html_declaration(self, i: int) -> int:
        """Browsers take ``<![`` as a comment up to the next ``>``, whatever follows it."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.run.append(data)
            self.linked += len(data) if self.links else 0


def parse_page(html: str) -> PageTree:
    tree = PageTree()
    tree.feed(html)
    if _UNFINISHED.match(tree.rawdata):
        tree.rawdata = ""  # as in a browser, a tag or comment that the page ends in isn't text
    tree.close()
    tree.end_block()
    for element, text, links in tree.blocks:
        tree.elements[element].share += len(text) * (1 - links)
    for e in reversed(tree.elements[1:]):
        tree.elements[e.parent].share += e.share
    whole = tree.elements[0].share or 1.0
    for e in tree.elements:
        e.share /= whole
    return tree


def named_around(element: Element, in_article: bool) -> bool:
    """Whether the names of an element say that it surrounds content; an article's own header doesn't."""
    if element.tag == "main" or not _BOILERPLATE.search(element.names):
        return False
    names = _LAYOUT.sub(" ", element.names)
    if element.share > (OTHERS_WRAPPER_SHARE if _HOLDS_OTHERS.search(names) else WRAPPER_SHARE):
        return False
    if element.tag == "article":
        return _OTHER_ARTICLE.search(names) is not None
    return _BOILERPLATE.search(_HEADER.sub(" ", names) if in_article else names) is not None


def among_others(tree: PageTree) -> list[bool]:
    """Which elements are or lie in comments, previews of other pages or asides: articles there aren't the page's own.

    A form doesn't count, as some sites put the whole page into one.
    """
    found: list[bool] = []
    for at, e in enumerate(tree.elements):
        if e.tag == "main" or not at:
            found.append(False)
        elif found[e.parent] or e.tag in AROUND and e.tag != "form":
            found.append(True)
        else:
            found.append(named_around(e, False) and (e.tag == "article" or _HOLDS_OTHERS.search(_LAYOUT.sub(" ", e.names)) is not None))
    return found


def describe(tree: PageTree, show_tags: bool = True) -> np.ndarray:
    """A row of features for each element, in the order of PRIOR.

    With ``show_tags`` off, elements that name their role by their tag look like plain ones.
    """
    lengths, links = [0] * len(tree.elements), [0.0] * len(tree.elements)
    for element, text, share in tree.blocks:
        lengths[element] += len(text)
        links[element] += len(text) * share
    rows: list[list[float]] = []
    others = among_others(tree)
    for at, e in enumerate(tree.elements):
        above = rows[e.parent] if at else [0.0] * len(PRIOR)
        article = float(show_tags and e.tag in ARTICLE and not others[at])
        around = float(show_tags and e.tag in AROUND and not (e.tag == "form" and e.share > WRAPPER_SHARE))
        in_article = max(above[1], above[6])
        boilerplate = float(named_around(e, in_article > 0))
        named_content = float(not boilerplate and _CONTENT.search(e.names) is not None)
        # What surrounds an article ends at it, and what it holds ends at the next surrounding element.
        within_article = in_article * (1 - max(around, boilerplate))
        within_around = max(above[2], above[3], above[5], above[7]) * (1 - article)
        rows.append([
            1.0, article, around, boilerplate, named_content,
            float(show_tags and e.tag == "header" and not within_article and not _TEXT_HEADER.search(e.names)),
            within_article, within_around, float(len(e.tag) == 2 and e.tag[0] == "h" and e.tag[1].isdigit()), float(e.tag == "p"),
            math.log1p(lengths[at]) / 5, links[at] / lengths[at] if lengths[at] else 0.0, float(not lengths[at]),
        ])
    return np.array(rows)


def named_surroundings(described: np.ndarray) -> list[bool]:
    """Which elements say themselves that they surround content: an advert tells nothing of its parent."""
    return described[:, [2, 3, 5]].any(axis=1).tolist()


def marginals(parents: list[int], scores: list[float], agreement: float, apart: list[bool]) -> tuple[list[float], float]:
    """Sum-product on the tree: each element's probability of being content, and the expected
    number of parents and children that agree.

    ``scores`` are log-odds of content, and elements that are ``apart`` have no potential with their
    parent. Elements come after their parents. Messages are kept as log-odds, one number per edge.
    """
    def message(odds: float, at: int) -> float:
        return 0.0 if apart[at] else _log_add(odds + agreement, 0.0) - _log_add(odds, agreement)

    up, below = [0.0] * len(scores), list(scores)
    for at in range(len(scores) - 1, 0, -1):
        up[at] = message(below[at], at)
        below[parents[at]] += up[at]
    odds, agree = list(below), 0.0
    for at in range(1, len(scores)):
        rest = odds[parents[at]] - up[at]
        odds[at] = below[at] + message(rest, at)
        if apart[at]:
            continue
        both, neither = rest + below[at] + agreement, agreement
        agree += 1 / (1 + math.exp(min(700.0, _log_add(rest, below[at]) - _log_add(both, neither))))
    return [1 / (1 + math.exp(-max(-700.0, min(700.0, o)))) for o in odds], agree


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def article_elements(tree: PageTree) -> list[bool] | None:
    """Which elements belong to the article that the markup names; None if it names none."""
    inside: list[bool] = []
    named, others = False, among_others(tree)
    for at, e in enumerate(tree.elements):
        start, within = e.tag in ARTICLE and not others[at], bool(at) and inside[e.parent]
        named |= start
        inside.append((start or within) and e.tag not in AROUND and not named_around(e, within))
    return inside if named else None


def train_page_model(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = 200, rounds: int = 30, prior_strength: float = 5.0
) -> tuple[np.ndarray, float]:
    """Feature weights and agreement, fitted on ``sample`` pages whose markup names an article.

    Each page is used twice, the second time without the tags that name an element's role, so
    that the look of the text counts as well. ``prior_strength`` pages' worth of evidence keeps
    weights near PRIOR; features that no sampled page shows stay there.
    """
    named = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]"))
    key = F.xxhash64(id_col)
    # Only keys are sorted; then the pages up to the last chosen key are fetched.
    last = named.select(key.alias("_key")).distinct().orderBy("_key").limit(sample).agg(F.max("_key")).first()[0]
    chosen = named.where(key <= last) if last is not None else named.limit(0)
    rows = chosen.select(key.alias("_key"), html_col).orderBy("_key", html_col).limit(sample).collect()
    examples = []
    for _, html in rows:
        tree = parse_page(html)
        inside = article_elements(tree)
        if inside is not None:
            labels, parents = np.array(inside, float), [e.parent for e in tree.elements]
            for shown in (True, False):
                described = describe(tree, shown)
                apart = named_surroundings(described)
                same = sum(inside[at] == inside[p] for at, p in enumerate(parents) if at and not apart[at])
                examples.append((described, parents, labels, apart, same))
    prior = np.array(list(PRIOR.values()))
    weights, agreement = prior.copy(), AGREEMENT
    elements = sum(len(e[2]) for e in examples) or 1
    for _ in range(rounds if examples else 0):
        slope, edge_slope = prior_strength * (prior - weights), prior_strength * (AGREEMENT - agreement)
        for described, parents, labels, apart, same in examples:
            chances, agree = marginals(parents, (described @ weights).tolist(), agreement, apart)
            slope += described.T @ (labels - np.array(chances))
            edge_slope += same - agree
        weights = weights + 2.0 * slope / elements
        agreement = max(0.0, agreement + 2.0 * edge_slope / elements)
    return weights, agreement


def main_text(html: str, weights: np.ndarray, agreement: float) -> str:
    """Text of the blocks in elements that are more likely content than not, joined by blanks."""
    tree = parse_page(html)
    described = describe(tree)
    parents = [e.parent for e in tree.elements]
    chances, _ = marginals(parents, (described @ weights).tolist(), agreement, named_surroundings(described))
    return " ".join(text for element, text, _ in tree.blocks if chances[element] > 0.5)


def extract_text(pages: DataFrame, model: tuple[np.ndarray, float], id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The id and the main ``text`` of every page, white space within a block as one blank.

    Null and empty pages, and pages without content, have an empty text; repeated rows are each
    extracted.
    """
    schema = fields(pages, id_col, ("text", "string"))
    source = pages.select(id_col, F.coalesce(F.col(html_col), F.lit("")).alias("_html"))
    return map_rows(source, lambda key, html: [(key, main_text(html, *model))], schema)
