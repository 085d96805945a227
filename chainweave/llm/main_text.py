"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave.llm.tables import read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))""", re.S
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SPACE = re.compile(r"\s+")
PUNCTUATION = re.compile(r"[.,;:!?…。，]")
#: Elements without text of their own, and those whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
BOILERPLATE = set("nav header footer aside form button select menu dialog head".split())
NOTICE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|nav(?:bar|igation)?|menu|"
    r"breadcrumbs?|sidebar|widget|footer|header|masthead|comments?|disqus|replies|respond|share|social|related|newsletter|subscribe|"
    r"complementary|contentinfo|search|pagination)(?:$|[\s_-])"
)
#: Names that hide an element whatever it holds.
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond|related)(?:$|[\s_-])")
ROOTS = "article", "main"
SHOWN, WRAPPED, HIDDEN = range(3)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Lists, tables and quotes, which belong to the text around them.
PARTS = set("ul ol li dl dt dd pre blockquote figure figcaption table caption thead tbody tfoot tr td th".split())
#: Scores of content and of the rest differ at least by this factor.
APART = 3
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    hidden: int  # WRAPPED: only by names of elements that hold a whole article, or of any without one
    linked: bool = False  # most of it is link text

    @property
    def tags(self) -> list[str]:
        return [name.partition(".")[0] for name in self.path]


def text_blocks(page: str) -> Iterator[Block]:
    """The texts between block tags, each with its root-to-leaf tag path."""
    stack: list[tuple[str, str, int]] = []  # tag, name in paths, hidden
    parts: list[str] = []
    links: list[str] = []
    at, in_link = 0, False

    def block() -> Iterator[Block]:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        linked = 2 * len(SPACE.sub(" ", html.unescape("".join(links))).strip()) > len(text)
        parts.clear()
        links.clear()
        if text:
            root = next((i for i, (tag, _, _) in enumerate(stack) if tag in ROOTS), len(stack))
            hidden = max((HIDDEN if h and i > root else h for i, (_, _, h) in enumerate(stack)), default=SHOWN)
            yield Block(tuple(name for _, name, _ in stack), text, hidden, linked)

    while found := TOKEN.search(page, at):
        parts.append(page[at : found.start()])
        if in_link:
            links.append(parts[-1])
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if tag == "a":
            in_link = not closing
        if not tag or tag in INLINE:
            continue
        if tag in VOID:
            parts.append(" ")
            continue
        yield from block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        ends = ENDS.get(tag, set()) | ({"p"} if tag in ENDS_P else set())
        if stack and stack[-1][0] in ends:
            stack.pop()
        marks = " ".join(m.strip("\"'").lower() for m in ATTRIBUTE.findall(found[3] or ""))
        hidden = SHOWN
        if tag in BOILERPLATE:
            hidden = HIDDEN
        elif tag not in ("html", "body", *ROOTS) and NOTICE.search(marks):
            hidden = HIDDEN if COMMENTS.search(marks) else WRAPPED
        stack.append((tag, f"{tag}.{marks}" if marks else tag, hidden))
    parts.append(page[at:])
    yield from block()


def path_scores(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """Per tag path the fused ratio of text and of punctuation to its nodes, smoothed among neighbours under one parent."""
    length, marks, nodes = defaultdict(float), defaultdict(float), defaultdict(int)
    for b in blocks:
        length[b.path] += len(b.text)
        marks[b.path] += len(PUNCTUATION.findall(b.text))
        nodes[b.path] += 1
    fused = {p: length[p] / n * (1 + marks[p] / n) for p, n in nodes.items()}
    total = defaultdict(float)
    for i, b in enumerate(blocks):
        near = [x.path for x in blocks[max(0, i - 1) : i + 2] if x is not b and _paragraphs(x, b)]
        total[b.path] += (fused[b.path] + sum(0.25 * (fused[p] - fused[b.path]) for p in near)) / nodes[b.path]
    return total


def _paragraphs(x: Block, y: Block) -> bool:
    return x.path[:-1] == y.path[:-1] and x.tags[-1:] == y.tags[-1:] == ["p"]


def least_score(scores: list[float]) -> float:
    """The lowest score of content: the scores' logarithms in two groups of least variance, or in one if the two lie close."""
    values = np.sort(np.log1p(scores))
    cuts = range(1, len(values))
    cut = min(cuts, key=lambda i: values[:i].var() * i + values[i:].var() * (len(values) - i), default=0)
    if not cut or values[cut:].mean() - values[:cut].mean() < np.log(APART):
        cut = 0
    return float(np.expm1(values[cut])) * (1 - 1e-9)


def _shown(blocks: list[Block]) -> list[Block]:
    """The blocks that aren't hidden, or those in an element that is named like a notice but holds the article."""
    shown = [b for b in blocks if b.hidden == SHOWN]
    wrapped = [b for b in blocks if b.hidden == WRAPPED]
    holds_article = any(not {*ROOTS, "h1"}.isdisjoint(b.tags) for b in wrapped)
    if holds_article and not any(r in b.tags for b in shown for r in ROOTS):
        if sum(len(b.text) for b in wrapped) > sum(len(b.text) for b in shown):
            return wrapped
    return shown


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by one space, empty if there is none.

    Tag paths in the upper of two groups of scores hold content.  Menus, notices
    and other hidden parts never do.  Inside an ``article`` or ``main`` element
    all other text belongs to it too, but for links before the first text beside
    them.  Elsewhere lists, tables and quotes under the same parent as content
    belong to it unless they are mostly links, and so do headings directly
    before it.
    """
    blocks = _shown(list(text_blocks(page or "")))
    rooted = False
    for root in ROOTS:
        if inside := [b for b in blocks if root in b.tags]:
            blocks, rooted = inside, True
            break
    heading = [not HEADINGS.isdisjoint(b.tags) for b in blocks]
    scored = [b for b, h in zip(blocks, heading) if not h and not b.linked] or [b for b, h in zip(blocks, heading) if not h] or blocks
    if not scored:
        return ""
    scores = path_scores(scored)
    least = least_score(list(scores.values()))
    chosen = {p for p, score in scores.items() if score >= least}

    def parent(b: Block) -> tuple[str, ...]:
        depth = len(b.path)
        while depth and b.tags[depth - 1] in PARTS | {"p"}:
            depth -= 1
        return b.path[:depth]

    if rooted:
        begun: set[tuple[str, ...]] = set()
        texts = []
        for b, is_heading in zip(blocks, heading):
            if is_heading or not b.linked or b.tags[-1] == "p" or b.path in chosen or parent(b) in begun:
                texts.append(b.text)
                begun.add(parent(b))
        return " ".join(texts)
    parents = {parent(b) for b in scored if b.path in chosen}
    kept: list[str] = []
    follows = False  # content comes next
    for b, is_heading in zip(reversed(blocks), reversed(heading)):
        if not is_heading or b.path in chosen:
            beside = not b.linked and not PARTS.isdisjoint(b.tags[len(parent(b)) :]) and parent(b) in parents
            follows = b.path in chosen or beside
        if follows:
            kept.append(b.text)
    return " ".join(reversed(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The input with ``text`` (in place of a column of that name), the main text of each whole page; a null page has an empty one."""

    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return batch.map(main_text)

    return pages.withColumn("text", extract(F.coalesce("html", F.lit(""))))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
