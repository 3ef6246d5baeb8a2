"""Extracting the main text of web pages by tag-path ratios."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.text import read_corpus

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<svg(?=[\s/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""
    r"|<(script|style|noscript|template|svg|textarea|title|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>)"""
    r"|<[!?][^>]*+>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Tags that stay within the line; any other tag begins and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where another of their kind begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Parts of a page that are never its article.
OTHER_TAGS = frozenset("nav header footer aside button select dialog menu head object audio video canvas".split())
#: Words of class, id or role of parts with text that others wrote, which can be longer than the article.
FOREIGN_WORDS = frozenset(
    "ad ads advert advertisement advertising adsense sponsor sponsored cookie cookies consent gdpr comment comments"
    " disqus respond reply replies".split()
)
#: Words that may go with them in the name of a part that holds nothing else ("comment-list", unlike "comments-open").
PART_WORDS = frozenset("area block box container content item list section thread wrapper".split())
#: Words of parts that are seldom the article, but that elements around one have too ("has-sidebar", "long-form").
OTHER_WORDS = frozenset(
    "banner promo promotion nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside"
    " complementary contentinfo notice alert popup modal dialog share sharing social related recommended newsletter"
    " subscribe subscription signup login search pagination pager widget form hidden".split()
)
#: Share of the page's text from which an element isn't taken for text of others, and of its scored text for another part.
FOREIGN_SHARE, OTHER_SHARE = 0.9, 0.1
#: Elements that can hold an article; the others hold lines of one.
HOLDERS = frozenset("html body main article section div table tbody td center".split())
PUNCTUATION = re.compile(r"[.,;:!?。，！？]")
#: Letters from which text with punctuation is taken for a sentence, which menus don't have.
SENTENCE = 40


class Name(NamedTuple):
    """A class, id, role or tag that suggests that an element isn't the article."""

    name: str
    foreign: bool
    exact: bool = False  # names nothing but text of others


class Line(NamedTuple):
    """A line of text in ``runs`` and the elements it is in, from the root, each as (tag, number on the page).

    Each run comes with the names of every element around it that has any.
    """

    runs: tuple[tuple[str, tuple[frozenset[Name], ...]], ...]
    at: tuple[tuple[str, int], ...]


class Block(NamedTuple):
    """The text of a line and the elements it is in."""

    text: str
    at: tuple[tuple[str, int], ...]


def _names(tag: str, attributes: str, in_article: bool) -> frozenset[Name]:
    """Names of an element that hold a word for another part; numbers in them don't count.

    The header of an article holds its title, so there the word says nothing.
    """
    found = {Name("<form>", False)} if tag == "form" else set()
    for name in " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes)).lower().split():
        words = set(re.split(r"[^a-z]+", name)) - ({"header"} if in_article else set())
        if not FOREIGN_WORDS.isdisjoint(words):
            found.add(Name(re.sub(r"\d+", "", name), True, words - {""} <= FOREIGN_WORDS | PART_WORDS))
        elif not OTHER_WORDS.isdisjoint(words):
            found.add(Name(re.sub(r"\d+", "", name), False))
    return frozenset(found)


def page_lines(source: str) -> list[Line]:
    """The lines of a page in order, without those in elements that are never the article."""
    lines: list[Line] = []
    stack: list[tuple[str, int]] = []
    around: list[tuple[frozenset[Name], ...]] = [()]  # for each depth of the stack
    runs: list[tuple[str, tuple[frozenset[Name], ...]]] = []
    number, hidden, at = 0, 0, 0  # hidden: depth of the outermost element that is never article, 0 if none

    def flush() -> None:
        if any(text.strip() for text, _ in runs):
            lines.append(Line(tuple(runs), tuple(stack)))
        runs.clear()

    def enter(tag: str, names: frozenset[Name]) -> None:
        nonlocal number
        number += 1
        stack.append((tag, number))
        around.append((*around[-1], names) if names else around[-1])

    def leave(depth: int) -> None:
        del stack[depth:], around[depth + 1 :]

    for token in TOKEN.finditer(source):
        if not hidden and token.start() > at:
            runs.append((html.unescape(source[at : token.start()]), around[-1]))
        at = token.end()
        _, closing, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            runs.append((" ", around[-1]))
            continue
        names: frozenset[Name] = frozenset()
        in_article = False
        if not (closing or hidden or tag in VOID or tag in ("html", "body")):
            in_article = any(t in ("article", "main") for t, _ in stack)
            names = _names(tag, attributes, in_article)
        if tag in INLINE:
            if names:
                enter(tag, names)
                continue
            if not (closing and any(t == tag for t, _ in stack[-1:])):
                continue
        elif not hidden:
            flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                leave(depth)
        elif tag not in VOID:
            if tag in SELF_CLOSING and stack and stack[-1][0] == tag:
                leave(len(stack) - 1)
            enter(tag, names)
            if not hidden and tag in OTHER_TAGS and not (tag == "header" and in_article):
                hidden = len(stack)
                continue
        if len(stack) < hidden:
            hidden = 0
    if not hidden:
        runs.append((html.unescape(source[at:]), around[-1]))
        flush()
    return lines


def _is_sentence(text: str) -> bool:
    return len(text.strip()) >= SENTENCE and PUNCTUATION.search(text) is not None


def _without(lines: list[Line], gone: set[frozenset[Name]]) -> tuple[list[Line], list[Block]]:
    """The lines that have text outside the elements with the names ``gone``, and that text."""
    kept, blocks = [], []
    for line in lines:
        text = " ".join("".join([text for text, around in line.runs if gone.isdisjoint(around)]).split())
        if text:
            kept.append(line)
            blocks.append(Block(text, line.at))
    return kept, blocks


def page_blocks(source: str) -> list[Block]:
    """The text of a page in order, without parts whose names say that they aren't the article.

    A name counts only where the elements that have it hold a small part of the
    text: one around the article, or around each of its paragraphs, tells nothing.
    Advertisements and comments can be longer than an article, so they go unless
    they hold nearly all of the page or its main heading. However short an article is, parts named as nothing
    but comments or advertisements go if a sentence stands outside them, and menus go as they have no sentence.
    """
    lines = page_lines(source)
    elements = {names for line in lines for _, around in line.runs for names in around}
    gone: set[frozenset[Name]] = set()

    def held(lines: list[Line]) -> tuple[dict[Name, int], int]:
        by_name, total = defaultdict(int), 0
        for line in lines:
            for text, around in line.runs:
                if gone.isdisjoint(around):
                    total += len(text.strip())
                    for name in frozenset().union(*around):
                        by_name[name] += len(text.strip())
        return by_name, total

    if any(name.foreign for names in elements for name in names):
        by_name, total = held(lines)
        headed = {n for x in lines if x.at and x.at[-1][0] == "h1" for _, around in x.runs for names in around for n in names}
        told = any(_is_sentence(text) and all(n.foreign and not n.exact for names in around for n in names) for x in lines for text, around in x.runs)
        foreign = {n for n in by_name if n.foreign and n not in headed and (n.exact and told or by_name[n] < FOREIGN_SHARE * total)}
        gone = {names for names in elements if not foreign.isdisjoint(names)}
    kept, blocks = _without(lines, gone)
    if blocks and any(not name.foreign for names in elements - gone for name in names):
        scores = content_scores(blocks)
        by_name, total = held([x for x, score in zip(kept, scores, strict=True) if score >= max(scores) / 3])
        spoken = {n for x in kept for text, around in x.runs if _is_sentence(text) for names in around for n in names}
        for names in elements - gone:
            others = [n for n in names if not n.foreign]
            if others and all(by_name[n] < (OTHER_SHARE if n in spoken else 1) * total for n in others):
                gone.add(names)
        blocks = _without(kept, gone)[1]
    return blocks


def content_scores(blocks: list[Block]) -> list[float]:
    """A score for each block: text and punctuation per node of its tag path, smoothed and fused.

    Lines of an article share a path that holds much text in few nodes; menus and
    captions have many nodes with little text. Smoothing over the page lets short
    lines between long ones take part in their score.
    """
    chars, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    paths = ["/".join(tag for tag, _ in b.at) for b in blocks]
    for path, block in zip(paths, blocks, strict=True):
        chars[path] += len(block.text)
        marks[path] += len(PUNCTUATION.findall(block.text))
        nodes[path] += 1

    def smooth(values: list[float]) -> list[float]:
        padded = [values[0], *values, values[-1]]
        return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)]

    text = smooth([chars[p] / nodes[p] for p in paths])
    punctuation = smooth([marks[p] / nodes[p] for p in paths])
    return [t * (1 + m) for t, m in zip(text, punctuation, strict=True)]


def main_text(source: str) -> str:
    """The article of a page: its blocks in page order, one per line; empty if it has none.

    The paths whose score reaches a third of the best one's mark the article. It is
    in the innermost element around nearly all of that text that leaves no heading
    outside; everything in it belongs to the article. So does each element beside it
    that holds marked text too, unless the page itself names its ``<article>``.
    """
    blocks = page_blocks(source)
    if not blocks:
        return ""
    scores = content_scores(blocks)
    least = max(scores) / 3
    held: dict[tuple[str, int], int] = defaultdict(int)
    chosen = set()
    for i, (block, score) in enumerate(zip(blocks, scores, strict=True)):
        if score >= least:
            chosen.add(i)
            for element in block.at:
                held[element] += len(block.text)
    most = 0.8 * sum(len(blocks[i].text) for i in chosen)
    named = any(tag == "article" and held[tag, number] >= most for tag, number in list(held))
    inside, beside, depth = list(range(len(blocks))), [], 0
    while True:
        child = {i: blocks[i].at[depth] for i in inside if len(blocks[i].at) > depth}
        best = max((e for e in child.values() if e[0] in HOLDERS), key=lambda e: held.get(e, 0), default=None)
        if best is None or held.get(best, 0) < most:
            break
        outside = [i for i in inside if child.get(i) != best]
        if best[0] not in ("article", "main") and any(t in ("h1", "h2") for i in outside for t, _ in blocks[i].at[-1:]):
            break
        beside += [i for i in outside if i in chosen or child.get(i) in held]
        inside, depth = [i for i in inside if child.get(i) == best], depth + 1
        if best[0] == "article":
            beside = []
            break
        if best[0] == "main" and not named:
            break
    return "\n".join(blocks[i].text for i in sorted(inside + beside))


def extract_articles(pages: DataFrame, source: str = "html") -> DataFrame:
    """The rows of ``pages`` in a struct ``page`` with the main ``text`` of the whole page.

    NULL and empty pages, and pages without text, have an empty one. Repeated rows
    are extracted as rows of their own; other columns may have any name or value.
    Pages are independent, so each is read in the task that scanned it.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            yield pd.Series([main_text(s) if s else "" for s in sources], dtype=object)

    return pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("page"), extract(pages[source]).alias("text"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every landed page."""
    out = extract_articles(read_corpus(spark, folder, "pages"))
    return out.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
