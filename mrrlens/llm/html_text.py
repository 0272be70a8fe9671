"""Main text of web pages by deducing the template that a host's pages share.

Tokens of a page are its containers (elements by their path of tags and
classes) and its text blocks. Tokens with the same occurrence vector, the number
of times they occur on each distinct page of the host, form an equivalence class. Classes
that are large and frequent enough are the template; the containers' paths nest
them into each other. What remains between template tokens are slots, and the slot
that holds the article is the main text. Beside the article, blocks that belong to the template
are left out; within it only what stands on every page, such as a notice, and no heading: articles
share those.

An occurrence vector is kept as a sum of its counts times a random number for
each page, so vectors add up across tasks and no host is gathered in one place.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Container, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlens.functions.arrow_maps import map_batches
from mrrlens.llm.url_templates import host_of
from mrrlens.session import new_run_dir

# Elements that never hold article text; the first group's content is no markup.
HIDDEN = ("script", "style", "noscript", "template", "textarea", "select", "iframe", "svg", "title")
ASIDE = {"nav", "footer", "button", "menu", "dialog"}
# Elements that may hold the article too, and parts of class names, ids and roles that hint at
# something beside it. Page builders put everything in widgets, so these are no hint.
MAYBE = {"aside", "form"}
BESIDE = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus",
    "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "pagination", "popup", "promo", "promoted", "recommended", "related", "replies", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
}
# Words for any box or its place. What a name says is in the last word before them: "related-posts" is
# something related, "related-work" is work.
BOXES = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "card", "container", "content",
    "form", "group", "icons", "inner", "item", "items", "left", "link", "links", "list", "media", "module", "outer",
    "panel", "posts", "right", "row", "section", "slot", "text", "top", "unit", "widget", "wrap", "wrapper",
}
ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "button", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "ins", "kbd", "label", "mark", "q", "ruby", "rp", "rt", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Blocks of text; all other block elements are containers.
TEXTUAL = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote", "td", "th", "tr", "dd",
           "dt", "figcaption", "caption", "summary", "address"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "dt", "th", "caption", "summary"}
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<svg(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
    rf"|<(?P<hidden>{'|'.join(HIDDEN)})(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)>""",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
ROOT = 0
# Share of a page's text that the container of an article without its own element holds.
MAIN_SHARE = 0.7
# Columns of a page's tokens: number of occurrences, depth and text size of each.
PAGE_TOKENS = {
    "host": pa.string(), "content": pa.int64(), "page_size": pa.int64(), "token": pa.list_(pa.int64()),
    "n": pa.list_(pa.int64()), "depth": pa.list_(pa.int32()), "size": pa.list_(pa.int64())}
# Tokens of all hosts' templates that a task may hold in memory (8 bytes each); more are joined by shuffling.
BROADCAST_TOKENS = 2_000_000


@lru_cache(maxsize=100_000)
def described(rest: str) -> tuple[str, frozenset[str]]:
    """First class name of a tag and the telling word of each of its class names, ids and roles."""
    first, parts = "", set()
    for kind, *values in NAMES.findall(rest):
        names = "".join(values).split()
        if kind.lower() == "class" and names:
            first = names[0]
        for name in names:
            words = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()
            found = re.findall("[a-z]+", words)
            if found and found[0] not in ("has", "no", "with"):
                while len(found) > 1 and found[-1] in BOXES:
                    found.pop()
                parts.add(found[-1])
    return first, frozenset(parts)


@lru_cache(maxsize=100_000)
def nested(parent: int, name: str, label: str) -> int:
    """Token of a container: a hash of its path."""
    return xxhash.xxh64_intdigest(f"{parent}/{name}.{re.sub('[0-9]+', '0', label)}") >> 1


class Element(NamedTuple):
    """A container or marked part of a page: its enclosing element's place in the page, its path's token,
    depth and kind."""

    parent: int
    token: int
    depth: int
    kind: str


class Block(NamedTuple):
    """A text block: its element's place in the page, characters outside links, whether it has a
    tag of its own, such as a paragraph, and whether that is a heading."""

    text: str
    element: int
    weight: int
    textual: bool
    heading: bool


def parse(page: str) -> tuple[list[Block], list[Element]]:
    """All text blocks and elements of a page, the root first and parents before their children.

    Character references are decoded, and white space in a block, line breaks
    included, is one space.
    """
    blocks: list[Block] = []
    elements = [Element(ROOT, ROOT, 0, "")]
    # Open tags: name, element around their text, whether they are in an article.
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    text: list[str] = []
    # Characters in links, the marked inline element of the block, and whether text stands outside it.
    linked, marked, mixed, in_link = 0, 0, False, False

    def add(piece: str):
        nonlocal linked, mixed
        text.append(piece)
        if in_link:
            linked += len(piece)
        if stack[-1][0] not in INLINE and not piece.isspace():
            mixed = True

    def end_block():
        nonlocal linked, marked, mixed, in_link
        if text:
            joined = " ".join(references.unescape("".join(text)).split())
            if joined:
                name, element, _ = next(x for x in reversed(stack) if x[0] not in INLINE)
                # A marked inline element within a sentence belongs to the sentence.
                blocks.append(Block(joined, marked if marked and not mixed else element,
                                    max(len(joined) - linked, 0), name in TEXTUAL, name in HEADINGS))
                in_link = False
            text.clear()
        linked, marked, mixed = 0, 0, False

    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in VOID:
            if name == "hr":
                end_block()
            elif name == "br":
                text.append(" ")
            continue
        if "-" in name and next(x for x in reversed(stack) if x[0] not in INLINE)[0] in TEXTUAL:
            continue  # a custom element, such as an icon, within a sentence
        if name == "a":
            in_link = not tag["end"] and "href" in tag["rest"].lower()
        if tag["end"]:
            if name not in INLINE:
                end_block()
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if place:
                del stack[place:]
            continue
        label, parts = described(tag["rest"])
        if name not in INLINE:
            end_block()
            while stack[-1][0] in INLINE:
                stack.pop()
            if stack[-1][0] == "p" or (stack[-1][0] == name and name in TEXTUAL):
                stack.pop()
        _, around, in_article = stack[-1]
        kind = ""
        if name in ARTICLE:
            kind = "article"
        elif name in ASIDE:
            kind = "aside"
        elif name not in ("html", "body") and (
                not BESIDE.isdisjoint(parts) or name in MAYBE
                or (not in_article and (name == "header" or "header" in parts))):
            kind = "header" if BESIDE.isdisjoint(parts) and name not in MAYBE else "hint"
        if name in INLINE and not kind:
            if stack[-1][0] in INLINE and stack[-1][0] == name:
                stack.append(stack[-1])
            continue
        if kind or name not in TEXTUAL:
            parent = elements[around]
            elements.append(Element(around, nested(parent.token, name, label), parent.depth + 1, kind))
            if name in INLINE:
                marked = marked or len(elements) - 1
                stack.append((name, around, in_article))
                continue
            around = len(elements) - 1
        stack.append((name, around, in_article or name in ARTICLE))
    if at < len(page):
        add(page[at:])
    end_block()
    return blocks, elements


def sums(elements: list[Element], values: list[int]) -> list[int]:
    """The values of elements with those of all elements in them."""
    total = list(values)
    for i in range(len(elements) - 1, 0, -1):
        total[elements[i].parent] += total[i]
    return total


def parts_beside(blocks: list[Block], elements: list[Element], main: Container[int] = ()) -> list[bool]:
    """Which elements stand beside the article.

    Elements for navigation do unless they hold an article. A name or tag that only hints at it
    counts for small parts: not for one that holds the article, most of the text around it together with
    its like, or a token of ``main``.
    """
    beside = [False] * len(elements)
    if not any(e.kind for e in elements):
        return beside
    own = [0] * len(elements)
    for block in blocks:
        own[block.element] += block.weight
    # The article and the marked part that each element is in, if any.
    article, marked = [0] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        article[i] = i if e.kind == "article" else article[e.parent]
        marked[i] = e.kind in ("aside", "hint", "header") or marked[e.parent]
    in_articles = sums(elements, [n if a else 0 for n, a in zip(own, article, strict=True)])
    # Text of the article elements in each element.
    holds = [0] * len(elements)
    for i in range(len(elements) - 1, 0, -1):
        if elements[i].kind == "article":
            holds[i] = in_articles[i]
        holds[elements[i].parent] += holds[i]
    clear = sum(n for n, a, m in zip(own, article, marked, strict=True) if a and not m)
    navigation = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        navigation[i] = navigation[e.parent] or (e.kind == "aside" and not holds[i])
    if clear:
        # With an article elsewhere, only paragraphs and the like weigh as text outside it.
        for block in blocks:
            if not (block.textual or article[block.element]):
                own[block.element] -= block.weight
    size = sums(elements, [0 if n else x for n, x in zip(navigation, own, strict=True)])
    alike = Counter()
    for i, e in enumerate(elements):
        if e.kind in ("hint", "header"):
            alike[e.token] += size[i]
    for i, e in enumerate(elements[1:], 1):
        if beside[e.parent] or navigation[i]:
            beside[i] = True
        elif e.kind == "header" and main and not clear:
            # The template tells the site's header from the article's.
            continue
        elif e.kind in ("aside", "hint", "header") and e.token not in main:
            most = 2 * max(alike[e.token], size[i]) > size[article[e.parent]]
            beside[i] = holds[i] < clear if holds[i] else not most
    return beside


def block_token(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), seed=1) >> 1


def text_sizes(blocks: list[Block], elements: list[Element], beside: list[bool]) -> list[int]:
    """Text outside links that each element holds, without parts beside the article."""
    own = [0] * len(elements)
    for block in blocks:
        if not beside[block.element]:
            own[block.element] += block.weight
    return sums(elements, own)


def article_blocks(blocks: list[Block], elements: list[Element], beside: list[bool],
                   main: Sequence[int] = ()) -> list[tuple[Block, bool]]:
    """Text blocks of the slot that holds the article, and whether each lies in the slot's core.

    The slot's core are the outermost article elements if they hold most of the text, else the first
    container of ``main`` on the page or the deepest with most of the text. The slot reaches out to text
    that stands directly in the containers around the core, such as a title and a lead, and without article
    elements to all paragraphs and the like. Links outside the core are navigation.
    """
    size = text_sizes(blocks, elements, beside)
    core = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        core[i] = not beside[i] and (core[e.parent] or e.kind == "article")
    in_articles = sum(b.weight for b in blocks if core[b.element])
    if not any(core[b.element] for b in blocks) or 2 * in_articles < size[0]:
        present = {e.token for i, e in enumerate(elements) if not beside[i] and size[i]}
        token = next((t for t in main if t in present), None)
        if token is None:
            large = [i for i, n in enumerate(size) if n and n >= MAIN_SHARE * size[0]] or [0]
            token = elements[max(large, key=lambda i: (elements[i].depth, -i))].token
        core = [False] * len(elements)
        for i, e in enumerate(elements):
            core[i] = not beside[i] and (core[e.parent] or e.token == token)
    holds_core = sums(elements, core)
    marked = any(c and e.kind == "article" for c, e in zip(core, elements, strict=True))
    return [(b, core[b.element]) for b in blocks if core[b.element] or (
        b.weight and not beside[b.element] and (holds_core[b.element] or (b.textual and not marked)))]


def token_vectors(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Occurrence vectors and text sizes of all tokens of each host.

    Pages of a host with the same main text count once, whatever surrounds it, so
    that an article served under many addresses does not look like a template.
    """
    def count(batches):
        for batch in batches:
            rows = []
            for host, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                blocks, elements = parse(page or "")
                beside = parts_beside(blocks, elements)
                size = text_sizes(blocks, elements, beside)
                counts, kinds = Counter(block_token(b.text) for b in blocks), {}
                for e, n in zip(elements, size, strict=True):
                    counts[e.token] += 1
                    kinds[e.token] = (e.depth, kinds.get(e.token, (0, 0))[1] + n)
                content = block_token("\n".join(b.text for b, _ in article_blocks(blocks, elements, beside))
                                      or "\n".join(b.text for b in blocks))
                found = [(t, n, *kinds.get(t, (-1, 0))) for t, n in sorted(counts.items())]
                rows.append((host, content, size[0], *map(list, zip(*found, strict=True))))
            columns = list(zip(*rows, strict=True)) or [()] * len(PAGE_TOKENS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, PAGE_TOKENS.values(), strict=True)], list(PAGE_TOKENS))

    read = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    lists = ("token", "n", "depth", "size")
    number = F.shiftrightunsigned("content", 32)
    return (map_batches(read, count, "host string, content long, page_size long, token array<long>, "
                                     "n array<long>, depth array<int>, size array<long>")
            .groupBy("host", "content").agg(F.min(F.struct("page_size", *lists)).alias("page"))
            .select("host", "content", "page.page_size",
                    F.inline(F.arrays_zip(*(F.col(f"page.{c}").alias(c) for c in lists))))
            .groupBy("host", "token")
            .agg(F.max("depth").alias("depth"), F.sum(F.col("n") * number).alias("vector"),
                 F.count("*").alias("pages"), F.sum("size").alias("size"),
                 F.sum("page_size").alias("page_size"), F.max("n").alias("most")))


def host_templates(vectors: DataFrame, min_pages: int = 10, min_tokens: int = 2,
                   min_share: float = 0.1) -> DataFrame:
    """Template of each host: ``(host, main array<long>, repeated array<long>, always array<long>)``.

    A class is valid if it has at least ``min_tokens`` tokens that occur once a
    page, on at least ``min_pages`` pages and ``min_share`` of the host's. ``main``
    are the containers that hold most of the pages' text, deepest first; ``repeated`` are the text
    blocks of the template and ``always`` those in the page root's class, which stand on every page.
    """
    host_pages = vectors.filter(F.col("token") == ROOT).select("host", F.col("pages").alias("all"))
    once = vectors.filter((F.col("most") == 1) & (F.col("pages") >= min_pages))
    best = F.struct((-F.col("depth")).alias("up"), "token")
    holds = (F.col("size") > 0) & (F.col("size") >= MAIN_SHARE * F.col("page_size"))
    return (once.groupBy("host", "vector", "pages")
            .agg(F.count("*").alias("tokens"), F.max("depth").alias("deepest"),
                 F.collect_list(F.when((F.col("depth") > 0) & holds, best)).alias("main"),
                 F.collect_list(F.when(F.col("depth") < 0, F.col("token"))).alias("repeated"),
                 F.bool_or(F.col("token") == ROOT).alias("on_all"))
            .filter((F.col("tokens") >= min_tokens) & (F.col("deepest") >= 0))
            .join(host_pages, "host").filter(F.col("pages") >= min_share * F.col("all"))
            .groupBy("host").agg(F.array_sort(F.flatten(F.collect_list("main"))).alias("main"),
                                 F.flatten(F.collect_list("repeated")).alias("repeated"),
                                 F.flatten(F.collect_list(F.when(F.col("on_all"), F.col("repeated")))).alias("always"))
            .select("host", F.col("main.token").alias("main"), "repeated", "always"))


def article_text(page: str, main: list[int], repeated: list[int], always: list[int] | None = None) -> str:
    """Text of the slot that holds the article, its blocks joined by line breaks."""
    blocks, elements = parse(page)
    template, notices = set(repeated), set(always or [])
    beside = parts_beside(blocks, elements, set(main))

    def is_template(block: Block, in_core: bool) -> bool:
        if in_core:
            return bool(notices) and not block.heading and block_token(block.text) in notices
        return bool(template) and block_token(block.text) in template

    return "\n".join(b.text for b, in_core in article_blocks(blocks, elements, beside, main)
                     if not is_template(b, in_core))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """Main text of every page: ``(id_col, url_col, text, n_chars)``, one row per input row.

    A NULL or empty page has an empty text. Pages of hosts with too few pages for
    a template are read on their own.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "page_templates")
    host_templates(token_vectors(pages, url_col, html_col)).write.parquet(folder)
    templates = spark.read.parquet(folder)
    tokens = templates.agg(F.sum(F.size("main") + F.size("repeated") + F.size("always") + 4)).first()[0]
    if (tokens or 0) <= BROADCAST_TOKENS:
        templates = F.broadcast(templates)

    def extract(batches):
        for batch in batches:
            texts = [article_text(page or "", main or [], *(x or [] for x in template)) for page, main, *template
                     in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], [id_col, url_col, "text", "n_chars"])

    joined = (pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"),
                           F.col(html_col).alias("_html"), host_of(F.col(url_col)).alias("host"))
              .join(templates, "host", "left").select("_id", "_url", "_html", "main", "repeated", "always"))
    kind = pages.schema[id_col].dataType.simpleString()
    return map_batches(joined, extract,
                       f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long")
