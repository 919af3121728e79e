"""Extract the main text of web pages, with the pages of a host agreeing on where it stands.

Pages of one site share a template. Every page is scored on its own first: the
container with the most prose close to its surface gets the page's vote. A
container is named by the tags and classes that lead to it, without numbers, so
that pages can vote for the same one. Spark counts the votes of each host, and
the text is then taken from the winning container, which also serves pages on
which a long comment or a short article would have misled the score.

Menus, notices, forms and the like are told by their tags, roles and the words
in their class names and left out wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import words
from basketlab.session import new_run_dir

PATH_STEPS = 8
"""Innermost steps that name a container."""
DEPTH_SHARE = 0.7
"""What prose counts for one container further out."""
HEADLINE_GROWTH = 1.5
"""How much longer a text may get by widening the container to the headline."""

_BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset("article blockquote center details div fieldset figure form main section td th".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Tags that close an open one of the same kind, unless one of the second group stands between.
_CLOSED_BY_NEXT = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "option": (("option",), ("select",)),
}
_NOISE_TAGS = frozenset("aside audio button canvas datalist dialog footer label legend nav noscript object search select svg template video".split())
_NOISE_ROLES = frozenset("alert alertdialog complementary contentinfo dialog menu menubar navigation search".split())
_NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs consent cookie cookies footer gdpr login "
    "menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion recommended related share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription toolbar trending".split())
_COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
_HEADER_WORDS = frozenset("header masthead topbar".split())
_ABOUT_LAYOUT = frozenset("has is no with without".split())

_TOKEN = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)>?|[!?/][^>]*+>?)""")
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_RAW_END = {name: re.compile(rf"</{name}(?:[\s/][^>]*+)?(?:>|\Z)", re.I) for name in _RAW}


@dataclass
class Page:
    """The elements of a page in order, each after the one that holds it, and its blocks of text.

    Element 0 is the page itself. noise is the nearest element around one (or
    itself) that may hold no main text; why names the reason.
    """

    tags: list[str] = field(default_factory=lambda: [""])
    steps: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    noise: list[int] = field(default_factory=lambda: [0])
    why: dict[int, str] = field(default_factory=dict)
    headline_in: set[int] = field(default_factory=set)
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


@lru_cache(maxsize=4096)
def _judge(tag: str, classes: str, role: str) -> tuple[str, str]:
    """The step of an element in a path, and why its text may be no main text."""
    names = classes.split()
    step = ".".join([tag, *sorted({re.sub(r"\d+", "#", n) for n in names})])
    if tag in _NOISE_TAGS or role in _NOISE_ROLES:
        return step, "tag"
    found = {w.lower() for n in names for w in _NAME_WORDS.findall(n) if n.lower().split("-")[0] not in _ABOUT_LAYOUT}
    if found & _COMMENT_WORDS:
        return step, "tag"
    if tag == "header" or role == "banner" or found & _HEADER_WORDS:
        return step, "header"
    return step, "name" if tag == "form" or found & _NOISE_WORDS and tag not in ("article", "main") else ""


def read_page(html: str) -> Page:
    """Read a page of any quality in one pass; tags left open are closed as browsers do."""
    page, stack, last = Page(), [0], {}
    text: list[str] = []
    endless: set[str] = set()
    links = at = 0

    def flush() -> None:
        nonlocal links
        if text and (said := " ".join("".join(text).split())):
            page.blocks.append((stack[-1], said, links))
        text.clear()
        links = 0

    def standing(names: tuple[str, ...]) -> int:
        return max((last[n][-1] for n in names if last.get(n)), default=0)

    def close(depth: int) -> None:
        while len(stack) > depth:
            if page.tags[stack[-1]] in _BLOCKS:
                flush()
            tag = page.tags[stack.pop()]
            last[tag].pop()
            if tag in _BLOCKS:
                last["block"].pop()

    while at < len(html):
        token = _TOKEN.search(html, at)
        said = unescape(html[at : token.start() if token else len(html)])
        text.append(said)
        if last.get("a"):
            links += len(said)
        if not token:
            break
        at = token.end()
        comment, closing, tag, attributes = token.groups()
        if comment:
            end = html.find("-->", token.start() + 2)
            at = end + 3 if end >= 0 else len(html)
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if closing:
            depth = standing((tag,))
            if depth and depth >= standing(("td", "th") if tag in _BLOCKS and tag not in ("table", "tbody", "thead", "tfoot", "tr") else ("block",) if tag not in _BLOCKS else ()):
                close(depth)
            continue
        if tag in _RAW:
            end = None if tag in endless else _RAW_END[tag].search(html, at)
            if not end:
                endless.add(tag)
            at = end.end() if end else html.find("<", at) % (len(html) + 1) if tag == "title" else len(html)
            continue
        if tag in _BLOCKS and (depth := standing(("p",))) and depth == standing(("block",)):
            close(depth)
        if tag in _CLOSED_BY_NEXT:
            same, between = _CLOSED_BY_NEXT[tag]
            if (depth := standing(same)) > standing(between):
                close(depth)
        if tag in _BLOCKS:
            flush()
        if tag in _VOID:
            text.append(" ")
            continue
        named = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
        step, why = _judge(tag, f"{named.get('class', '')} {named.get('id', '')}", named.get("role", "").lower())
        element, parent = len(page.tags), stack[-1]
        page.tags.append(tag)
        page.steps.append(step)
        page.parents.append(parent)
        page.noise.append(element if why else page.noise[parent])
        if why:
            page.why[element] = why
        if tag in ("h1", "main"):
            around = page.noise[parent]
            while around and around not in page.headline_in:
                page.headline_in.add(around)
                around = page.noise[page.parents[around]]
        last.setdefault(tag, []).append(len(stack))
        if tag in _BLOCKS:
            last.setdefault("block", []).append(len(stack))
        stack.append(element)
    close(1)
    flush()
    return page


def _header_of(page: Page) -> list[int]:
    """Per element: 0 for main text, -1 for noise, and within a header that header's element.

    What holds the headline is a wrapper, whatever its class names say.
    """
    found = [0] * len(page.tags)
    for element in range(1, len(page.tags)):
        found[element] = found[page.parents[element]]
        why = page.why.get(element)
        if why and found[element] >= 0 and not (why == "name" and element in page.headline_in):
            found[element] = element if why == "header" else -1
    return found


def _path(page: Page, element: int) -> str:
    steps = []
    while element > 0 and len(steps) < PATH_STEPS:
        steps.append(page.steps[element])
        element = page.parents[element]
    return ">".join(reversed(steps))


def best_container(page: Page) -> int | None:
    """The element that holds the page's main text, by the page alone; none without prose."""
    size = len(page.tags)
    state = _header_of(page)
    score, chars, headline = [0.0] * size, [0] * size, [False] * size
    for element, text, links in page.blocks:
        inside_header = state[element] > 0 and page.tags[element] in _HEADINGS
        headline[element] |= page.tags[element] == "h1" and state[element] >= 0
        if state[element] == 0 or inside_header:
            chars[element] += len(text)
        if state[element] == 0 and 2 * links < len(text):
            score[element] += len(text) - links
    for element in range(size - 1, 0, -1):
        parent = page.parents[element]
        score[parent] += score[element] * (DEPTH_SHARE if page.tags[element] in _CONTAINERS else 1)
        chars[parent] += chars[element]
        headline[parent] |= headline[element]
    best = max((e for e in range(size) if not e or page.tags[e] in _CONTAINERS), key=lambda e: (score[e], e))
    if not score[best]:
        return None
    wider = best
    while wider > 0 and page.tags[wider] != "article":
        wider = page.parents[wider]
    if wider > 0:
        return wider
    wider = best
    while wider > 0 and not headline[wider]:
        wider = page.parents[wider]
    return wider if headline[wider] and chars[wider] <= HEADLINE_GROWTH * chars[best] else best


def text_within(page: Page, chosen: list[bool]) -> str:
    """The blocks within the chosen elements, without noise; of headers within them, the headings."""
    state = _header_of(page)
    keep = lambda e: chosen[e] and (state[e] == 0 or state[e] > 0 and page.tags[e] in _HEADINGS and chosen[page.parents[state[e]]] and not chosen[0])
    return "\n\n".join(text for element, text, _ in page.blocks if keep(element))


def main_text(html: str | None, path: str | None) -> str:
    """The text in the containers of this path, or where they have none, in the page's own best one."""
    page = read_page(html or "")

    def within(first: int | None, step: str | None = None) -> str:
        chosen = [first == 0] + [False] * (len(page.tags) - 1)
        for e in range(1, len(chosen)):
            chosen[e] = chosen[page.parents[e]] or e == first or page.steps[e] == step and _path(page, e) == path
        return text_within(page, chosen)

    found = "" if path is None else within(0) if not path else within(None, path.rsplit(">", 1)[-1])
    if found:
        return found
    best = best_container(page)
    return "" if best is None else within(best)


def vote(pages: DataFrame) -> DataFrame:
    """The winning container of each host: host, path, votes. Of equally many votes, the first path wins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, "html"):
            read = [read_page(x or "") for x in block.column("html").to_pylist()]
            best = [best_container(page) for page in read]
            yield pa.RecordBatch.from_arrays([block.column("host"), pa.array([None if b is None else _path(p, b) for p, b in zip(read, best)], pa.string())], ["host", "path"])

    votes = pages.where("host is not null").select("host", "html").mapInArrow(run, "host string, path string")
    counted = votes.where("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes"))
    first = F.min(F.struct((-F.col("votes")).alias("order"), "path", "votes")).alias("first")
    return counted.groupBy("host").agg(first).select("host", "first.path", "first.votes")


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text; blocks are parted by an empty line.

    A null or empty page has an empty text. A page whose url names no host is
    judged alone. Repeated rows are returned as often as they come and vote each
    time; other columns are dropped.

    The winners are written below the shared folder, so that Spark knows their
    size: only a small table is broadcast, otherwise pages are joined by host.
    Hosts that agree with most others need no row in it.
    """
    spark, folder = pages.sparkSession, new_run_dir(pages.sparkSession, "web_text")
    host = F.nullif(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    vote(pages).write.parquet(f"{folder}/winners")
    winners = spark.read.schema("host string, path string, votes long").parquet(f"{folder}/winners")
    common = winners.groupBy("path").count().orderBy(F.desc("count"), "path").first()
    usual = common["path"] if common else None
    winners.where(F.col("path") != usual).select("host", "path").write.parquet(f"{folder}/unusual")
    unusual = spark.read.schema("host string, path string").parquet(f"{folder}/unusual")
    path = F.when(F.col("host").isNotNull(), F.coalesce("path", F.lit(usual)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, "html"):
            texts = [main_text(h, p) for h, p in zip(block.column("html").to_pylist(), block.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([block.column("page_id"), block.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(unusual, "host", "left").select("page_id", "url", "html", path.alias("path")).mapInArrow(run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages and its length."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
