"""Extracting the main text of web pages with templates deduced from each host's pages.

A page's tokens are its elements, told apart by the path of elements around them,
and its runs of text outside articles.  Tokens of a host that occur equally often
on each of its pages share an occurrence vector and form an equivalence class.
Classes of several tokens that most of the host's pages have are valid and make up
its template, nested by their paths.  Text that differs from page to page fills the
template's slots.  The slot to extract is the innermost element of the template that
holds most of that text, without the text that belongs to the template itself; names
and tags decide between elements that hold about as much.
Occurrence vectors are summed up as hashes, so even a host with most of all pages
is no task of its own.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import text_slices
from strata.llm.tables import sent_whole
from strata.session import materialise
from strata.sources.tables import read_table

#: Tokens that a valid equivalence class has at least.
CLASS_TOKENS = 3
#: Hosts need this many pages before repeated text counts as template text.  On smaller ones, where
#: two copies of an article would look like a template, text that is repeated outside side elements stays.
REPEATING_PAGES = 5
#: Templates of hosts that are sent to all executors, at most.
TEMPLATE_ROWS = 200_000

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|</?[a-zA-Z][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
_CLOSED_BY_SIBLING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",),
                      "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_CLOSES_PARAGRAPH = frozenset("""address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header
    hr main nav ol p pre section table ul""".split())
_ASIDE_TAGS = frozenset("head nav button select iframe object dialog menu".split())
# Side elements that on some sites are around the whole page, as are those with the names below.
_MOSTLY_ASIDE_TAGS = frozenset("aside footer form header".split())
# Elements that hold one part of a text each, so none of them is a slot for all of it.
_TEXT_PARTS = _INLINE | frozenset("blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th tr ul".split())
_ASIDE_NAMES = re.compile(r"""(?<![a-z])(?<!with-)(?<!has-)(?<!no-)(ads?|advert\w*|banner|sidebar|comments?|cookies?|consent|
    notice|footer|masthead|menu|nav|navbar|navigation|promo|popup|modal|share|sharing|social|related|newsletter|subscribe|
    sponsor\w*|breadcrumbs?|widget|disqus|search|contentinfo|complementary|alert)(?![a-z])""", re.I | re.X)


@dataclass(slots=True)
class Element:
    """An open element: its path, whether it is set aside, and whether the main element is around it.

    ``named`` is the path of the innermost element around it that is set aside but could
    be around the article, and ``out`` says whether one that can't is around it.
    """
    tag: str
    path: str
    aside: bool
    main: bool
    article: bool
    named: str = ""
    out: bool = False


def text_runs(page: str, main: str | None = None) -> Iterator[tuple[Element, int, str, bool]]:
    """``element, block, text, linked`` of each run of text, with references decoded.

    Each element also gives an empty text where it starts.
    ``main`` is the path of the element whose text is wanted; whether it stands in
    something set aside doesn't matter then.  Elements that were left open are
    closed where the next one implies it.
    """
    root = Element("", "", False, main == "", False)
    stack, block, position = [root], 0, 0
    for mark in _MARKUP.finditer(page):
        if mark.start() > position:
            yield stack[-1], block, html.unescape(page[position:mark.start()]), any(e.tag == "a" for e in stack)
        position = mark.end()
        if mark[3] is None:
            continue
        tag = mark[3].lower()
        if tag not in _INLINE:
            block += 1
        if mark[2]:
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        closed = _CLOSED_BY_SIBLING.get(tag, ()) + (("p",) if tag in _CLOSES_PARAGRAPH else ())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in closed:
                del stack[depth:]
                break
            if stack[depth].tag not in _INLINE:
                break
        if tag == "br":
            yield stack[-1], block, " ", False
        if tag in _VOID:
            continue
        above = stack[-1]
        names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(mark[4])) if mark[4] else ""
        path = f"{above.path}/{tag}{'.' + '.'.join(names.replace('/', '_').split()[:2]) if names else ''}"
        article = tag in ("article", "main") or names.lower() in ("main", "articlebody")
        is_main = path == main
        free = is_main or tag in ("html", "body")
        by_tag = not free and tag in _ASIDE_TAGS
        by_name = not free and not article and (
            _ASIDE_NAMES.search(names) is not None
            or tag in _MOSTLY_ASIDE_TAGS and not (tag == "header" and above.article))
        aside = not free and (above.aside or by_tag or by_name)
        stack.append(Element(tag, path, aside, above.main or is_main, above.article or is_main or (article and not aside),
                             path if by_name else above.named, above.out or by_tag))
        yield stack[-1], block, "", False
    if position < len(page):
        yield stack[-1], block, html.unescape(page[position:]), False


def _text_token(path: str, text: str) -> int:
    digest = hashlib.blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _page_tokens(pages: DataFrame) -> DataFrame:
    """``host, page_id, path, text, occurrences, size, aside`` of each token of each page.

    ``text`` is null for elements.  ``size`` is the characters of text that is not
    linked.  Text in an element that is set aside counts up to that element only,
    whose path is ``top``.
    """
    names = ["host", "page_id", "path", "text", "occurrences", "size", "aside", "top"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            rows = []
            for host, page_id, page in zip(*(batch.column(c).to_pylist() for c in ("host", "page_id", "html"))):
                elements: Counter = Counter()
                texts: Counter = Counter()
                lengths: dict[tuple[str, int], tuple[int, str]] = {}
                sizes: Counter = Counter()
                aside: dict[str, bool] = {}
                for element, _, text, linked in text_runs(page or ""):
                    if element.out:
                        continue
                    if not text:
                        elements[element.path] += 1
                        aside[element.path] = element.aside
                    elif text := " ".join(text.split()):
                        if not element.article:
                            token = element.path, _text_token(element.path, text)
                            texts[token] += 1
                            lengths[token] = 0 if linked else len(text), element.named
                        path = element.path
                        while path and not linked:
                            sizes[path] += len(text)
                            path = path.rpartition("/")[0] if path != element.named else ""
                rows += [(host, page_id, path, None, n, sizes[path], aside[path], "") for path, n in elements.items()]
                rows += [(host, page_id, path, text, n, n * lengths[path, text][0], aside.get(path, False),
                          lengths[path, text][1]) for (path, text), n in texts.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return pages.select("host", "page_id", "html").mapInArrow(
        run, "host string, page_id long, path string, text long, occurrences long, size long, aside boolean, top string")


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, main, repeated``: the path of the main element and the template's own texts.

    ``pages`` has ``host``, ``page_id`` and ``html``.  The main element is one of the
    host's template that holds most of the text that isn't the template's own: an
    article or, if there is none, the innermost that isn't a part of a text, such as
    a paragraph.  An element that is set aside can be or hold it if it has more text
    than all that isn't set aside.
    """
    tokens = materialise(_page_tokens(pages).groupBy("host", "path", "text").agg(
        F.count("*").alias("pages"), F.sum("size").alias("size"), F.max("aside").alias("aside"), F.max("top").alias("top"),
        F.sum(F.xxhash64("page_id", "occurrences").cast("decimal(38,0)")).alias("vector")))
    classes = tokens.groupBy("host", "vector").agg(F.count("*").alias("tokens"), F.max("pages").alias("pages"))
    pages_of = tokens.groupBy("host").agg(F.max("pages").alias("all_pages"))
    valid = classes.join(pages_of, "host").where(
        (F.col("tokens") >= CLASS_TOKENS) & (F.col("pages") * 2 >= F.col("all_pages"))).drop("tokens", "pages")
    template = materialise(tokens.join(valid, ["host", "vector"]))
    # what is left of each element's text without the template's own
    steps = F.split("path", "/")
    around = F.transform(F.sequence(F.greatest(F.lit(2), F.size(F.split("top", "/"))), F.size(steps)),
                         lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    own = template.where((F.col("all_pages") >= REPEATING_PAGES) & F.col("text").isNotNull() & (F.col("size") > 0)).select(
        "host", F.explode(around).alias("path"), "size").groupBy("host", "path").agg(F.sum("size").alias("own"))
    elements = tokens.where("text is null").join(own, ["host", "path"], "left").withColumn(
        "size", F.col("size") - F.coalesce("own", F.lit(0))).drop("own")
    largest = elements.groupBy("host").agg(*(
        F.coalesce(F.max(F.when(F.col("aside") == aside, F.col("size"))), F.lit(0)).alias(name)
        for name, aside in (("plain", False), ("named", True))))
    slots = elements.join(valid, ["host", "vector"]).join(largest, "host")
    tag = F.regexp_extract("path", r"/([^/.]*)[^/]*$", 1)
    is_article = F.col("path").rlike(r"/(article|main)[^/]*$|\.(main|articleBody)$")
    large = ((F.col("aside") == (F.col("named") > F.col("plain"))) & (F.col("size") > 0) & ~tag.isin(*sorted(_TEXT_PARTS))
             & (F.col("size") * 5 >= F.greatest("named", "plain") * 3))
    main = slots.where(large | is_article & (F.col("size") > 0)).groupBy("host").agg(F.max_by("path", F.struct(
        large, is_article, F.size(F.split("path", "/")), "size", "path")).alias("main"))
    repeated = template.groupBy("host").agg(F.collect_set(
        F.when((F.col("all_pages") >= REPEATING_PAGES) & F.col("text").isNotNull(), F.struct("path", "text", "aside")))
        .alias("repeated"))
    found = repeated.join(main, "host", "left")
    used = F.filter("repeated", lambda t: ~t["aside"] | F.coalesce(t["path"].startswith(F.col("main")), F.lit(False)))
    return found.select("host", "main", F.transform(used, lambda t: t["text"]).alias("repeated"))


def main_text(page: str, main: str | None, repeated: frozenset[int] = frozenset()) -> str:
    """The text of the main element in blocks, two line breaks apart.

    A page without that element gives the text of its own article or, without one,
    all text that isn't set aside, unless an element that is set aside for its name
    has more.
    """
    every = list(text_runs(page, main))
    runs = [run for run in every if not run[0].aside]
    if not any(run[0].main or run[0].article for run in runs):
        sizes: Counter = Counter()
        for element, _, text, linked in every:
            if not element.out and not linked:
                sizes[element.named] += len(text.strip())
        if sizes and (largest := max(sizes, key=sizes.__getitem__)) and sizes[largest] > sizes[""]:
            return main_text(page, largest, repeated)
    runs = ([r for r in runs if r[0].main] or [r for r in runs if r[0].article] or runs)
    blocks: dict[int, list[str]] = {}
    for element, block, text, _ in runs:
        if not (repeated and text.strip() and not element.article
                and _text_token(element.path, " ".join(text.split())) in repeated):
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Each page's main text, without menus, notices, adverts, forms, comments and markup.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not read.
    White space within a block becomes one space.  A null or empty page gives an
    empty text, and pages without a host share one template.  Each row gives a row,
    repeated rows too.  Returns ``page_id, url, text, n_chars``.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    templates = sent_whole(materialise(host_templates(hosted)), TEMPLATE_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(page or "", main, frozenset(repeated or ())) for page, main, repeated in
                     zip(*(batch.column(c).to_pylist() for c in ("html", "main", "repeated")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return hosted.join(templates, "host", "left").select("page_id", "url", "html", "main", "repeated").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))
