"""Main text of web pages, from what a host's pages repeat and from markup.

Each page becomes a stream of text blocks. Plain furniture goes: scripts,
navigation, forms, notices, adverts, comments and the like. All other blocks are
judged by a suffix array over each host's pages. Every token starts a suffix;
suffixes that agree in their first ``run_tokens`` tokens are neighbours in the
array, and if they come from enough distinct pages, their common start is
boilerplate. Its tokens are removed, and the unique runs stay.

Markup then overrules the array in one case: what stands in an article or main
element is text, also where other pages quote it. So only starts that occur
outside such elements are looked up, in the whole text of every page. Spark
groups the suffixes by host and start, which gives the same runs as sorting them
all, without one task per host.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnus.llm.storage import stored
from somnus.llm.words import shingles, word_blocks

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'<]|"[^"<]*"|'[^'<]*')*+>|[^>]*(?:>|\Z))""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""(class|id|role|itemprop|hidden)(?=[\s=/>])(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""", re.IGNORECASE)

_BLOCKS = T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("main", T.BooleanType())]))
_ARROW_BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("main", pa.bool_())]))
_SUFFIX = "host string, page long, start long, at int"

#: Elements whose content isn't markup, and never main text.
RAW = {"script", "style", "title"}
#: What may stand in a head; anything else ends it, as authors may leave out its end tag.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
#: Elements that never hold main text.
FURNITURE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "noscript", "template", "select", "button", "textarea", "iframe", "object",
             "canvas", "svg", "math", "audio", "video", "datalist"}
#: Elements of an article that hold content whatever their class.
CONTENT = {"table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th", "figure", "figcaption", "blockquote", "pre", "code", "dl", "dt", "dd",
           "h1", "h2", "h3", "h4", "h5", "h6"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "menubar", "toolbar", "form"}
#: Words in a class or id that mark an element as furniture.
MARKS = {"ad", "ads", "adbox", "advert", "adverts", "advertisement", "advertising", "adsense", "sponsor", "sponsored", "promo", "promotion", "banner",
         "cookie", "cookies", "consent", "gdpr", "notice", "newsletter", "subscribe", "subscription", "signup", "login", "sidebar", "menu", "nav",
         "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "masthead", "comment", "comments", "disqus", "replies", "respond", "related",
         "recommended", "share", "sharing", "social", "toolbar", "popup", "modal", "overlay", "widget", "pagination", "pager"}
#: Words that add nothing to a class or id made of marks.
NEUTRAL = {"", "area", "bar", "block", "box", "button", "buttons", "container", "content", "inner", "item", "items", "link", "links", "list", "outer",
           "section", "slot", "unit", "wrap", "wrapper"}


def extract_main_text(pages: DataFrame, *, run_tokens: int = 8, min_pages: int = 3) -> DataFrame:
    """``pages`` (url, html) with ``main_text``; an existing column of that name
    is replaced.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one, in the page's order. A null or empty
    html gives an empty text. Tags that HTML lets authors leave out may be
    missing. Within an article, a class or id removes an element only if it names
    nothing but furniture, and never a table, quotation or other content. Text outside article and main elements counts as
    boilerplate where ``run_tokens`` tokens or more occur on ``min_pages`` pages
    of the host with different text; copies of a page are one page, and pages
    without a host are compared with each other.
    """
    pages = pages.drop("main_text")
    schema = T.StructType([*pages.schema.fields, T.StructField("main_text", T.StringType()), T.StructField("_blocks", _BLOCKS)])

    def parse(batches):
        for batch in batches:
            found = [page_blocks(h.as_py() or "") for h in batch.column(batch.schema.get_field_index("html"))]
            is_open = [not all(main for _, main in x) for x in found]
            text = pa.array([None if o else " ".join(t for t, _ in x) for x, o in zip(found, is_open)], pa.string())
            blocks = pa.array([[{"text": t, "main": m} for t, m in x] if o else None for x, o in zip(found, is_open)], _ARROW_BLOCKS)
            yield pa.RecordBatch.from_arrays([*batch.columns, text, blocks], [*batch.schema.names, "main_text", "_blocks"])

    parsed = pages.mapInArrow(parse, schema)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    page = F.xxhash64(F.coalesce("main_text", F.to_json("_blocks")))
    part = lambda main: F.array_join(F.transform(F.filter("_blocks", lambda b: b["main"] == main), lambda b: b["text"]), " ")
    # stored, so that Spark knows how few they are before it reads the other pages' text
    judged = stored(parsed.where("_blocks is not null").select(host.alias("host"), page.alias("page"), part(False).alias("text"), part(True).alias("article")).distinct())
    suffixes = judged.select("host", "page", "text").mapInArrow(_suffixes(run_tokens), _SUFFIX)
    articles = parsed.where("main_text <> ''").select(host.alias("host"), page.alias("page"), F.col("main_text").alias("text"))
    articles = articles.unionByName(judged.where("article <> ''").select("host", "page", F.col("article").alias("text")))
    quoted = (articles.join(judged.select("host").distinct(), "host", "left_semi").mapInArrow(_suffixes(run_tokens), _SUFFIX)
              .join(suffixes.select("host", "start").distinct(), ["host", "start"], "left_semi"))
    repeated = (suffixes.unionByName(quoted).groupBy("host", "start").agg(F.count_distinct("page").alias("n"))
                .where(F.col("n") >= min_pages).select("host", "start"))
    covered = (suffixes.join(repeated, ["host", "start"]).groupBy("host", "page").agg(F.collect_set("at").alias("_covered"))
               .select(F.col("host").alias("_host"), F.col("page").alias("_page"), "_covered"))  # places within one page
    rest = parsed.where("_blocks is not null")
    rest = (rest.withColumn("_h", host).withColumn("_p", page)
            .join(covered, (F.col("_h") == F.col("_host")) & (F.col("_p") == F.col("_page")), "left")
            .select(*pages.columns, "_blocks", "_covered").mapInArrow(_unique_text, T.StructType([*pages.schema.fields, T.StructField("main_text", T.StringType())])))
    return parsed.where("main_text is not null").drop("_blocks").unionByName(rest)


def _unique_text(batches):
    """Join each page's blocks, without the covered tokens of those outside its article."""
    for batch in batches:
        texts = []
        for blocks, covered in zip(batch.column("_blocks").to_pylist(), batch.column("_covered").to_pylist()):
            covered, at, kept = set(covered or ()), 0, []
            for block in blocks:
                tokens = block["text"].split(" ")
                if not block["main"]:
                    tokens, at = [t for i, t in enumerate(tokens, at) if i not in covered], at + len(tokens)
                kept += tokens
            texts.append(" ".join(kept))
        names = [n for n in batch.schema.names if n not in ("_blocks", "_covered")]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())], [*names, "main_text"])


def page_blocks(source: str) -> list[tuple[str, bool]]:
    """The text blocks of a page that aren't furniture, each with whether it
    stands in an article or main element."""
    blocks: list[tuple[str, bool]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # element, is furniture, is main text
    drop = main = False
    seen_main = False
    at = 0

    def close_block():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((text, main))

    def pop_to(name: str, within: tuple[str, ...] = ()):
        nonlocal drop, main
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == name:
                del stack[i:]
                drop, main = stack[-1][1:] if stack else (False, False)
                return
            if stack[i][0] in within:
                return

    while True:
        tag = _TOKEN.search(source, at)
        if stack and stack[-1][0] == "head" and source[at:tag.start() if tag else len(source)].strip():
            pop_to("head")
        if not drop:
            parts.append(source[at:tag.start() if tag else len(source)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE and parts:
            close_block()
        if tag[1]:
            pop_to(name)
            continue
        if stack and stack[-1][0] == "head" and name not in IN_HEAD:
            pop_to("head")
        if name in RAW and not (name == "title" and any(e == "svg" for e, _, _ in stack)):
            end = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            pop_to("p", ("article", "main", "div", "section", "td", "li", "body"))
        if name == "li":
            pop_to("li", ("ul", "ol", "menu"))
        if name == "body":
            pop_to("head")
        attributes = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(tag[3])} if len(tag[3]) > 1 else {}
        marked = _is_furniture(name, attributes, main)
        is_main = not marked and (name in ("article", "main") or attributes.get("role") == "main" or "articlebody" in attributes.get("itemprop", ""))
        if is_main and not seen_main and not any(e in FURNITURE and e != "form" for e, _, _ in stack):
            drop, seen_main = False, True  # a class on a wrapper, or a form around the page, doesn't outweigh its first article
        drop, main = drop or marked, (main or is_main) and not marked
        stack.append((name, drop, main))
        if tag[3].endswith("/>") and name in ("svg", "math", "iframe"):
            pop_to(name)
    close_block()
    return blocks


def _is_furniture(name: str, attributes: dict[str, str], in_main: bool) -> bool:
    if name in FURNITURE or attributes.get("role") in ROLES or "hidden" in attributes:
        return True
    if name == "header" and not in_main:
        return True
    if name in ("html", "body", "main"):
        return False
    names = [set(re.split(r"[^a-z0-9]+", x)) for x in f"{attributes.get('class', '')} {attributes.get('id', '')}".split()]
    if in_main:  # "related-links" is furniture there, "related-work" is a section of the text
        return name not in CONTENT and any(x & MARKS and x <= MARKS | NEUTRAL for x in names)
    return any(x & MARKS for x in names)


def _suffixes(run_tokens: int):
    """Every token position of a page with the hash of the tokens that start there."""
    def run(batches):
        for batch in batches:
            for block in word_blocks(batch.column("text"), fold_case=False):
                row, start = shingles(block, run_tokens)
                first = block.row_bounds()
                order = np.argsort(row, kind="stable")
                row, start = row[order], start[order]
                at = np.arange(len(row)) - np.searchsorted(row, row)
                # each token of a run is covered by it
                length = np.minimum(run_tokens, np.diff(first)[row])
                index = np.repeat(np.arange(len(row)), length)
                place = at[index] + np.arange(len(index)) - np.repeat(np.cumsum(length) - length, length)
                take = pa.array(block.first_row + row[index])
                yield pa.RecordBatch.from_arrays([batch.column("host").take(take), batch.column("page").take(take),
                                                  pa.array(start[index].view(np.int64)), pa.array(place.astype(np.int32))], ["host", "page", "start", "at"])

    return run
