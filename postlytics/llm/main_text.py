"""The main text of web pages, by a style tree of each site.

Pages of a site share their frame and differ in what they say. The elements of
all pages of a host are merged into one tree of styles: an element is known by
its path of tags and classes. How varied its content is over the pages, as
normalised entropy, tells how important it is. Branches of low importance are
the site's frame and are cut from each page, like elements whose very meaning
is not the article: navigation, footers, forms, adverts, comments.

Copies of a page under many addresses are no frame, so each distinct page of a
host counts once. An ``article`` or ``main`` element is only a hint: what it
holds must vary even less to count as frame, and what stands outside it is
judged like any other text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.tables import stored

# A path must occur on so many distinct pages of a host, with less than this variety, to count as frame.
MIN_PAGES = 5
MIN_IMPORTANCE = 0.3
MIN_IMPORTANCE_IN_ARTICLE = 0.1
BROADCAST_BYTES = 16 << 20

# Elements whose content is never shown as text.
HIDDEN = "script style noscript template textarea title iframe svg object select"
# Elements that are not part of an article, by their meaning.
APART = set("nav header footer aside form menu dialog button head".split())
APART_ROLES = set("navigation banner contentinfo complementary search dialog alert form".split())
MAIN_WORDS = {"article", "post", "entry"}
# A class or id tells the same if it consists of words of the first kind and, around them, of the second kind only.
APART_WORDS = set("ad ads advert adverts advertisement advertising banner sponsor sponsored sponsors promo promos promotion cookie cookies consent notice popup "
                  "modal nav navbar navigation menu breadcrumb breadcrumbs sidebar footer header masthead comment comments respond disqus share sharing "
                  "social related newsletter subscribe pagination pager".split())
PLAIN_WORDS = set("site page main top bottom left right primary secondary global mobile reader user the list item items box bar block wrapper wrap container "
                  "inner outer widget area section links buttons icons posts stories signup slot unit thread".split()) | MAIN_WORDS
MAIN = {"article", "main"}
# Their names describe the page, not what they hold.
WHOLE = MAIN | {"html", "body"}
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# A new element of the first kind ends an open one of these kinds.
ENDS = {"li": {"li", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}}

# Quotes only count around a whole value; where the closing one is missing, the tag ends at its first >.
_REST = r"""(?:=\s*"[^"]*"(?=[\s/>])|=\s*'[^']*'(?=[\s/>])|[^>])*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])" + _REST + r"(?<=/)>|<(?P<hidden>" + HIDDEN.replace(" ", "|") + r")(?=[\s/>])" + _REST + r">.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>" + _REST + r")(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, one line for each block.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Returns page_id, url and text, which is empty if the page has
    none or is null. White space inside a block becomes one space. Repeated
    pages give a row each. Pages without a host in their address form one site.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://(?:[^/?#]*@)?([^/:?#]+)", 1), F.lit("")))
    parsed = stored(pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(
        _parse, "page_id long, url string, host string, page long, blocks array<struct<path:string,text:string>>, "
        "styles array<struct<path:string,content:long,main:boolean>>"), "page-blocks")
    frame = stored(low_importance(parsed).groupBy("host").agg(F.collect_list("path").alias("frame")), "page-frames")
    size = frame.agg(F.sum(F.octet_length(F.array_join("frame", ",")) + F.octet_length("host") + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:  # pages stay where they are; a larger table is joined by host
        frame = F.broadcast(frame)
    shown = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains(F.col("frame"), b["path"]), F.lit(False)))
    return parsed.join(frame, "host", "left").select(
        "page_id", "url", F.array_join(F.transform(shown, lambda b: b["text"]), "\n").alias("text"))


def low_importance(parsed: DataFrame) -> DataFrame:
    """Paths of each host's style tree whose content hardly varies: host, path, importance.

    Importance is the entropy of an element's content over the distinct pages
    that have it, as a share of the most it could be.
    """
    seen = parsed.select("host", "page", F.explode("styles").alias("s")).select("host", "page", "s.*").distinct()
    content = seen.groupBy("host", "path", "main", "content").agg(F.count(F.lit(1)).alias("n"))
    merged = content.groupBy("host", "path", "main").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same"))
    importance = (F.log("pages") - F.col("same") / F.col("pages")) / F.log("pages")
    least = F.when(F.col("main"), MIN_IMPORTANCE_IN_ARTICLE).otherwise(MIN_IMPORTANCE)
    return merged.where(F.col("pages") >= MIN_PAGES).where(importance < least).select("host", "path", importance.alias("importance"))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))
    style = pa.list_(pa.struct([("path", pa.string()), ("content", pa.int64()), ("main", pa.bool_())]))
    for batch in batches:
        found = [blocks(html.as_py() or "") for html in batch.column("html")]
        yield pa.record_batch({
            **{c: batch.column(c) for c in ("page_id", "url", "host")},
            "page": pa.array([_digest(x for path, text, _ in page for x in (path, text)) for page in found], pa.int64()),
            "blocks": pa.array([[{"path": path, "text": text} for path, text, _ in page] for page in found], block),
            "styles": pa.array([styles(page) for page in found], style)})


def styles(page: list[tuple[str, str, bool]]) -> list[dict]:
    """Each path of a page once, with a digest of all text that the page has there."""
    texts: dict[tuple[str, bool], list[str]] = {}
    for path, text, main in page:
        texts.setdefault((path, main), []).append(text)
    return [{"path": path, "content": _digest(lines), "main": main} for (path, main), lines in texts.items()]


def _digest(lines: Iterable[str]) -> int:
    return int.from_bytes(blake2b("\n".join(lines).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def blocks(html: str) -> list[tuple[str, str, bool]]:
    """Style path, text and whether it belongs to an article, for each block that is not apart by its meaning."""
    out: list[tuple[str, str, bool]] = []
    text: list[str] = []
    stack = [("", "", False, False)]  # tag, path, apart, in an article
    at = 0

    def close_block():
        line = " ".join(unescape("".join(text)).split())
        if line and not stack[-1][2]:
            out.append((stack[-1][1], line, stack[-1][3]))
        text.clear()

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            text.append(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        names = _NAMES.findall(m["rest"]) if tag and not m["close"] and m["rest"] else ()
        about = " ".join(a or b or c for _, a, b, c in names)
        # An article's own header holds its title.
        apart = tag in APART and not (tag == "header" and stack[-1][3]) or tag not in WHOLE and bool(names) and _is_apart(names)
        if not tag or tag not in BLOCKS and not (apart and tag not in EMPTY) and not (m["close"] and any(tag == s[0] for s in stack)):
            continue
        close_block()
        if m["close"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in EMPTY:
            while len(stack) > 1 and stack[-1][0] in ENDS.get(tag, {"p"}):
                stack.pop()
            _, path, was_apart, main = stack[-1]
            stack.append((tag, f"{path}/{tag}" + (f"[{about}]" if about else ""), was_apart or apart, main or tag in MAIN))
    text.append(html[at:])
    close_block()
    return out


def _is_apart(names: list[tuple[str, str, str, str]]) -> bool:
    for name, *values in names:
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (value in APART_ROLES if name == "role" else any(map(_names_frame, value.split()))):
            return True
    return False


def _names_frame(name: str) -> bool:
    words = {word for word in re.split(r"[-_\d]+", name) if word}
    title = "header" in words and words & MAIN_WORDS
    return bool(words & APART_WORDS) and words <= APART_WORDS | PLAIN_WORDS and not title
