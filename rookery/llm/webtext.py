"""The main text of web pages, by their markup and by comparing similar pages.

A page is read as lines: the text of each block element, without markup.
Navigation, advertising and other page furniture is recognised in two ways:

* Pages of one site repeat it. Every page is paired with the page of the same
  host whose URL path is nearest, their lines are aligned by longest common
  subsequence, and lines that both share are deleted.
* Elements such as ``nav`` or ``footer``, and elements whose class, id or role
  says so, hold furniture even if its words differ from page to page.

Where a page marks its article, the lines of the article are its text and
stay even if another page repeats them, as copied articles do.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.context import stored
from rookery.llm.batches import map_columns

#: Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "math", "object",
          "select", "button", "audio", "video", "canvas"}
#: Those among them that may hold others of their name. The rest end before the next of their name.
NESTED = {"template", "svg", "math", "object"}
#: Elements that hold page furniture.
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "head"}
#: Words in a class, id or role that mark page furniture, alone or beside words of STRUCTURE.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related",
    "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
STRUCTURE = {
    "area", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "col", "container", "content", "group",
    "icons", "inner", "item", "items", "js", "left", "link", "links", "list", "main", "outer", "page", "panel", "post",
    "posts", "right", "row", "section", "site", "slot", "text", "top", "unit", "wrap", "wrapper"}
#: Elements whose id is an anchor named after their text.
TITLED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "pre", "blockquote", "figure", "table"}
#: Elements that run on within a line.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ARTICLE = {"article", "main"}

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)"
    r"(?P<rest>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>", re.S)
_MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.I)
#: How a line stands on its page.
OPEN, IN_ARTICLE, OUT = 0, 1, 2


def _is_furniture(name: str) -> bool:
    """Whether a class, id or role marks page furniture: ``ad-box`` does, ``share-price`` does not."""
    words = {w for w in re.split(r"[^a-z0-9]+|[0-9]+$", name) if w}
    return not words.isdisjoint(FURNITURE_NAMES) and words <= FURNITURE_NAMES | STRUCTURE


def _end_of_silence(page: str, name: str, at: int) -> int:
    """Where an element whose content is no text ends, or ``at`` if it is never closed."""
    step = re.compile(rf"<(/?){re.escape(name)}(?=[\s/>])[^>]*>", re.I)
    depth = 1
    for tag in step.finditer(page, at):
        if tag[1]:
            depth -= 1
        elif name in NESTED:
            depth += not tag[0].endswith("/>")
        elif name not in ("script", "style"):
            return at
        if not depth:
            return tag.end()
    return len(page) if name in ("script", "style") else at


def _standing(name: str, rest: str, within: int) -> int:
    """How lines inside an element stand, given how the element itself does."""
    if within == OUT or name in SILENT or name in FURNITURE or name == "header" and within == OPEN:
        return OUT
    if name not in ("html", "body") and rest:
        marks = [m for m in _MARKS.finditer(rest) if m[1].lower() != "id" or name not in TITLED]
        names = [n for m in marks for n in (m[2] or m[3] or m[4] or "").lower().split()]
        if _HIDDEN.search(rest) or any(map(_is_furniture, names)):
            return OUT
        if "main" in names:
            return IN_ARTICLE
    return IN_ARTICLE if name in ARTICLE else within


def lines_of(page: str | None) -> list[tuple[str, int]]:
    """The lines of a page in order, each with how it stands (open, in an article, or out).

    Character references are decoded and white space becomes single spaces.
    Elements that are left open end with the element around them.
    """
    page = page or ""
    lines, text, stack, opened, unclosed, at, standing = [], [], [], Counter(), set(), 0, OPEN

    def close_line():
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            lines.append((line, standing))
        text.clear()

    position = 0
    while piece := _PIECE.search(page, position):
        text.append(page[at:piece.start()])
        at = position = piece.end()
        name = (piece["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_line()
        if piece["end"]:
            while opened[name]:
                inner, outer = stack.pop()
                opened[inner] -= 1
                if inner == name:
                    if outer != standing:
                        close_line()
                    standing = outer
                    break
        elif name in SILENT:
            if not piece["rest"].endswith("/") and name not in unclosed:
                end = _end_of_silence(page, name, at)
                # Without an end here there is none further on either, unless another one begins before.
                if end == at and f"</{name}" not in page[at:].lower():
                    unclosed.add(name)
                at = position = end
        elif name not in VOID and not piece["rest"].endswith("/"):
            inner = _standing(name, piece["rest"], standing)
            if inner != standing:
                close_line()
            stack.append((name, standing))
            opened[name] += 1
            standing = inner
    text.append(page[at:])
    close_line()
    return lines


def _hashes(lines: list[tuple[str, int]]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(x.encode("utf-8", "surrogatepass")) for x, _ in lines],
                    np.uint64).view(np.int64)


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Longest common subsequence of ``a`` with each beginning of ``b``, by bits of one number."""
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for x in a:
        match = row & places.get(x, 0)
        row = (row + match | row - match) & full
    bits = np.unpackbits(np.frombuffer((row ^ full).to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(bits[:len(b)], dtype=np.int64)])


def shared_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of one longest common subsequence of ``a`` and ``b``.

    ``a`` is halved and ``b`` cut where the halves' common parts are longest
    together, so that memory grows with the length of the texts only.
    """
    found, jobs = [], [(0, len(a), 0, len(b))]
    while jobs:
        i, j, k, m = jobs.pop()
        while i < j and k < m and a[i] == b[k]:
            found.append(i)
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            found.append(j - 1)
            j, m = j - 1, m - 1
        if i >= j or k >= m:
            continue
        if j - i == 1:
            found += [i] if a[i] in b[k:m] else []
            continue
        middle = (i + j) // 2
        left = _lengths(a[i:middle], b[k:m])
        right = _lengths(a[middle:j][::-1], b[k:m][::-1])[::-1]
        cut = k + int((left + right).argmax())
        jobs += [(i, middle, k, cut), (middle, j, cut, m)]
    return sorted(found)


def _url_path(url: str):
    """Host and path of a URL in lower case, without query, fragment, suffix and final slash."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://|[?#].*$|/+$", "")
    plain = F.regexp_replace(plain, r"/+$", "")
    return F.regexp_replace(plain, r"(/[^/]*)\.[a-z]{3,5}$", "$1")


def _folders_shared(a: str, b: str) -> Column:
    """How many folders two paths have in common from the host on; NULL if one path is."""
    mine, theirs = F.split(a, "/"), F.split(b, "/")
    same = F.zip_with(mine, theirs, lambda x, y: x.eqNullSafe(y))
    return F.when(F.col(b).isNotNull(), F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)), F.size(same) + 1) - 1)


def nearest_pages(lines: DataFrame) -> DataFrame:
    """``(row, other)``: the lines of the page of the same host with the nearest path.

    ``lines`` has ``(row, path, hashes)``. In the order of all paths, the
    nearest is the one before or the one after a page's own, whichever shares
    more folders; if both share as many, it is the one before. Pages alone on
    their host are absent.

    Paths are sorted in ranges of equal size. A range also sees the last path
    of the range before and the first one of that after it, so a host of any
    size is compared whole without meeting in one task.
    """
    # Only paths are sorted; the lines of the nearest page are fetched at the end.
    pages = lines.where("path <> ''").select("path").distinct()
    ranged = stored(pages.repartitionByRange("path").withColumn("range", F.spark_partition_id()), "page-ranges")
    by_range, in_order = Window.orderBy("range"), Window.partitionBy("range").orderBy("path")
    # Two paths for each range.
    edges = ranged.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    seams = edges.select("range", F.lag("last").over(by_range).alias("before"), F.lead("first").over(by_range).alias(
        "after")).select("range", F.explode(F.array("before", "after")).alias("path")).where("path is not null")
    every = ranged.withColumn("own", F.lit(True)).unionByName(seams.withColumn("own", F.lit(False)))
    beside = every.select("path", "own", F.lag("path").over(in_order).alias("before"),
                          F.lead("path").over(in_order).alias("after")).where("own")
    earlier, later = (F.coalesce(_folders_shared("path", c), F.lit(0)) for c in ("before", "after"))
    nearest = beside.where(F.greatest(earlier, later) > 0).select(
        F.col("path").alias("of"), F.when(earlier >= later, F.col("before")).otherwise(F.col("after")).alias("near"))
    found = lines.groupBy(F.col("path").alias("near")).agg(F.min("hashes").alias("other"))
    return lines.select("row", "path").join(nearest, F.col("path") == F.col("of")).join(found, "near").select("row", "other")


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``(key, url, text, n_chars, n_lines, n_shared)``, one row per row of ``pages``.

    ``text`` joins the main text's lines by line breaks; it is empty for a
    NULL page or one without text. ``n_lines`` counts all lines of the page and
    ``n_shared`` those that the page with the nearest URL shares. Pages
    without a URL, or alone on their host, are judged by their markup only.
    Rows that repeat a URL are not compared with each other.
    """
    numbered = pages.select(F.xxhash64(key, url, page).alias("row"), key, url, page)

    def read(rows, paths, texts):
        yield {"row": rows, "path": paths, "hashes": [_hashes(lines_of(t)) for t in texts]}

    lines = stored(map_columns(numbered.select("row", _url_path(url), page), read,
                               "row long, path string, hashes array<long>"), "page-lines")
    other = nearest_pages(lines.dropDuplicates(["row"]))

    def extract(keys, urls, texts, others):
        out, sizes, shares = [], [], []
        for t, theirs in zip(texts, others):
            own = lines_of(t)
            shared = set(shared_lines(_hashes(own).tolist(), theirs)) if theirs else set()
            marked = any(standing == IN_ARTICLE for _, standing in own)
            out.append("\n".join(line for i, (line, standing) in enumerate(own) if (
                standing == IN_ARTICLE if marked else standing == OPEN and i not in shared)))
            sizes.append(len(own))
            shares.append(len(shared))
        yield {key: keys, url: urls, "text": out, "n_chars": [len(x) for x in out],
               "n_lines": sizes, "n_shared": shares}

    kind = pages.schema[key].dataType.simpleString()
    return map_columns(numbered.join(other, "row", "left").select(key, url, page, "other"), extract,
                       f"`{key}` {kind}, `{url}` string, text string, n_chars long, n_lines long, n_shared long")
