"""Main text of web pages by line-block distribution.

A page without its markup is a list of lines, one for each block element.
Text lengths summed over a sliding window of lines surge where the article
begins and dive to nothing where it ends; the text between is kept.  Menus,
adverts, comments and other furniture count as empty lines, so they make no
surge of their own and end one beside them.  An article element is a hint
only: text in it needs no surge.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html import unescape
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import table

#: Lines of a window.
LINES = 4
#: Characters in a window that make a surge.
SURGE = 40
#: Neighbouring short lines with more than this share of their text in links are a menu.
MOST_LINKED = 0.6

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)[^>]*(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
              "samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose content is no text of the page. Without an end tag only their start tag is left out.
_HIDDEN = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in "noscript template svg object select".split()}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose end tag is often left out: they end where the next one begins.
_LOOSE = set("p li dt dd td th tr option".split())
_FURNITURE = set("nav footer aside form button dialog option".split())
# Elements that hold the article, so a name on them tells of the page and not of furniture.
_WHOLE = set("html body".split())
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_FURNITURE_LABEL = re.compile(
    r"(?<![a-z])(?<!\bno[-_])(?<!\bhas[-_])(?<!\bwith[-_])(?<!\bwithout[-_])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|side-?bar|footer|"
    r"masthead|cookies?|consent|notices?|notification|alert|popup|modal|newsletter|subscribe|signup|login|share|"
    r"sharing|social|related|recommend\w*|comments?|replies|respond|disqus|search|widget|toolbar|copyright|pager|"
    r"pagination|tags|complementary|contentinfo)(?![a-z])", re.IGNORECASE)


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FURNITURE or tag == "header" and not in_article:
        return True
    return tag not in _WHOLE and any(_FURNITURE_LABEL.search(m[1]) for m in _LABEL.finditer(attributes))


def page_lines(html: str) -> Iterator[tuple[str, bool, bool, bool]]:
    """Lines of a page in order: text, whether furniture, whether in an article element, whether mostly links."""
    text: list[str] = []
    total = linked = 0
    in_link = False
    # Open block elements: tag, whether furniture, whether inside an article.
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]
    open_count: Counter[str] = Counter()
    unclosed: set[str] = set()
    seen: set[str] = set()

    def line() -> Iterator[tuple[str, bool, bool, bool]]:
        nonlocal total, linked
        words = " ".join(unescape("".join(text)).split())
        if words:
            yield words, *open_tags[-1][1:], linked > MOST_LINKED * total
        text.clear()
        total = linked = 0

    at = 0
    while found := _MARKUP.search(html, at):
        piece = html[at:found.start()]
        at = found.end()
        text.append(piece)
        size = len(piece.strip())
        total, linked = total + size, linked + size * in_link
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        if tag == "br":
            text.append(" ")
        if tag in _HIDDEN:
            if not found[2] and not found[4].endswith("/") and tag not in unclosed:
                end = _HIDDEN[tag].search(html, at)
                if end:
                    at = end.end()
                else:
                    unclosed.add(tag)
            continue
        if not tag or tag in _INLINE:
            continue
        yield from line()
        if tag in _VOID:
            continue
        if found[2]:
            # An end tag without a start is ignored; one that skips others ends them too.
            while open_count[tag]:
                ended = open_tags.pop()[0]
                open_count[ended] -= 1
                if ended == tag:
                    break
            continue
        if tag in _LOOSE:
            while open_tags[-1][0] in _LOOSE:
                open_count[open_tags.pop()[0]] -= 1
        _, furniture, in_article = open_tags[-1]
        own = _is_furniture(tag, found[4], in_article)
        if tag in ("article", "main") and not own and not any(open_in_article for *_, open_in_article in open_tags):
            # The first article can't be part of a menu; one that isn't closed before it ends here.
            furniture, in_article = furniture and "article" in seen, True
            seen.add("article")
        else:
            furniture = furniture or own
        open_tags.append((tag, furniture, in_article))
        open_count[tag] += 1
    text.append(html[at:])
    yield from line()


def surges(lengths: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of lines between a surge and the next dive of the text length summed over ``LINES`` lines."""
    blocks = np.convolve(lengths, np.ones(LINES, np.int64))[LINES - 1:]
    turns = np.flatnonzero(np.diff(np.concatenate([[0], (blocks > 0).astype(np.int8), [0]])))
    return list(zip(turns[::2].tolist(), turns[1::2].tolist()))


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one to a line.

    White space inside a block is one space and character references are
    decoded.  Every stretch of lines is kept that reaches ``SURGE`` characters in
    some window or has text in an article element; if none does, the longest is.
    """
    lines, gap = [], 0
    for line in page_lines(html or ""):
        # Adverts in a row don't end an article as a menu does.
        gap = gap + 1 if line[1] and not line[3] else 0
        if gap < LINES:
            lines.append(line)
    if not lines:
        return ""
    menu = np.array([linked and not in_article and len(text) < SURGE for text, _, in_article, linked in lines])
    beside = np.concatenate([[False], menu, [False]])
    menu &= beside[:-2] | beside[2:]
    lengths = np.array([0 if furniture else len(text) for text, furniture, *_ in lines], np.int64) * ~menu
    marked = np.array([in_article for _, _, in_article, _ in lines]) & (lengths > 0)
    stretches = surges(lengths)
    blocks = np.convolve(lengths, np.ones(LINES, np.int64))[LINES - 1:]
    kept = [(start, end) for start, end in stretches if blocks[start:end].max() >= SURGE or marked[start:end].any()]
    kept = kept or sorted(stretches, key=lambda stretch: -lengths[slice(*stretch)].sum())[:1]
    return "\n".join(lines[i][0] for start, end in kept for i in range(start, end) if lengths[i])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    ``text`` is empty where a page is null, empty or holds no article.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    pages = pages.select("page_id", "url", "html")
    kinds = dict(pages.dtypes)
    return pages.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
