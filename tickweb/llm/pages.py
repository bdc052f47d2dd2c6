"""Main text of web pages: structure first, then a suffix array over the pages of a host.

A page's markup marks much of what surrounds an article: menus, footers, forms, adverts. What is left
still holds template text that no tag gives away. It is found by its repetition: the words of a host's
pages are put in one stream and its suffixes are sorted; neighbours in that order with equal beginnings
are repeated substrings. Words covered by substrings of eight words and more on nearly every distinct page of
the host are template text and go; all other runs of words stay. Texts that a few pages copy from each other
are not template text and stay too. A longer substring covers the same words as those of eight words inside it,
which stand on the same pages. So suffixes are sorted by eight words, and no further.

A host's distinct pages are dealt to parts of bounded number by a hash. Each part counts its pages for every substring that
most of them hold, and the sums over the host decide for all of its pages alike.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweb.session import scratch_path

PAGES_PER_PART = 400
FEWEST_PAGES = 10        # distinct pages that must hold template text, and
TEMPLATE_SHARE = 0.8     # their share of the host's
PART_SHARE = 0.5         # a part counts what so many of its pages hold; at random, template text can't fall below it
LONG = 8                 # words of a repeated substring, a power of two

ASIDE_TAGS = {"script", "style", "nav", "footer", "aside", "form", "noscript", "template", "iframe", "svg", "select",
              "button", "textarea", "title", "dialog", "menu", "object", "canvas"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
               "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
ASIDE_NAMES = re.compile(
    r"(?i)(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|newsletter|subscri\w+|popup|modal|"
    r"sidebar|side-bar|nav\w*|menu|breadcrumbs?|footer|masthead|site-?header|page-?header|comments?|disqus|respond|repl(?:y|ies)|"
    r"share|sharing|social|related|recommended|widget|pagination|pager|skip-link)(?![a-z])")
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}
MAIN_TAGS = {"article", "main"}
FOREIGN_TAGS = {"svg", "math"}
# Elements whose closing tag may be left out: what each opening tag closes, unless one of the others was opened since.
CELLS, ROWS = {"td", "th"}, {"tr", "td", "th"}
HOLDERS = {"ul", "ol", "menu", "dl", "table", "td", "th", "caption", "button", "object", "template", "select", "nav", "article", "section",
           "aside", "main", "header", "footer", "form", "blockquote", "fieldset", "figure", "details", "dialog"}
IMPLIED = {"li": ({"li"}, HOLDERS), "dt": ({"dt", "dd"}, HOLDERS), "dd": ({"dt", "dd"}, HOLDERS),
           "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
           "td": (CELLS, {"table"}), "th": (CELLS, {"table"}), "tr": (ROWS, {"table"}),
           **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", *ROWS}, {"table"}))}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "dt", "dd", "fieldset", "figcaption", "figure",
                  "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre",
                  "section", "table", "ul"}
PARAGRAPH_HOLDERS = {"button", "caption", "object", "table", "td", "template", "th"}


class Blocks(HTMLParser):
    """Text blocks of a page, each with whether it lies in an article, without what the markup sets aside."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[bool, str]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, bool, bool]] = []  # tag, set aside, article
        self.places: dict[str, list[int]] = {}        # of each tag in ``open``

    def end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.found.append((self.inside(2), text))
            self.text = []

    def inside(self, what: int) -> bool:
        return bool(self.open) and self.open[-1][what]

    def last(self, tags: set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop()[0]].pop()

    def close_implied(self, tag: str) -> None:
        """Closes what ends where ``tag`` begins."""
        if tag in ENDS_PARAGRAPH and (place := self.last({"p"})) > self.last(PARAGRAPH_HOLDERS):
            self.close_from(place)
        if tag in IMPLIED:
            ended, holders = IMPLIED[tag]
            # The outermost of them goes: a row takes its cells with it.
            held = self.last(holders - ended)
            first = [p for t in ended for p in self.places.get(t, [])[-1:] if p > held]
            if first:
                self.close_from(min(first))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE_TAGS:
            self.end_block()
            self.close_implied(tag)
        if tag in VOID_TAGS:
            return
        named = dict(attrs)
        aside = (tag in ASIDE_TAGS or tag == "header" and not self.inside(2) or named.get("role") in ASIDE_ROLES
                 or "hidden" in named or named.get("aria-hidden") == "true"
                 or tag not in ("html", "body", *MAIN_TAGS) and bool(ASIDE_NAMES.search(f"{named.get('class') or ''} {named.get('id') or ''}"))
                 or tag == "article" and bool(re.search(r"(?i)comment|reply", named.get("class") or "")))
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, self.inside(1) or aside, self.inside(2) or tag in MAIN_TAGS))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN_TAGS or self.last(FOREIGN_TAGS) >= 0:  # elsewhere HTML takes no notice of the slash
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        if self.places.get(tag):
            self.close_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.inside(1):
            self.text.append(data)


def text_blocks(html: str | None) -> list[str]:
    """The blocks of the article, or of the whole page if its markup names no article."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    article = [text for inside, text in parser.found if inside]
    return article or [text for _, text in parser.found]


@lru_cache(maxsize=500_000)
def word_code(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) & 0xFFFF


def codes(blocks: list[str]) -> np.ndarray:
    """Two bytes for each word; eight words in a row are told apart by sixteen."""
    return np.array([word_code(w) for b in blocks for w in b.split(" ")], "<u2")


def substring_keys(words: np.ndarray) -> np.ndarray:
    """A 64-bit key of the LONG words from each place on."""
    if len(words) < LONG:
        return np.zeros(0, np.int64)
    keys, step = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while step < LONG:
        keys = (keys[:-step] ^ keys[:-step] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + keys[step:]
        step *= 2
    return keys.view(np.int64)


def repeated(pages: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the substrings of LONG words on at least ``least`` of the pages, and on how many.

    The suffixes of the pages' joined words are sorted by their first word, then by twice as many words each time.
    """
    words, page = np.concatenate(pages), np.repeat(np.arange(len(pages)), [len(p) for p in pages])
    n = len(words)
    within = np.flatnonzero(page[:max(n - LONG + 1, 0)] == page[LONG - 1:])  # a substring may not run on into the next page
    if not len(within):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rank, length = words.astype(np.int64), 1
    while length < LONG:
        following = np.full(n, -1, np.int64)
        following[:-length] = rank[length:]
        _, rank = np.unique(rank * (max(n, 1 << 16) + 2) + following + 1, return_inverse=True)
        length *= 2
    held = np.unique(rank[within] * len(pages) + page[within]) // len(pages)
    counts = np.bincount(held, minlength=n)
    places = within[np.unique(rank[within], return_index=True)[1]]
    places = places[counts[rank[places]] >= least]
    return substring_keys(words)[places], counts[rank[places]]


def without_template(blocks: list[str], template: np.ndarray) -> str:
    """A page's blocks, joined by blank lines, without the words covered by the substrings with these keys."""
    starts = np.flatnonzero(np.isin(substring_keys(codes(blocks)), template))
    split = [b.split(" ") for b in blocks]
    covered = np.zeros(sum(map(len, split)), bool)
    for i in range(LONG):
        covered[starts + i] = True
    at, kept = 0, []
    for words in split:
        kept.append(" ".join(w for w, gone in zip(words, covered[at:at + len(words)]) if not gone))
        at += len(words)
    return "\n\n".join(filter(None, kept))


def written(rows: DataFrame, job: str) -> DataFrame:
    """The rows as a table of their own. Spark knows its size, and sends it to the pages if it is small, instead of shuffling them."""
    path = scratch_path(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def template_keys(pages: DataFrame) -> DataFrame:
    """The template text of every ``host`` that has any, as ``keys`` of its substrings. ``pages`` has host and html."""
    @F.pandas_udf("binary")
    def packed(html: pd.Series) -> pd.Series:
        return html.map(lambda h: codes(text_blocks(h)).tobytes())

    parts = pages.groupBy("host").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST_PAGES)
    parts = written(parts.select("host", F.ceil(F.col("n") / PAGES_PER_PART).alias("parts")), "page_parts")
    coded = pages.select("host", packed("html").alias("words")).join(parts, "host")
    # Copies of a page count once, and meet before any task holds a part.
    distinct = coded.groupBy("host", "parts", F.xxhash64("words").alias("page")).agg(F.first("words").alias("words"))
    dealt = distinct.select("host", F.pmod("page", "parts").alias("part"), "words")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        keys, pages = repeated([np.frombuffer(w, "<u2") for w in group["words"]], int(np.ceil(PART_SHARE * len(group))))
        return pd.DataFrame({"host": group["host"].iloc[0], "key": pd.array([None, *keys.tolist()], "Int64"), "pages": [len(group), *pages.tolist()]})

    counted = dealt.groupBy("host", "part").applyInPandas(count, "host string, key long, pages long").groupBy("host", "key").agg(F.sum("pages").alias("pages"))
    # What so many pages hold is no longer than an average page, and a little more.
    held = counted.groupBy("host").agg(F.max(F.when(F.col("key").isNull(), F.col("pages"))).alias("all"),
                                       F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "pages"))).alias("found"))
    least = F.greatest(F.lit(FEWEST_PAGES), F.col("all") * TEMPLATE_SHARE)
    return held.select("host", F.filter("found", lambda f: f.pages >= least)["key"].alias("keys")).where(F.size("keys") > 0)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, url and main ``text`` of every row of ``pages``.

    White space inside a block is one space; blocks are joined by two line breaks. The text is empty for
    null and empty pages and those without an article. Repeated rows each get a row. Pages without a
    host in their url are cleaned together. An empty table gives an empty result.
    """
    @F.pandas_udf("string")
    def clean(html: pd.Series, keys: pd.Series) -> pd.Series:
        blocks = html.map(text_blocks)
        return pd.Series(["\n\n".join(b) if k is None else without_template(b, k) for b, k in zip(blocks, keys)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    own = pages.select(F.struct(F.col(id_col), F.col(url_col)).alias("row"), host.alias("host"), F.col(html_col).alias("html"))
    found = own.join(written(template_keys(own.select("host", "html")), "page_templates"), "host", "left")
    return found.select("row.*", clean("html", "keys").alias("text"))
