"""Main text of web pages, by a style tree of each site.

The pages of a host are laid over each other as one tree of element styles. How much an element's content and the
layout around it vary from page to page is the element's importance: text that stands on most pages of a site is no
page's own. Branches of low importance are taken out of every page. Markup that says itself what it is, such as a
menu or an article, needs no such evidence; a few pages tell little, so what the markup suggests counts like the
evidence of ``PRIOR_PAGES`` pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incimart.session import stored

LEAST_IMPORTANCE = 0.5
PRIOR_PAGES = 10
# Share of an element's importance that its content decides; the layout around it decides the rest.
CONTENT_WEIGHT = 0.9

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table"
    " tbody td tfoot th thead tr ul".split()
)
# Elements whose text is never part of an article.
SILENT_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer iframe input map math menu nav noscript object optgroup option script search"
    " select style svg template textarea title video".split()
)
MAIN_TAGS = frozenset(["article", "main"])
SILENT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in a class or id that name what surrounds an article.
SILENT_NAMES = frozenset(
    "ad ads adslot adsense advert adverts advertisement advertising breadcrumb breadcrumbs comment comments commentlist consent cookie"
    " cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification"
    " pager pagination popup promo promotion recommended related replies respond share sharing sidebar signup social sponsor"
    " sponsored subscribe subscription toolbar widget widgets".split()
)
# Start tags that end an open element of these kinds.
ENDS_BEFORE = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",), "tbody": ("thead", "tbody", "tr", "td", "th"), "tfoot": ("tbody", "tr", "td", "th"),
}
# An open element of these kinds is not ended from inside.
BARRIERS = frozenset(["ul", "ol", "dl", "table", "select"])
BARRIERS_OF_P = frozenset(["table", "td", "th", "button"])

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none", re.I)


@lru_cache(maxsize=100_000)
def _names(value: str) -> frozenset[str]:
    return frozenset(word.lower() for word in _NAME.findall(value))


def _is_silent(tag: str, attributes: dict[str, str | None], in_main: bool) -> bool:
    """Whether an element says itself that its text is not part of an article."""
    if tag in SILENT_TAGS or "hidden" in attributes or (attributes.get("role") or "").lower() in SILENT_ROLES:
        return True
    if not attributes or tag in ("html", "body"):
        return tag == "header" and not in_main  # inside an article, it holds the headline
    named = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    if tag in MAIN_TAGS:  # an article with comments is one, but a comment may be marked up as an article too
        return any(name.lower() in SILENT_NAMES for name in named.split())
    names = _names(named)
    if not in_main and (tag == "header" or "header" in names):
        return True
    return not names.isdisjoint(SILENT_NAMES) or bool(_HIDDEN.search(attributes.get("style") or ""))


class PageOutline(HTMLParser):
    """The blocks of text of a page, in order, each with the path of element styles that leads to it.

    ``blocks`` holds (path, whether in an article, number of the enclosing form, text). Text of elements that are
    silent by their markup is left out.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, int, str]] = []
        self.open: list[tuple[str, str, bool, bool, int]] = [("", "", False, False, 0)]  # tag, path, silent, in an article, form
        self.children: dict[str, list[str]] = {}
        self.text: list[str] = []
        self.forms = 0
        self.whole_page_forms: set[int] = set()
        self.feed(html if html.rfind("<!--") <= html.rfind("-->") else html + "-->")
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                _, path, _, in_main, form = self.open[-1]
                self.blocks.append((path, in_main, form, text))
            self.text = []

    def _close(self, at: int) -> None:
        if any(tag in BLOCK_TAGS for tag, *_ in self.open[at:]):
            self._end_block()
        del self.open[at:]

    def _close_any(self, tags: tuple[str, ...], barriers: frozenset[str]) -> None:
        """End the outermost open element of ``tags`` that no barrier encloses more closely."""
        found = None
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                found = at
            elif self.open[at][0] in barriers:
                break
        if found:
            self._close(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            if self.open[-1][0] == "p" or any(o[0] == "p" for o in self.open):
                self._close_any(("p",), BARRIERS_OF_P)
        if tag in ENDS_BEFORE:
            self._close_any(ENDS_BEFORE[tag], BARRIERS)
        if tag in VOID_TAGS:
            if tag == "br":
                self.text.append(" ")
            return
        _, path, silent, in_main, form = self.open[-1]
        attributes = dict(attrs) if attrs else {}
        was_silent, silent = silent, silent or _is_silent(tag, attributes, in_main)
        if not is_block and not silent:
            return
        if silent and not was_silent and not is_block:
            self.text.append(" ")
        if tag == "form":
            self.forms += 1
            form = self.forms
        if form and (tag == "h1" or tag in MAIN_TAGS):
            self.whole_page_forms.add(form)
        style = re.sub(r"\d+", "0", f"{tag}.{attributes['class']}") if attributes.get("class") else tag
        if not silent:
            styles = self.children.setdefault(path, [])
            if styles[-1:] != [style]:
                styles.append(style)
        in_main = in_main or tag in MAIN_TAGS or attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody"
        self.open.append((tag, f"{path}/{style}", silent, in_main, form))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return
        if tag == "br":
            self.text.append(" ")
        elif tag in BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)

    def updatepos(self, i: int, j: int) -> int:
        return j  # nobody asks for line numbers

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i)  # browsers read such a section as a comment
        return end + 1 if end >= 0 else -1

    def readable(self) -> Iterator[tuple[str, bool, str]]:
        """(path, whether in an article, text) of each block outside forms; a form around the whole page is none."""
        for path, in_main, form, text in self.blocks:
            if not form or form in self.whole_page_forms:
                yield path, in_main, text


def path_hash(path: str) -> int:
    return xxhash.xxh3_64_intdigest(path) - (1 << 63)


def _signs(pages: DataFrame) -> DataFrame:
    """What each page adds to its site's tree: ``host``, ``path``, ``is_layout`` and ``sign``, once for each page.

    Each element with text outside of articles has one sign of the layout around it and one for each of its texts.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, bool, int]] = []
            for i, html in enumerate(batch.column(1)):
                page = PageOutline(html.as_py())
                signs = set()
                for path, in_main, text in page.readable():
                    if not in_main:
                        layout = " ".join(page.children.get(path.rpartition("/")[0], ()))
                        signs |= {(path_hash(path), True, path_hash(layout)), (path_hash(path), False, path_hash(text))}
                rows += [(i, *sign) for sign in signs]
            at, paths, is_layout, sign = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(paths, pa.int64()), pa.array(is_layout, pa.bool_()), pa.array(sign, pa.int64())],
                names=["host", "path", "is_layout", "sign"],
            )

    return pages.mapInArrow(read, "host string, path long, is_layout boolean, sign long")


def element_importance(signs: DataFrame) -> DataFrame:
    """``host``, ``path``, ``pages`` and ``importance`` (0 to 1) of each element of the sites' trees.

    Content counts as unimportant by the entropy with which each text spreads over the pages, layout as important by
    the entropy of its variants. Both are relative to the most that the number of pages allows.
    """
    counted = signs.groupBy("host", "path", "is_layout", "sign").agg(F.count("*").alias("n"))
    layout, size = F.col("is_layout"), F.log("pages")
    sums = counted.groupBy("host", "path").agg(
        F.sum(F.when(layout, F.col("n"))).alias("pages"),
        F.sum(F.when(layout, F.col("n") * F.log("n"))).alias("layouts"),
        F.avg(F.when(~layout, F.log("n"))).alias("texts"),
    )
    varied = CONTENT_WEIGHT * (1 - F.col("texts") / size) + (1 - CONTENT_WEIGHT) * (1 - F.col("layouts") / F.col("pages") / size)
    return sums.select("host", "path", "pages", F.when(F.col("pages") > 1, varied).otherwise(1.0).alias("importance"))


def _is_important(prior: int) -> Column:
    """Whether evidence and prior importance together reach the least importance."""
    return (F.col("pages") * F.col("importance") + PRIOR_PAGES * prior) / (F.col("pages") + PRIOR_PAGES) >= LEAST_IMPORTANCE


def page_text(html: str | None, dropped: frozenset[int], added: frozenset[int]) -> str:
    """Text of a page: its articles and the elements ``added`` to them, or all but those ``dropped`` if it has no article."""
    blocks = [*PageOutline(html or "").readable()]
    if any(in_main for _, in_main, _ in blocks):
        kept = [text for path, in_main, text in blocks if in_main or added and path_hash(path) in added]
    else:
        kept = [text for path, _, text in blocks if not dropped or path_hash(path) not in dropped]
    return "\n\n".join(kept or [text for _, _, text in blocks])


def add_main_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page as column ``text``, replacing a column of that name.

    Blocks are joined by an empty line, white space inside a block is one blank, and character references are
    decoded. A null or empty page, or one without text outside of menus and the like, gives an empty text. A page
    without a host is judged by its markup alone. Where all text of a page is unimportant, all of it stays. Repeated
    rows each stand for a page.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != text)).alias("page"), host.alias("host"), F.col(html).cast("string").alias("html"))
    tree = element_importance(_signs(rows.where("host <> '' and html is not null").select("host", "html")))
    # Without this table's word, text outside of articles stays if the page has no article, and else goes.
    decided = tree.groupBy("host").agg(
        F.collect_list(F.when(~_is_important(1), F.col("path"))).alias("dropped"), F.collect_list(F.when(_is_important(0), F.col("path"))).alias("added"),
    )
    decided = stored(decided.where("size(dropped) + size(added) > 0"))

    def extract(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sets: dict[bytes, frozenset[int]] = {}

        def paths(scalar: pa.Scalar) -> frozenset[int]:
            if not scalar.is_valid or not len(scalar.values):
                return frozenset()
            values = scalar.values.to_numpy()
            if len(sets) > 10_000:
                sets.clear()
            key = np.ascontiguousarray(values).tobytes()
            return sets.get(key) or sets.setdefault(key, frozenset(values.tolist()))

        for htmls, dropped, added in batches:
            yield pa.array([page_text(h.as_py(), paths(d), paths(a)) for h, d, a in zip(htmls, dropped, added, strict=True)], pa.string())

    joined = rows.join(decided, "host", "left")
    return joined.select("page.*", F.arrow_udf(extract, "string")("html", "dropped", "added").alias(text))
