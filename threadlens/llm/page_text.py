"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Its wrapper is merged from several pages of
typical length, and simple tree matching aligns each page with it, so every block of text
falls into a slot of the template. A slot
that says the same on most pages belongs to the template; what varies is content. Parts
that their element, class, id or role names as menu, advert, comments and the like are no
article text whatever they say, and where a page marks its article, only that counts.
Forms, classes and ids never rule out a whole page, an article or what an article lies in,
nor the part with most of a page's text where little else would be left; there the alignment
alone decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.sizing import broadcast_measured
from threadlens.session import stored

#: A slot belongs to the template if one text fills it on more than this share of the
#: host's pages, given so many pages. Pages with the same longest block count as one, so
#: that copies of an article keep it; a notice longer than the articles around it stays.
CONSTANT_SHARE = 0.5
LEAST_PAGES = 5
#: Most pages that a host's wrapper is merged from.
WRAPPER_PAGES = 5
#: So many characters outside forms and elements that their names rule out are an article.
ARTICLE_CHARS = 250
#: Least number of table rows held at once while two lists of siblings are aligned.
_KEPT_ROWS = 64
#: Elements nested deeper are placed at this depth.
DEEPEST = 200

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr""".split())
_ASIDE = frozenset("""aside button datalist dialog footer head iframe menu nav noscript object script select
style svg template textarea""".split())
_ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
_ASIDE_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|
popup|modal|newsletter|subscribe|comments?|replies|respond|disqus|sidebar|widget|related|recommended|share|sharing|social|
nav|navbar|navigation|menu|breadcrumbs?|pagination|footer|masthead|site-header|page-header|login|signup|search)(?:$|[\s_-])""",
                          re.IGNORECASE | re.VERBOSE)
#: Elements that hold the page or its article, whatever they are named.
_WHOLE = frozenset(("html", "body", "main", "article"))
_CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")
#: An opening tag ends the open element of the same row, up to the element that holds them.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Element:
    """A block element that may hold article text. ``named``: it is a form, or its class or id
    says that it doesn't, which holds unless an article or most of the text turns up in it."""
    __slots__ = ("tag", "above", "children", "aside", "named", "article", "slot", "form")

    def __init__(self, tag: str, above: Element | None = None, aside: bool = False, named: bool = False, article: bool = False):
        self.tag, self.above, self.children, self.aside, self.named, self.article, self.slot = tag, above, [], aside, named, article, -1
        self.form = -1


class Page(HTMLParser):
    """The tree of a page's block elements, and its text blocks in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open: list[tuple[str, Element]] = [("", self.root)]
        self.blocks: list[tuple[Element, str]] = []
        self.run: list[str] = []
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        self._end_block()
        self._drop_named()
        if any(e.article for e, _ in self.blocks):
            self.blocks = [(e, text) for e, text in self.blocks if e.article]

    def _keep_most(self) -> None:
        """Names don't count for elements with most of the text, unless an article is left."""
        sizes: dict[Element, int] = {}
        total = left = 0
        for element, text in self.blocks:
            total += len(text)
            above, named = element, False
            while above is not None:
                sizes[above] = sizes.get(above, 0) + len(text)
                above, named = above.above, named or above.named
            left += 0 if named else len(text)
        if left < ARTICLE_CHARS and 2 * left < total:
            for element, size in sizes.items():
                if 2 * size > total:
                    element.named = False

    def _drop_named(self) -> None:
        self._keep_most()
        todo = [self.root]
        while todo:
            element = todo.pop()
            element.aside = element.named or element.above is not None and element.above.aside
            todo += element.children
            element.children = [e for e in element.children if not e.named]
        self.blocks = [(e, text) for e, text in self.blocks if not e.aside]

    def _end_block(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.blocks.append((self.open[-1][1], text))
        self.run = []

    def _close_to(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self._end_block()
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        above = self.open[-1][1]
        if tag in _VOID:
            self.run.append(" ")
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id") and v) if attrs else ""
        aside = (above.aside or tag in _ASIDE or tag == "header" and not above.article
                 or any(k == "role" and v in _ASIDE_ROLES or k == "hidden" for k, v in attrs))
        named = not aside and tag not in _WHOLE and (tag == "form" or bool(names and _ASIDE_NAMES.search(names)))
        if tag in _INLINE and aside == above.aside and not named:
            self.open.append((tag, above))
            return
        self._close_to({"p"}, {"td", "th", "li", "div", "article", "section"})
        if tag in _ENDS:
            self._close_to(*_ENDS[tag])
        self._end_block()
        above = self.open[-1][1]
        element = Element(tag, above, aside, named, not aside and (above.article or tag in ("article", "main")))
        if tag in ("article", "main") and not aside:
            holders = [above]
            while holders[-1].above is not None:
                holders.append(holders[-1].above)
            if all(e.tag != "article" for e in holders):  # articles inside an article are comments on it
                for holder in holders:
                    holder.named = False
        if not aside:
            above.children.append(element)
        self.open.append((tag, element if len(self.open) < DEEPEST else above))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if self.open[i][1] is not self.open[i - 1][1] or self.open[-1][1] is not self.open[i][1]:
                    self._end_block()
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1].aside:
            self.run.append(data)


def _number_forms(roots: list[Element]) -> None:
    """Give elements the same ``form`` if their trees of tags are equal."""
    forms: dict[tuple, int] = {}
    found = list(roots)
    for element in found:
        found += element.children
    for element in reversed(found):
        element.form = forms.setdefault((element.tag, *[e.form for e in element.children]), len(forms))


def _matched(a: Element, b: Element, known: dict) -> int:
    """The most nodes that two trees share in order, their roots being of one kind."""
    if a.tag != b.tag:
        return 0
    if not a.children or not b.children:
        return 1
    if (a.form, b.form) not in known:
        row = None
        for row in _rows(a.children, b.children, known):
            pass
        known[a.form, b.form] = 1 + int(row[-1])
    return known[a.form, b.form]


def _rows(left: list, right: list, known: dict, row: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each element of ``left``, the most nodes that the elements up to it share with the
    first 0, 1, 2... of ``right``. ``row``: the same for the elements before ``left``."""
    kinds = {b.form: b for b in right}
    places = {form: i for i, form in enumerate(kinds)}
    at = np.array([places[b.form] for b in right])
    gains: dict[int, np.ndarray] = {}
    row = np.zeros(len(right) + 1, dtype=np.int64) if row is None else row
    for a in left:
        if a.form not in gains:
            gains[a.form] = np.array([_matched(a, b, known) for b in kinds.values()])
        best = np.maximum(row[1:], row[:-1] + gains[a.form][at])
        row = np.concatenate(([0], np.maximum.accumulate(best)))
        yield row


def _pairs(left: list, right: list, known: dict) -> Iterator[tuple[Element, Element]]:
    """The pairs, in order from the last, by which two lists share the most nodes. Only every
    ``step``-th row is kept, and those between are found again, so long lists fit in memory."""
    step = max(_KEPT_ROWS, math.isqrt(len(left)))
    starts = range(0, len(left), step)
    kept = [np.zeros(len(right) + 1, dtype=np.int64)]
    kept += [row for i, row in enumerate(_rows(left[:starts[-1]], right, known), 1) if i % step == 0]
    i, j = len(left), len(right)
    for start in reversed(starts):
        before = kept.pop()[:j + 1]
        rows = [before, *_rows(left[start:i], right[:j], known, before)]
        while i > start and j:
            if rows[i - start][j] == rows[i - start - 1][j]:
                i -= 1
            elif rows[i - start][j] == rows[i - start][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                yield left[i], right[j]
        if not j:
            return


def align(page: Element, wrapper: Element) -> None:
    """Give each element of ``page`` the slot of the element of ``wrapper`` it matches."""
    _number_forms([page, wrapper])
    known: dict = {}
    todo = [(page, wrapper)]
    while todo:
        a, b = todo.pop()
        a.slot = b.slot
        left, right = a.children, b.children
        same = 0  # equal trees match in order from the first on; only the rest needs a table
        while same < min(len(left), len(right)) and left[same].form == right[same].form:
            todo.append((left[same], right[same]))
            same += 1
        if same < min(len(left), len(right)):
            todo += _pairs(left[same:], right[same:], known)


def _merge(page: Element, wrapper: Element, slots: int) -> int:
    """Add to ``wrapper`` what only ``page`` has, each element after the one it follows, with
    slots from ``slots`` on. Returns the next free slot."""
    align(page, wrapper)
    places = {}
    todo = [wrapper]
    while todo:
        element = todo.pop()
        places[element.slot] = element
        todo += element.children
    todo = [page]
    while todo:
        element = todo.pop()
        into, at = places[element.slot].children, 0
        for child in element.children:
            if child.slot >= 0:
                at = into.index(places[child.slot], at) + 1
            else:
                child.slot, slots = slots, slots + 1
                places[child.slot] = added = Element(child.tag)
                added.slot = child.slot
                into.insert(at, added)
                at += 1
            todo.append(child)
    return slots


def induce_wrapper(pages: list[str]) -> str:
    """The elements of all the pages, merged: depth and tag of each, in order."""
    wrapper, slots = Element("html"), 1
    wrapper.slot = 0
    for html in pages:
        slots = _merge(Page(html).root, wrapper, slots)
    out, todo = [], [(0, wrapper)]
    while todo:
        depth, element = todo.pop()
        out.append(f"{depth}:{element.tag}")
        todo += [(depth + 1, e) for e in reversed(element.children)]
    return " ".join(out)


@lru_cache(maxsize=256)
def _wrapper(elements: str) -> Element:
    path: list[Element] = []
    for slot, (depth, tag) in enumerate(e.split(":", 1) for e in elements.split(" ")):
        element = Element(tag)
        element.slot = slot
        del path[int(depth):]
        if path:
            path[-1].children.append(element)
        path.append(element)
    return path[0]


def text_blocks(html: str | None, wrapper: str | None) -> list[dict]:
    """The page's text blocks outside menus and the like, with their slots in the wrapper
    from :func:`induce_wrapper`, or -1 where it has no such element."""
    page = Page(html or "")
    if wrapper:
        align(page.root, _wrapper(wrapper))
    return [{"slot": e.slot, "text": text} for e, text in page.blocks]


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for each row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space, and blocks are joined by one. Null or
    empty html gives an empty text. Pages whose url names no host have no template. A page
    that says nothing but what its template says keeps all of it: it is a copy of the page
    that most others copy. Other columns are not read.
    """
    hosted = pages.select("page_id", "url", "html", F.nullif(
        F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit("")).alias("host"))
    usable = hosted.where("host IS NOT NULL AND html != ''")
    lengths = stored(usable.groupBy(F.col("host").alias("of")).agg(F.percentile_approx(F.length("html"), 0.5).alias("typical")), "page-lengths")
    order = F.struct(F.abs(F.length("html") - F.col("typical")).alias("off"), F.xxhash64("html").alias("hash"))
    typical = (usable.join(broadcast_measured(lengths), F.col("host") == F.col("of"))
               .groupBy("of", F.pmod(F.xxhash64("html"), F.lit(WRAPPER_PAGES)).alias("part"))
               .agg(F.min(order).alias("order"), F.min_by("html", order).alias("html"))
               .groupBy("of").agg(F.array_sort(F.collect_list(F.struct("order", "html")))["html"].alias("pages")))

    def induce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"of": batch["of"], "wrapper": [induce_wrapper(list(p)) for p in batch["pages"]]})

    wrappers = stored(typical.mapInPandas(induce, "of string, wrapper string"), "wrappers")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["blocks"] = [text_blocks(h, w) for h, w in zip(batch["html"], batch["wrapper"])]
            yield batch[["page_id", "url", "host", "blocks"]]

    kinds = dict(pages.dtypes)
    blocks = stored(hosted.join(broadcast_measured(wrappers), F.col("host") == F.col("of"), "left").mapInPandas(
        read, f"page_id {kinds['page_id']}, url string, host string, blocks array<struct<slot: int, text: string>>")
        .withColumn("longest", F.array_max(F.transform("blocks", lambda b: F.struct(
            F.length(b["text"]).alias("size"), F.xxhash64(b["text"]).alias("said"))))["said"]), "page-blocks")
    copies = stored(blocks.where("host IS NOT NULL AND longest IS NOT NULL").groupBy(F.col("host").alias("copied_on"), F.col("longest").alias("copied"))
                    .agg(F.count("*").alias("copies")).where("copies > 1"), "page-copies")
    counted = (blocks.where("host IS NOT NULL")
               .join(broadcast_measured(copies), (F.col("host") == F.col("copied_on")) & (F.col("longest") == F.col("copied")), "left")
               .withColumn("share", 1 / F.coalesce("copies", F.lit(1))))
    fillings = (counted.select("host", "share", F.inline("blocks")).where("slot >= 0")
                .groupBy("host", "slot", F.xxhash64("text").alias("said")).agg(F.round(F.sum("share"), 6).alias("filled")))
    sizes = counted.groupBy("host").agg(F.round(F.sum("share"), 6).alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    template = stored(fillings.join(sizes, "host").where(F.col("filled") > F.col("pages") * CONSTANT_SHARE)
                      .groupBy(F.col("host").alias("of")).agg(F.collect_set(F.struct("slot", "said")).alias("template")), "templates")
    varying = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains(
        "template", F.struct(b["slot"].alias("slot"), F.xxhash64(b["text"]).alias("said"))), F.lit(False)))
    kept = F.when(F.size(varying) > 0, varying).otherwise(F.col("blocks"))
    return (blocks.join(broadcast_measured(template), F.col("host") == F.col("of"), "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def main_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of the pages table."""
    return main_text(spark.read.parquet(f"{root}/pages.parquet"))
