"""Main text of web pages without what a site repeats around it.

Every element subtree gets a hash of its markup and text.  Subtrees that recur on many
pages of one host belong to the site's template and are deleted, as are elements whose
tag or class says that they hold no article text.  Paragraphs and headings inside an
article are never part of a template: copies of an article on one host keep their text.

Classes also name what an element only stands around or beside, as in ``has-sidebar``.  So
no element is deleted by its class that is or contains an article, and none with a mixed
name that holds most of the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.stages import Stages
from tiffin.sources.tables import read_table

# A subtree is template where it stands on so many different pages of a host and on this share of them.
TEMPLATE_PAGES = 10
TEMPLATE_SHARE = 0.05
# On so many it is template whatever the share: a large host has templates for single sections.
SURE_PAGES = 100

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption".split())
BLOCKS = PROSE | frozenset("html body article main section div ul ol dl table thead tbody tfoot tr caption figure "
                           "address header footer nav aside form fieldset details summary hr head title".split())
# Elements without article text, by tag and by a word of their class, id or role.
DROPPED_TAGS = frozenset("head title script style noscript template nav footer aside form button select textarea "
                         "input iframe object svg canvas dialog menu".split())
DROPPED_WORDS = frozenset("ad ads adv advert advertisement advertising banner sponsor sponsored promo nav navbar "
                          "navigation menu breadcrumb breadcrumbs sidebar header masthead footer cookie cookies consent notice "
                          "alert popup modal overlay comment comments discussion respond share sharing social related "
                          "newsletter subscribe signup login search pagination complementary contentinfo".split())
COMMENT_WORDS = frozenset("comment comments respond discussion".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSED_BY = {"p": BLOCKS - {"summary"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*|\d+")


class _Element:
    __slots__ = ("tag", "dropped", "gone", "main", "article", "digest", "first", "named", "wraps", "size")

    def __init__(self, tag: str, dropped: bool, gone: bool, main: bool, first: int, named: tuple[int, bool] | None = None):
        self.tag, self.dropped, self.main, self.first = tag, dropped, main, first
        # Whether a tag, not only a class, says that there is no article text.
        self.gone = gone
        # Number of the element if its class drops it, and whether the class says nothing else.
        self.named = named
        self.wraps, self.size = tag in ("article", "main") and not gone, 0
        self.digest = xxhash.xxh64(tag)
        # Whether it is the page itself or holds prose of the marked article.
        self.article = tag in ("html", "body", "article", "main") or (main and tag in PROSE)


def _dropped_by_name(attrs: list[tuple[str, str | None]], main: bool) -> tuple[bool, bool, bool]:
    """Whether a class, id or role has a dropped word, whether one has no other words, and
    whether one says nothing but comments.

    Inside an article only names without other words count, since sections, headings and
    list items are often named after what they say; an id counts there for comments alone.
    """
    dropped = only = comments = False
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            for part in value.split():
                words = {w.lower() for w in _WORD.findall(part)}
                comments |= bool(words) and words <= COMMENT_WORDS
                # The header of an article holds its title.
                found = words & DROPPED_WORDS - {"header"} if main else words & DROPPED_WORDS
                if not main or (found == words and name != "id"):
                    dropped |= bool(found)
                    only |= bool(found) and found == words
    return dropped, only, comments


class PageReader(HTMLParser):
    """Reads one page into text blocks and the elements that may be template.

    ``wrappers`` are numbers of elements that stay whatever their class says;
    ``found_wrappers`` are those that this reader dropped and should not have.
    """

    def __init__(self, page: str, wrappers: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self._wrappers, self._count = wrappers, 0
        self._named: list[tuple[int, bool, bool, int]] = []
        self.blocks: list[tuple[str, bool]] = []
        self.elements: list[tuple[int, int, int]] = []
        self._text: list[str] = []
        self._open = [_Element("", False, False, False, 0)]
        self.feed(page)
        self.close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        total = self._open[0].size
        self.found_wrappers = frozenset(
            number for number, only, wraps, size in self._named if wraps or (not only and 2 * size > total))

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            self.blocks.append((text, self._open[-1].main))

    def _pop(self) -> None:
        element = self._open[-1]
        if element.tag in BLOCKS:
            self._end_block()
        self._open.pop()
        outer = self._open[-1]
        outer.digest.update(element.digest.digest())
        outer.article |= element.article
        outer.wraps |= element.wraps
        outer.size += element.size
        if element.named:
            self._named.append((*element.named, element.wraps, element.size))
        if len(self.blocks) > element.first and element.tag in BLOCKS and not element.article:
            self.elements.append((element.digest.intdigest() - (1 << 63), element.first, len(self.blocks)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self._text.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        for k in range(len(self._open) - 1, 0, -1):
            closes = CLOSED_BY.get(self._open[k].tag)
            if closes and tag in closes:
                while len(self._open) > k:
                    self._pop()
                break
            if self._open[k].tag in BLOCKS:
                break
        if tag in BLOCKS:
            self._end_block()
        outer = self._open[-1]
        main = outer.main or tag in ("article", "main")
        gone = outer.gone or tag in DROPPED_TAGS or (tag == "header" and not outer.main)
        by_name = only = False
        if attrs and not gone and tag not in ("html", "body") and not (outer.main and tag in HEADINGS):
            # An article among comments is a comment as well.
            by_name, only, gone = _dropped_by_name(attrs, outer.main)
        dropped, named = outer.dropped or gone, None
        self._count += 1
        if by_name and not gone and self._count not in self._wrappers:
            dropped, named = True, (self._count, only)
        self._open.append(_Element(tag, dropped, gone, main, len(self.blocks), named))

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k].tag == tag:
                while len(self._open) > k:
                    self._pop()
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.gone:
            element.size += len(data.strip())
        if not element.dropped:
            self._text.append(data)
            element.digest.update(data.encode("utf-8", "surrogatepass"))

    def content(self) -> int:
        """A digest of the page's text, equal for copies of a page."""
        return xxhash.xxh64_intdigest("\n".join(text for text, _ in self.blocks).encode("utf-8", "surrogatepass")) - (1 << 63)

    def text(self, template: set[int]) -> str:
        """The blocks outside template elements; only the article's, if the page marks one."""
        gone = set()
        for digest, first, last in self.elements:
            if digest in template:
                gone.update(range(first, last))
        marked = any(main for _, main in self.blocks)
        return "\n\n".join(text for k, (text, main) in enumerate(self.blocks) if k not in gone and main >= marked)


def read_page(page: str | None) -> PageReader:
    """Read a page, and once more if a class had dropped what wraps its text."""
    reader = PageReader(page or "")
    return PageReader(page or "", reader.found_wrappers) if reader.found_wrappers else reader


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main ``text`` of every page, with ``page_id`` and ``url``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Character references are
    decoded, white space inside a block becomes one space and blocks are joined by an
    empty line.  Null or empty html gives an empty text; pages without a host share one
    template count.  Template subtrees are counted once per page text, so copies of one
    page are no template, and only pages that contain one receive their list.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:\w+:)?//([^/?#:]+)", 1)), F.lit(""))

    @F.arrow_udf("array<struct<content:long,subtree:long>>")
    def subtrees(pages: pa.Array) -> pa.Array:
        # The page's own digest stands among them, so that pages without subtrees count too.
        lists = [[{"content": own, "subtree": digest} for digest in {own, *(e[0] for e in reader.elements)}]
                 for reader in map(read_page, pages.to_pylist()) for own in [reader.content()]]
        return pa.array(lists, pa.list_(pa.struct([("content", pa.int64()), ("subtree", pa.int64())])))

    @F.arrow_udf("string")
    def main_text(pages: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([read_page(page).text(set(template or ()))
                         for page, template in zip(pages.to_pylist(), templates.to_pylist())], pa.string())

    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    html = F.col("html")
    found = Stages(pages.sparkSession, "pages").keep(
        pages.select("page_id", host.alias("host"), F.inline(subtrees(html))), "subtrees")
    texts = found.select("host", "subtree", "content").distinct()
    sizes = texts.where("subtree = content").groupBy("host").agg(F.count("*").alias("n_pages"))
    template = (texts.where("subtree <> content").groupBy("host", "subtree").agg(F.count("*").alias("n"))
                .where(F.col("n") >= TEMPLATE_PAGES)
                .join(sizes, "host").where(F.col("n") >= F.least(F.lit(SURE_PAGES), TEMPLATE_SHARE * F.col("n_pages"))).select("host", "subtree"))
    lists = (found.join(template, ["host", "subtree"]).groupBy(F.col("page_id").alias("_page"))
             .agg(F.collect_set("subtree").alias("_template")))
    return (pages.join(lists, F.col("page_id") == F.col("_page"), "left")
            .select("page_id", "url", main_text(html, "_template").alias("text")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for the pages table."""
    return extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
