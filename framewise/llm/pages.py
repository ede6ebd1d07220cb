"""The main text of web pages, without what a site puts on its pages besides.

Every element is hashed with all it holds. Spark counts the hashes of each host, and elements that
recur on many of its pages are its template and go, as do menus, footers, adverts and the like, which
are known by their tags and class names.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.llm.tokens import portions
from framewise.session import checkpoint_root

# Tags that begin and end a block of text.
BLOCKS = frozenset("""
address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul caption
""".split())
# Tags without an end tag.
SINGLE = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A tag that begins ends an open one of these, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl menu table select".split())
CELLS = frozenset("td th".split())
# Tags whose content isn't part of an article.
OTHER_TAGS = frozenset("head title script style noscript template nav footer aside form button select textarea iframe object svg menu dialog".split())
# Words in class names, ids and roles of elements that aren't part of an article.
OTHER_NAMES = frozenset("""
ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices
alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead comment comments disqus respond replies
share sharing social newsletter subscribe subscription signup login related recommended recommendations widget widgets pagination pager
toolbar copyright complementary contentinfo search
""".split())
# A header with one of these in its name is an article's, not the site's.
TEXT_NAMES = frozenset("article content entry page post section story".split())
# Elements whose content isn't markup.
RAW = frozenset("script style title textarea iframe noembed xmp".split())
# A comment, a declaration, or a tag with its slash, name and attributes; a page may be cut off inside any of them.
MARKUP = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z))""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# An element is a template if it recurs in so many places of its host, which are also this share of the host's pages.
LEAST_PLACES, LEAST_SHARE = 10, 0.5
# Templates of all hosts are sent to every task up to so many; beyond, pages are dealt by host and salt.
SENT_TEMPLATES, SALTS = 500_000, 64


class Page:
    """A page's elements in page order, each with its parent, and its texts with the element that holds them.

    A text of None is the edge of a block. Texts keep their character references.
    """

    def __init__(self, html: str):
        self.tags, self.parents, self.names, self.other, self.header = ["page"], [-1], [""], [False], [False]
        self.parts: list[list[int | str]] = [[]]  # what each element holds: elements by number, and texts
        self.texts: list[tuple[int, str | None]] = []
        self.open = [0]
        at = 0
        while markup := MARKUP.search(html, at):
            begin, after = markup.span()
            if begin > at:
                self.text(html[at:begin])
            at = after
            closing, tag, attributes = markup.groups()
            if tag and closing:
                self.leave(tag.lower())
            elif tag:
                self.enter(tag.lower(), attributes)
                if tag.lower() in RAW:
                    end = re.compile(rf"</{tag}\b", re.I).search(html, after)
                    at = end.start() if end else len(html)
        if at < len(html):
            self.text(html[at:])

    def text(self, text: str) -> None:
        self.texts.append((self.open[-1], text))
        if not text.isspace():
            self.parts[self.open[-1]].append(text)

    def end(self, place: int) -> None:
        while len(self.open) > place:
            if self.tags[self.open[-1]] in BLOCKS:
                self.texts.append((self.open[-1], None))
            self.open.pop()

    def nearest(self, tags: Iterable[str], until: Iterable[str]) -> int | None:
        """Where among the open elements the innermost one of ``tags`` is, unless one of ``until`` is further in."""
        for place in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[place]] in tags:
                return place
            if self.tags[self.open[place]] in until:
                return None
        return None

    def enter(self, tag: str, attributes: str) -> None:
        ended = self.nearest(ENDS[tag], LISTS) if tag in ENDS else self.nearest(("p",), BLOCKS) if tag in BLOCKS else None
        if ended:
            self.end(ended)
        if tag in SINGLE:
            if tag in ("br", "hr"):
                self.texts.append((self.open[-1], " " if tag == "br" else None))
            return
        name, other, header = "", tag in OTHER_TAGS, tag == "header"
        if attributes and not attributes.isspace():
            given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)}
            name = " ".join(given[k] for k in ("class", "id", "role") if k in given)
            if tag == "article":  # the names of what holds an article tell what else is there
                other |= "comment" in name.split()
            elif name and tag not in ("main", "body", "html"):
                parts = {part.lower() for part in NAME_PARTS.findall(name)}
                other |= not OTHER_NAMES.isdisjoint(parts)
                header |= "header" in parts and TEXT_NAMES.isdisjoint(parts)
            other |= "hidden" in given or given.get("aria-hidden") == "true" or bool(HIDDEN.search(given.get("style", "")))
        here = len(self.tags)
        self.parts[self.open[-1]].append(here)
        self.parts.append([])
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(name)
        self.other.append(other)
        self.header.append(header)
        self.open.append(here)
        if tag in BLOCKS or tag in CELLS:
            self.texts.append((here, None if tag in BLOCKS else " "))

    def leave(self, tag: str) -> None:
        place = self.nearest((tag,), () if tag in BLOCKS or tag in OTHER_TAGS else BLOCKS)
        if place:
            self.end(place)

    def hashes(self) -> list[int | None]:
        """A 64-bit hash of each element with all it holds; None if it holds no text."""
        found: list[int | None] = [None] * len(self.tags)
        for i in range(len(self.tags) - 1, -1, -1):
            held = [x if isinstance(x, str) else str(found[x]) for x in self.parts[i] if isinstance(x, str) or found[x] is not None]
            if held:
                whole = "\0".join([self.tags[i], self.names[i], *held]).encode("utf-8", "surrogatepass")
                found[i] = int.from_bytes(blake2b(whole, digest_size=8).digest(), "little", signed=True)
        return found

    def main_text(self, templates: set[int]) -> str:
        """The text of the articles, else of the main part, else of the page, without other parts and templates."""
        count = len(self.tags)
        hashes = self.hashes() if templates else [None] * count
        holds = [tag in ("article", "main") for tag in self.tags]
        for i in range(count - 1, 0, -1):
            holds[self.parents[i]] |= holds[i]
        gone, area = [False] * count, [0] * count
        for i in range(1, count):
            up, tag = self.parents[i], self.tags[i]
            gone[i] = gone[up] or (self.other[i] and (not holds[i] or tag == "article")) or hashes[i] in templates or (self.header[i] and not area[up] and not holds[i])
            area[i] = max(area[up], {"article": 2, "main": 1}.get(tag, 0))
        found: list[list[str]] = [[], [], []]
        block: list[str] = []
        level = 0
        for i, text in [*self.texts, (0, None)]:
            if text is None:
                words = unescape("".join(block)).split() if block else block
                if words:
                    found[level].append(" ".join(words))
                block = []
            elif not gone[i]:
                block.append(text)
                level = area[i]
        return "\n".join(found[2] or found[1] or found[0])


def host_templates(pages: DataFrame, html: str, least_places: int = LEAST_PLACES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``host`` and ``templates``, the hashes of its recurring elements. ``pages`` has ``host`` and the column ``html``.

    An element counts once for every different element around it, so the parts of an article that is stored on many
    pages aren't templates. As each template is on a good share of the pages, a host has few.
    """
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, html):
            seen = set()
            for host, source in zip(batch["host"].to_pylist(), batch[html].to_pylist(), strict=True):
                page = Page(source)
                hashes = page.hashes()
                seen |= {(host, h, hashes[page.parents[i]]) for i, h in enumerate(hashes) if i and h is not None}
            hosts, own, around = zip(*seen, strict=True) if seen else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(own, pa.int64()), pa.array(around, pa.int64())], ["host", "element", "around"])

    known = pages.where(F.col("host").isNotNull() & F.col(html).isNotNull()).select("host", html)
    places = known.mapInArrow(elements, "host string, element long, around long").distinct().groupBy("host", "element").agg(F.count("around").alias("places"))
    often = places.where(F.col("places") >= least_places)
    sizes = known.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    found = often.join(sizes, "host").where(F.col("places") >= least_share * F.col("pages"))
    return found.groupBy("host").agg(F.collect_set("element").alias("templates"))


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", least_places: int = LEAST_PLACES,
                 least_share: float = LEAST_SHARE) -> DataFrame:
    r"""The main text of each page.

    Returns the rows of ``pages`` without ``html``, and ``text``, the article's blocks in page order joined by ``\n``,
    with single spaces for white space and line breaks inside a block, and ``n_chars`` (long). They replace columns of their name. Null and
    empty pages, and those without an article, have an empty text. Pages without a host in their ``url`` are in no
    site, so only tags and names count for them. Repeated rows are each returned.
    """
    checkpoint_root(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.col(f"`{url}`").cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rest = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in pages.columns if c != html])
    rows = pages.select(F.col(f"`{html}`").cast("string").alias("html"), F.when(host != "", host).alias("host"), rest.alias("row"))
    templates = host_templates(rows, "html", least_places, least_share).checkpoint()
    if (templates.agg(F.sum(F.size("templates"))).first()[0] or 0) <= SENT_TEMPLATES:
        rows = rows.join(F.broadcast(templates), "host", "left")
    else:
        salted = templates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rows = rows.withColumn("salt", F.pmod(F.xxhash64("html"), F.lit(SALTS)).cast("int")).join(salted, ["host", "salt"], "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            both = zip(batch["html"].to_pylist(), batch["templates"].to_pylist(), strict=True)
            texts = [Page(source).main_text(set(known or ())) if source else "" for source, known in both]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch["row"]], ["text", "row"])

    schema = T.StructType([T.StructField("text", T.StringType()), rows.schema["row"]])
    found = rows.select("html", "templates", "row").mapInArrow(extract, schema)
    own = [F.col(f"row.`{c}`") for c in pages.columns if c not in (html, "text", "n_chars")]
    return found.select(*own, "text", F.length("text").cast("long").alias("n_chars"))
