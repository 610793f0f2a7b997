"""Headline cards from stored listing pages.

One Python step parses each page and emits one row per card with the raw
selected fields; every decision after that (title fallback, prefix handling,
ad, promotion and block rules, empty-card drops) is a Column expression.

Pages are parsed with the standard library's ``html.parser`` into an
``ElementTree``, whose path language covers the selectors of the layouts:
child steps, ``.//`` descendants, ``tag[n]`` positions among same-tag
siblings and ``[@attr='v']`` tests.  The parser tolerates unclosed and stray
tags, void elements, entities and truncated pages.  A field is the first
match in document order, or null.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PAGES_AT_ONCE = 50

# Elements that never have content, so a start tag also closes them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# A start tag of the key closes an open element of one of the listed tags first.
AUTO_CLOSE = {"li": {"li"}, "p": {"p"}, "option": {"option"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Card and field selectors of each page layout.  A field spec is
# (path from the card, what to take): "text" is the first direct text node,
# "texts" all descendant text nodes, "@name" an attribute, and "@name+self"
# the attribute of the card itself or else of the first descendant having it.
LAYOUTS: dict[str, dict] = {
    "two_title_card": {
        "cards": ".//*[@id='main']/div[1]/main/section/div",
        "title": (".//a/div/div[2]/h2", "text"),
        "fallback_title": (".//a/div/div[1]/h2", "text"),
        "article_url": (".//a", "@href"),
        "require": "non_null",
    },
    "article_block": {
        "cards": ".//article",
        "title": (".//div/div/a/div[1]/h2", "text"),
        "article_url": (".//div/div/a", "@href"),
        "require": None,
    },
    "prefixed_link": {
        "cards": ".//*[@id='site-body']/main/div[2]/div/section/a",
        "title": (".//div/div/h2", "text"),
        "prefix": (".//div/div[1]/h2/span", "text"),
        "title_nodes": (".//div/div/h2", "texts"),
        "article_url": (".", "@href+self"),
        "require": "title",
    },
    "list_item": {
        "cards": ".//li[@class='list-page__item']",
        "title": (".//a/div[1]/h2", "text"),
        "article_url": ("./a", "@href"),
        "require": None,
    },
    "labelled_card": {
        "cards": "./html/body/main/div/div[2]/div/div[1]/div[1]/div/div",
        "title": (".//div/div[2]/article/div/a/div/div[1]/h2", "text"),
        "article_url": (".//div/div[2]/article/div/a", "@href"),
        "ad_label": (".//div/div[1]/div/a/span[3]", "text"),
        "promotion_label": (".//div/div[1]/div[1]", "text"),
        "require": None,
    },
    "positional_card": {
        "cards": ".//*[@id='Page']/div[4]/div[3]/div/div[1]/div/div",
        "title": (".//a/h2", "text"),
        "article_url": (".//a", "@href"),
        "require": None,
    },
    "title_attribute": {
        "cards": ".//*[@id='innehall']/div/section/ul//li",
        "title": (".//article/a", "@title"),
        "article_url": (".//article/a", "@href"),
        "require": "non_empty",
    },
}

CARD_FIELDS = ("title", "fallback_title", "prefix", "ad_label", "promotion_label", "article_url")
CARD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("card", T.IntegerType()),
        *[T.StructField(f, T.StringType()) for f in CARD_FIELDS[:3]],
        T.StructField("title_nodes", T.ArrayType(T.StringType())),
        *[T.StructField(f, T.StringType()) for f in CARD_FIELDS[3:]],
    ]
)


class _TreeParser(HTMLParser):
    """Feeds ``html.parser`` events into an ElementTree, repairing tag nesting."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.builder = ET.TreeBuilder()
        self.builder.start("document", {})
        self.open: list[str] = []

    def handle_starttag(self, tag, attrs):
        closes = AUTO_CLOSE.get(tag)
        if closes and self.open and self.open[-1] in closes:
            self._close_to(len(self.open) - 1)
        self.builder.start(tag, {k: (v if v is not None else "") for k, v in attrs})
        if tag in VOID_TAGS:
            self.builder.end(tag)
        else:
            self.open.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.builder.start(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.builder.end(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i] == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        self.builder.data(data)

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self.builder.end(self.open.pop())

    def document(self) -> ET.Element:
        self.close()
        self._close_to(0)
        self.builder.end("document")
        return self.builder.close()


def parse_html(html: str) -> ET.Element:
    parser = _TreeParser()
    parser.feed(html)
    return parser.document()


def _matches(el: ET.Element, path: str) -> list[ET.Element]:
    """Elements matching ``path`` in document order, also where one match lies
    inside an earlier sibling of another."""
    found = el.findall(path)
    if len(found) < 2:
        return found
    wanted = set(found)
    return [inner for inner in el.iter() if inner in wanted]


def _direct_texts(el: ET.Element) -> list[str]:
    texts = [el.text] + [child.tail for child in el]
    return [t for t in texts if t]


def _all_texts(el: ET.Element) -> list[str]:
    return [t for t in el.itertext() if t]


def select_field(card: ET.Element, spec: tuple[str, str]):
    path, take = spec
    if take == "texts":
        found = [text for el in _matches(card, path) for text in _all_texts(el)]
        return found or None
    if take == "@href+self" or take.endswith("+self"):
        name = take[1:].split("+")[0]
        if name in card.attrib:
            return card.attrib[name]
        for el in card.iter():
            if el is not card and name in el.attrib:
                return el.attrib[name]
        return None
    for el in _matches(card, path):
        if take == "text":
            texts = _direct_texts(el)
            if texts:
                return texts[0]
        elif take.startswith("@"):
            if take[1:] in el.attrib:
                return el.attrib[take[1:]]
    return None


def page_cards(html: str, layout: str) -> list[dict]:
    """Raw card fields of one page under its layout (no rules applied)."""
    spec = LAYOUTS.get(layout)
    if spec is None or not html:
        return []
    root = parse_html(html)
    out = []
    for i, card in enumerate(_matches(root, spec["cards"])):
        row = {f: (select_field(card, spec[f]) if f in spec else None) for f in CARD_FIELDS}
        row["title_nodes"] = select_field(card, spec["title_nodes"]) if "title_nodes" in spec else None
        row["card"] = i + 1
        out.append(row)
    return out


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few pages at a time, since their cards take more memory than the pages."""
    schema = to_arrow_schema(CARD_SCHEMA)
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(start, PAGES_AT_ONCE).to_pylist()
            cards = [card | {"page_id": p["page_id"]} for p in pages for card in page_cards(p["html"], p["layout"])]
            yield pa.RecordBatch.from_pylist(cards, schema)


def extract_cards(pages: DataFrame) -> DataFrame:
    """``page_id, card, title, fallback_title, prefix, title_nodes, ad_label,
    promotion_label, article_url`` for pages with ``page_id, layout, html``.

    Only the three needed columns enter Python.  Stored copies of a page are
    parsed once; dropping them also spreads the pages over the tasks.
    """
    # Ship this module's parsing code with the task, so executors need no copy
    # of the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    slim = pages.select("page_id", "layout", "html").dropDuplicates(["page_id"])
    return slim.mapInArrow(_parse_batches, CARD_SCHEMA)


def _rule_terms(rules: DataFrame) -> DataFrame:
    """Per site, one array of terms per rule kind (the rule table is small)."""
    kinds = ["allow_prefix", "block_title", "block_url", "ad_label", "promotion_label"]
    return rules.groupBy("site").agg(
        *[
            F.array_compact(F.collect_set(F.when(F.col("rule") == k, F.col("term")))).alias(f"rule_{k}")
            for k in kinds
        ]
    )


def _in(kind: str, value) -> F.Column:
    return F.coalesce(F.array_contains(F.col(f"rule_{kind}"), value), F.lit(False))


def _has_prefix() -> F.Column:
    return F.coalesce(F.length("prefix"), F.lit(0)) > 0


def card_title() -> F.Column:
    """The title of a card: with a prefix, the heading's second text node."""
    plain = F.coalesce(F.col("title"), F.col("fallback_title"))
    return F.when(_has_prefix(), F.get(F.col("title_nodes"), 1)).otherwise(plain)


def select_headlines(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply title choice and card rules; cards need ``site``, ``layout`` and the raw fields.

    * two-title cards use the fallback title when the first is null;
    * a prefixed card's title is the heading's second text node;
    * a prefix must be absent or an allowed term, compared whole, in any case;
    * blocked titles (any case), blocked links (exact), ad and promotion labels
      (any case) drop the card; null labels never drop it;
    * layouts that require it drop cards with a null (or empty) title or link.
    """
    terms = _rule_terms(rules)
    c = cards.join(terms, "site", "left")
    c = c.withColumn("article_title", card_title())
    allowed = (
        ~_has_prefix()
        | F.col("rule_allow_prefix").isNull()
        | (F.size("rule_allow_prefix") == 0)
        | _in("allow_prefix", F.lower("prefix"))
    )
    keep = (
        allowed
        & ~_in("block_title", F.lower("article_title"))
        & ~_in("block_url", F.col("article_url"))
        & ~_in("ad_label", F.lower("ad_label"))
        & ~_in("promotion_label", F.lower("promotion_label"))
    )
    both = F.col("article_title").isNotNull() & F.col("article_url").isNotNull()
    non_empty = both & (F.length("article_title") > 0) & (F.length("article_url") > 0)
    requires = {name: spec["require"] for name, spec in LAYOUTS.items()}
    required = F.lit(True)
    for layout, req in requires.items():
        if req == "non_null":
            required = required & ((F.col("layout") != layout) | both)
        elif req == "non_empty":
            required = required & ((F.col("layout") != layout) | non_empty)
        elif req == "title":
            required = required & ((F.col("layout") != layout) | F.col("article_title").isNotNull())
    return c.where(keep & required)
