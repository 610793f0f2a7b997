import xml.etree.ElementTree as ET

import pyarrow as pa
import pytest

from tidings.operators.extract import LAYOUTS, _parse_batches, extract_cards, page_cards, parse_html, select_field, select_headlines

# Minimal pages laid out like each site layout; not copies of real sites.
WRAP = {
    "two_title_card": '<div id="main"><div><main><section>{}</section></main></div></div>',
    "article_block": "{}",
    "prefixed_link": '<div id="site-body"><main><div></div><div><div><section>{}</section></div></div></main></div>',
    "list_item": "<ul>{}</ul>",
    "labelled_card": "<main><div><div></div><div><div><div><div><div>{}</div></div></div></div></div></div></main>",
    "positional_card": '<div id="Page"><div></div><div></div><div></div><div><div></div><div></div><div><div><div><div>{}</div></div></div></div></div></div>',
    "title_attribute": '<div id="innehall"><div><section><ul>{}</ul></section></div></div>',
}
CARD = {
    "two_title_card": '<div><a href="/a/1"><div><div></div><div><h2>T</h2></div></div></a></div>',
    "article_block": '<article><div><div><a href="/a/1"><div><h2>T</h2></div></a></div></div></article>',
    "prefixed_link": '<a href="/a/1"><div><div><h2>T</h2></div></div></a>',
    "list_item": '<li class="list-page__item"><a href="/a/1"><div><h2>T</h2></div></a></li>',
    "labelled_card": '<div><div><div></div><div><article><div><a href="/a/1"><div><div><h2>T</h2></div></div></a></div></article></div></div></div>',
    "positional_card": '<div><a href="/a/1"><h2>T</h2></a></div>',
    "title_attribute": '<li><article><a href="/a/1" title="T"></a></article></li>',
}


def page(layout, cards):
    return "<html><body>" + WRAP[layout].format("".join(cards)) + "</body></html>"


@pytest.mark.parametrize("layout", sorted(CARD))
def test_each_layout_finds_title_and_link(layout):
    cards = page_cards(page(layout, [CARD[layout], CARD[layout]]), layout)
    assert len(cards) == 2
    assert cards[0]["title"] == "T" and cards[0]["article_url"] == "/a/1"


def test_fallback_title_position():
    card = '<div><a href="/a/1"><div><div><h2>T</h2></div></div></a></div>'
    got = page_cards(page("two_title_card", [card]), "two_title_card")[0]
    assert got["title"] is None and got["fallback_title"] == "T"


def test_prefix_and_text_nodes():
    card = '<a href="/a/1"><div><div><h2><span>Ledare:</span> T</h2></div></div></a>'
    got = page_cards(page("prefixed_link", [card]), "prefixed_link")[0]
    assert got["prefix"] == "Ledare:"
    assert got["title_nodes"] == ["Ledare:", " T"]


def test_messy_markup_is_tolerated():
    html = (
        "<html><head><script>var x='</p>';</script></head><body><ul>"
        '<li class="list-page__item"><a href="/a/1"><div><h2>R&auml;ntan &#246; &amp; co</h2></div></a>'
        '<li class="list-page__item"><a href="/a/2"><div><h2>Two<br>lines</h2></div></a>'
        '<li class="list-page__item"><a href="/a/3"><div><h2>Cut'
    )
    cards = page_cards(html, "list_item")
    assert [c["article_url"] for c in cards] == ["/a/1", "/a/2", "/a/3"]
    assert cards[0]["title"] == "Räntan ö & co"
    assert cards[1]["title"] == "Two"


RULES = [
    ("p", "allow_prefix", "ledare:"),
    ("p", "allow_prefix", "debatt."),
    ("p", "block_title", "till minne"),
    ("p", "block_url", "/dagens-namn/"),
    ("l", "ad_label", "annons"),
    ("l", "promotion_label", "erbjudande"),
    ("l", "promotion_label", "nyhetsflödet mer"),
]
CARD_COLS = (
    "site string, layout string, card int, title string, fallback_title string, prefix string, "
    "title_nodes array<string>, ad_label string, promotion_label string, article_url string"
)


def kept(spark, rows):
    cards = spark.createDataFrame(rows, CARD_COLS)
    rules = spark.createDataFrame(RULES, "site string, rule string, term string")
    return sorted(r.card for r in select_headlines(cards, rules).collect())


def test_two_title_rules(spark):
    rows = [
        ("a", "two_title_card", 1, "T", None, None, None, None, None, ""),
        ("a", "two_title_card", 2, None, "F", None, None, None, None, "/x"),
        ("a", "two_title_card", 3, None, None, None, None, None, None, "/x"),
        ("a", "two_title_card", 4, "T", None, None, None, None, None, None),
    ]
    assert kept(spark, rows) == [1, 2]


def test_title_attribute_rules(spark):
    rows = [
        ("s", "title_attribute", 1, " ", None, None, None, None, None, "/x"),
        ("s", "title_attribute", 2, "", None, None, None, None, None, "/x"),
        ("s", "title_attribute", 3, "T", None, None, None, None, None, ""),
        ("s", "title_attribute", 4, None, None, None, None, None, None, "/x"),
    ]
    assert kept(spark, rows) == [1]


def test_prefix_and_block_rules(spark):
    def card(i, prefix, nodes, title="T", url="/x"):
        return ("p", "prefixed_link", i, title, None, prefix, nodes, None, None, url)

    rows = [
        card(1, None, ["T"]),
        card(2, "", ["T"]),
        card(3, "Ledare:", ["Ledare:", " T"]),
        card(4, "Debatt.", ["Debatt.", " T"]),
        card(5, "Kultur:", ["Kultur:", " T"]),
        card(6, "Ledare: ", ["Ledare: ", " T"]),
        card(7, None, ["TILL MINNE"], title="TILL MINNE"),
        card(8, None, [" Till minne"], title=" Till minne"),
        card(9, None, ["T"], url="/dagens-namn/"),
        card(10, None, ["T"], url="/Dagens-namn/"),
        card(11, "Ledare:", ["Ledare:"]),
    ]
    assert kept(spark, rows) == [1, 2, 3, 4, 8, 10]


def test_label_rules(spark):
    def card(i, ad, promo):
        return ("l", "labelled_card", i, "T", None, None, None, ad, promo, "/x")

    rows = [card(1, None, None), card(2, "Annonser", "Nyhetsflödet"), card(3, "Annons", None), card(4, None, "Erbjudande"), card(5, None, "Nyhetsflödet Mer")]
    assert kept(spark, rows) == [1, 2]


def test_extract_cards_job(spark):
    pages = spark.createDataFrame(
        [(1, "list_item", page("list_item", [CARD["list_item"]] * 3)), (2, "list_item", None)],
        "page_id long, layout string, html string",
    )
    cards = extract_cards(pages).collect()
    assert len(cards) == 3 and {c.page_id for c in cards} == {1}


def test_stored_pages_yield_headlines(spark, data_root):
    from pyspark.sql import functions as F

    from tidings.plans.crawl import extract_headlines

    h = extract_headlines(spark, f"{data_root}/sf0.01")
    per_site = {r.site: r.n for r in h.groupBy("site").agg(F.count("*").alias("n")).collect()}
    assert len(per_site) == 8 and min(per_site.values()) > 0
    assert h.where(F.lower("ad_label") == "annons").count() == 0
    assert h.groupBy("page_id", "card").count().where("count > 1").count() == 0



def test_crawl_records_are_consistent(spark, data_root):
    from pyspark.sql import functions as F

    from tidings.functions.keys import word_id
    from tidings.plans.crawl import build_articles, build_occurrences, crawl_records, extract_headlines

    base = f"{data_root}/odd"
    arts = build_articles(spark, base)
    assert arts.count() == extract_headlines(spark, base).count()
    occ = build_occurrences(spark, base)
    words = crawl_records(spark, base)["words"]
    assert occ.count() == words.count()
    assert words.where(F.col("word_id") != word_id("word_text")).count() == 0
    assert occ.join(arts.select("article_id").distinct(), "article_id", "left_anti").count() == 0


def test_prefix_and_title_in_separate_headings():
    layout, spec = next((n, s) for n, s in LAYOUTS.items() if "title_nodes" in s)
    card = ET.fromstring("<a><h2>Ledare:</h2><h2>A title</h2></a>")
    assert select_field(card, (".//h2", "texts")) == ["Ledare:", "A title"]
    assert spec["title_nodes"][1] == "texts", layout


def test_matches_come_in_document_order():
    """A match inside an earlier sibling comes before a later, less deeply nested one."""
    card = parse_html("<div><div><div><h2>first</h2></div><h2>second</h2></div></div>")
    assert select_field(card, (".//div/div/h2", "text")) == "first"


def test_pages_are_parsed_a_few_at_a_time():
    """120 made-up pages with one card each."""
    html = '<li class="list-page__item"><a href="/x"><div><h2>T</h2></div></a></li>'
    pages = pa.RecordBatch.from_pylist([{"page_id": k, "layout": "list_item", "html": html} for k in range(120)])
    parsed = list(_parse_batches(iter([pages])))
    assert [b.num_rows for b in parsed] == [50, 50, 20]
    assert [k for b in parsed for k in b["page_id"].to_pylist()] == list(range(120))
