"""Derive metadata and plain-text records from web-archive responses."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Content that is never shown, each up to its end or the end of the page.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I
)
_TITLE = re.compile(r"<title\b[^<>]*>(.*?)(?:</title|\Z)", re.S | re.I)
_HEAD = re.compile(r"<head\b.*?(?:</head\s*>|(?=<body\b)|\Z)", re.S | re.I)
_BREAK = re.compile(
    r"</?(?:p|br|div|li|ul|ol|h[1-6]|tr|td|th|table|article|section|nav|header|footer|blockquote|pre)\b[^<>]*>",
    re.I,
)
_TAG = re.compile(r"</?[a-z!?][^<>]*>", re.I)
_LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*[\"']?([^\"'\s<>]+)", re.I)
_LANGUAGE = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)

# Header fields that describe the capture and hold for what is derived from it.
CARRIED = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID")


def plain_text(page: str) -> str:
    """The visible text of a page, one line per block, white space squeezed."""
    page = _BREAK.sub("\n", _HEAD.sub("", _HIDDEN.sub(" ", page), count=1))
    lines = html.unescape(_TAG.sub("", page)).split("\n")
    return "\n".join(filter(None, (" ".join(line.split()) for line in lines)))


def page_fields(page: str) -> str:
    """Title, language and links of a page as lines of ``name: value``."""
    shown = _HIDDEN.sub(" ", page)
    fields = [("title", m) for m in _TITLE.findall(shown)[:1]]
    fields += [("language", m) for m in _LANGUAGE.findall(shown)[:1]]
    fields += [("outlink", m) for m in _LINK.findall(shown)]
    return "".join(f"{k}: {' '.join(html.unescape(v).split())}\r\n" for k, v in fields)


def _field(headers: str, name: str) -> Column:
    """The value of a header field; the case of its name doesn't matter."""
    same = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name.lower())
    return F.get(same, 0)["value"]


def _record_id(kind: str) -> Column:
    """A repeatable id: a name-based UUID of the source id and the kind of record."""
    digest = F.sha1(F.concat_ws(" ", F.lit(kind), _field("source", "WARC-Record-ID"), F.col("source_block")))
    parts = [F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(
        F.lit("<urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-5"), parts[2],
        F.lit("-a"), parts[3], F.lit("-"), parts[4], F.lit(">"),
    )


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    Takes ``responses (headers map<string,string>, block string)``, where
    ``block`` is the HTTP header, an empty line and the page, and returns
    ``warc_type, headers, block``.  Both records name the response in
    ``WARC-Refers-To`` and its digests in ``WARC-Refers-To-*``, carry over the
    fields of the capture, and have a digest of their own block.  The metadata
    record also holds the response's HTTP header and its other fields.  A null
    block is an empty page; null or missing fields are left out.  Repeated
    responses give repeated records with the same ids.  Records of another
    ``WARC-Type``, such as requests and revisits, have no page and give nothing.
    The names of header fields may be in any case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made: tuple[list, list, list] = ([], [], [])
            for block in batch.column(1).to_pylist():
                http, _, page = (block or "").partition("\r\n\r\n")
                made[0].append(http)
                made[1].append(page_fields(page))
                made[2].append(plain_text(page))
            columns = [batch.column(0), batch.column(2), *(pa.array(m, pa.string()) for m in made)]
            yield pa.RecordBatch.from_arrays(
                columns, ["source", "source_block", "http", "metadata", "conversion"]
            )

    headers = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    parsed = responses.select(
        F.map_filter(headers, lambda k, v: v.isNotNull()).alias("headers"),
        "block",
        F.sha1(F.coalesce("block", F.lit(""))).alias("digest"),
    )
    kind_of_record = F.lower(F.coalesce(_field("headers", "WARC-Type"), F.lit("response")))
    parsed = parsed.where(kind_of_record == "response").mapInArrow(
        run,
        "source map<string,string>, source_block string, http string, metadata string, conversion string",
    )
    source = F.col("source")
    named = F.create_map(*[part for name in CARRIED for part in (F.lit(name), _field("source", name))])
    carried = F.map_filter(named, lambda k, v: v.isNotNull())
    other = F.map_filter(source, lambda k, v: ~F.lower(k).isin(*map(str.lower, CARRIED)))
    details = F.concat(
        F.array_join(
            F.transform(F.map_entries(other), lambda e: F.concat(F.lit("source-"), e["key"], F.lit(": "), e["value"], F.lit("\r\n"))),
            "",
        ),
        F.when(F.col("http") != "", F.concat(F.lit("http-header: "), F.regexp_replace("http", "\r\n", "\r\n "), F.lit("\r\n"))).otherwise(""),
        F.col("metadata"),
    )

    def record(kind: str, content_type: str, block: Column) -> Column:
        own = F.create_map(
            F.lit("WARC-Type"), F.lit(kind),
            F.lit("WARC-Record-ID"), _record_id(kind),
            F.lit("WARC-Refers-To"), _field("source", "WARC-Record-ID"),
            F.lit("WARC-Refers-To-Payload-Digest"), _field("source", "WARC-Payload-Digest"),
            F.lit("WARC-Refers-To-Block-Digest"), F.concat(F.lit("sha1:"), F.col("source_block")),
            F.lit("WARC-Block-Digest"), F.concat(F.lit("sha1:"), F.sha1(block)),
            F.lit("Content-Type"), F.lit(content_type),
            F.lit("Content-Length"), F.octet_length(block).cast("string"),
        )
        kept = F.map_filter(own, lambda k, v: v.isNotNull())
        return F.struct(F.lit(kind).alias("warc_type"), F.map_concat(kept, carried).alias("headers"), block.alias("block"))

    records = F.array(
        record("metadata", "application/warc-fields", details),
        record("conversion", "text/plain", F.col("conversion")),
    )
    return parsed.select(F.inline(records))
