"""Derivatives of web archives: linked metadata and plain-text records.

Each response record gives a ``metadata`` record (the source's own headers, its
page title and outgoing links, as JSON) and a ``conversion`` record (the page's
text). Both name the response in WARC-Refers-To and keep its address and date;
the metadata also keeps the digests of the response, so that a derivative can be
checked against its source.

Records are written with Spark's text writer and so end up in any store that
Spark can write; a file is a plain sequence of WARC records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = "record_type string, record_id string, refers_to string, target_uri string, warc_date string, content_type string, block_digest string, content_length long, block string, payload_digest string"
#: Records of a written file. A file is read whole, so files must stay small however long the archive is.
FILE_RECORDS = 2000
#: Bytes of blocks that are handed back to Spark at once.
SLICE = 16 << 20
_HIDDEN = {"script", "style", "noscript", "template", "svg"}
_BREAKS = {"p", "div", "br", "li", "ul", "ol", "tr", "table", "section", "article", "nav", "header", "footer", "title", *(f"h{k}" for k in range(1, 7))}


class _Page(HTMLParser):
    """Collects the visible text, the title and the links of a page, however badly it is marked up."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.text, self.title, self.links, self.hidden, self.in_title = [], [], [], None, False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden is None and tag in _HIDDEN:
            self.hidden = tag
        self.in_title = tag == "title"
        if tag in _BREAKS:
            self.text.append("\n")
        if tag == "a":
            self.links += [value for name, value in attrs if name == "href" and value]

    def handle_endtag(self, tag: str) -> None:
        self.hidden = None if tag == self.hidden else self.hidden
        self.in_title = self.in_title and tag != "title"
        if tag in _BREAKS:
            self.text.append("\n")

    def handle_data(self, data: str) -> None:
        if self.hidden is None:
            # Line ends within the markup are mere white space.
            (self.title if self.in_title else self.text).append(data.replace("\n", " ").replace("\r", " "))

    def plain(self) -> str:
        lines = (" ".join(line.split()) for line in "".join(self.text).split("\n"))
        return "\n".join(line for line in lines if line)


def digest(block: str) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block.encode("utf-8", "replace")).digest()).decode()


def _derive(record_id: str, uri: str, date: str, headers: str, body: str, block_digest: str, payload_digest: str) -> list[tuple]:
    page = _Page(body)
    source = {
        "WARC-Record-ID": record_id, "HTTP-Headers": headers,
        "WARC-Payload-Digest": payload_digest or digest(body), "WARC-Block-Digest": block_digest or digest(f"{headers}\r\n\r\n{body}"),
    }
    metadata = json.dumps({"source": source, "title": "".join(page.title).strip(), "links": page.links}, ensure_ascii=False)
    out = []
    for kind, content_type, block in (("metadata", "application/json", metadata), ("conversion", "text/plain", page.plain())):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>"
        out.append((kind, own, record_id, uri, date, content_type, digest(block), len(block.encode("utf-8", "replace")), block, ""))
    return out


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses(record_id, target_uri, warc_date, http_headers, body)``.

    Ids of the new records follow from the source's id, so a rerun gives the same
    ones. Digests that the archive gave, in ``block_digest`` and ``payload_digest``, are
    passed on unchanged; without these columns, or where they are empty, they are
    taken from the text. Rows with a null record_id are left out, as nothing could refer to them;
    other nulls count as empty. Repeated rows give repeated records. Further columns
    are not read.
    """
    columns = ["record_id", "target_uri", "warc_date", "http_headers", "body"]
    given = [F.col(c) if c in responses.columns else F.lit("").alias(c) for c in ("block_digest", "payload_digest")]
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([r for row in batch.itertuples(index=False) for r in _derive(*row)], columns=names)

    return responses.select(*columns, *given).where("record_id IS NOT NULL").fillna("").mapInPandas(rows, RECORDS)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as WARC 1.1 files of up to ``FILE_RECORDS`` records below ``path``, which must not exist."""
    header = lambda name, column: F.when(F.col(column) != "", F.concat(F.lit(f"{name}: "), F.regexp_replace(column, "[\r\n]+", " "), F.lit("\r\n"))).otherwise("")
    fields = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri", "WARC-Date": "warc_date", "Content-Type": "content_type", "WARC-Block-Digest": "block_digest", "WARC-Payload-Digest": "payload_digest"}
    length = F.octet_length(F.col("block"))
    # The writer ends each row with a line feed, the last byte of the two line ends after a record.
    record = F.concat(F.lit("WARC/1.1\r\n"), *[header(*x) for x in fields.items()], F.lit("Content-Length: "), length.cast("string"), F.lit("\r\n\r\n"), "block", F.lit("\r\n\r"))
    records.select(record.alias("value")).write.option("maxRecordsPerFile", FILE_RECORDS).option("lineSep", "\n").text(path)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record in a file, which may be compressed as a whole or record by record."""
    if content.startswith(b"\x1f\x8b"):
        content = gzip.decompress(content)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, content[end + 4 : at]


def _decoded(block: bytes, record_type: str) -> str:
    """Responses by the character set that the headers or the page itself name near the start; all else is UTF-8."""
    named = record_type == "response" and re.search(rb"(?i)charset\s*=\s*[\"']?([\w.:-]+)", block[:4096])
    try:
        return block.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return block.decode("utf-8", "replace")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, gzipped or not, with the columns that ``derive_records`` returns.

    A file is read by one task, so archives should consist of files of moderate
    size, as crawlers write them.
    """
    keys = ["warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri", "warc-date", "content-type", "warc-block-digest"]
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                found, size = [], 0
                for headers, block in parse_warc(content):
                    found.append((*(headers.get(k, "") for k in keys), len(block), _decoded(block, headers.get("warc-type", "")), headers.get("warc-payload-digest", "")))
                    size += len(block)
                    if size >= SLICE:
                        yield pd.DataFrame(found, columns=names)
                        found, size = [], 0
                yield pd.DataFrame(found, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(rows, RECORDS)


def http_responses(records: DataFrame) -> DataFrame:
    """The input of ``derive_records`` from archived records: responses split into HTTP headers and body."""
    parts = F.split("block", "\r\n\r\n", 2)
    return records.where("record_type = 'response'").select("record_id", "target_uri", "warc_date", F.get(parts, F.lit(0)).alias("http_headers"), F.coalesce(F.get(parts, F.lit(1)), F.lit("")).alias("body"), "block_digest", "payload_digest")
