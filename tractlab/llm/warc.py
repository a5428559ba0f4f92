"""WARC archives: writing pages as records, and reading records back.

An archive is a series of gzip members, one per record. Spark's text writer
stores the members, so a failed or repeated task leaves no partial file; an
empty gzip member stands between records where that writer needs a separator,
which any gzip reader passes over.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlab.llm.storage import materialise

_BREAK = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SEPARATOR = gzip.compress(b"", mtime=0)
_READ_BYTES = 1 << 16
#: Payload bytes of an archive, for pages of average size.
ARCHIVE_BYTES = 1 << 28
_URL_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))

RECORD_FIELDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, verified boolean, payload binary"
)


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(key: str | None, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """One record as a gzip member; a revisit of record ``first`` unless null.

    A revisit holds the HTTP header alone, whose Content-Length and the payload
    digest still describe the whole payload.
    """
    header = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = header + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{key or ''}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=_URL_CHARACTERS)
    if first is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(wbits=31)
    whole = b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + _BREAK
    return packer.compress(whole) + packer.flush()


class Record(NamedTuple):
    """A record's header fields, by lower-case name, and its block."""

    fields: dict[str, str]
    block: bytes


def _members(archive: bytes) -> Iterator[Iterator[bytes]]:
    """The decompressed pieces of each gzip member in turn."""
    view, at = memoryview(archive), 0

    def pieces(unpacker) -> Iterator[bytes]:
        nonlocal at
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            given = view[at : at + _READ_BYTES]
            yield unpacker.decompress(given)
            at += len(given) - len(unpacker.unused_data)

    while at < len(view):
        member = pieces(zlib.decompressobj(wbits=31))
        yield member
        for _ in member:
            pass


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    named = (line.partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in named}


def read_records(archive: bytes) -> Iterator[Record]:
    """The records of an archive in order, unpacked one at a time.

    The block is as long as the record's Content-Length says. An archive that
    breaks off, or a record that isn't followed by two line ends, is an error.
    """
    for member in _members(archive):
        held = bytearray()
        for piece in member:
            held += piece
            if _BREAK in held:
                break
        else:
            if held:
                raise ValueError("a record without a complete header")
            continue
        head, _, rest = bytes(held).partition(_BREAK)
        fields = _fields(head)
        size = int(fields["content-length"])
        body = bytearray(rest)
        for piece in member:
            body += piece
        if len(body) != size + len(_BREAK) or not body.endswith(_BREAK):
            raise ValueError(f"record {fields.get('warc-record-id')}: wrong content length")
        yield Record(fields, bytes(body[:size]))


def _verified(fields: dict[str, str], found: dict[str, bytes]) -> bool | None:
    """Whether the data have the SHA-1 digests that the header names; None if it names none."""
    checks = []
    for name, data in found.items():
        method, _, value = fields.get(name, "").partition(":")
        if method.lower() == "sha1":
            checks.append(value.upper() == digest(data))
    return all(checks) if checks else None


def _described(found: Record, with_payload: bool) -> tuple:
    """The row of `RECORD_FIELDS` for a record of any type."""
    fields = found.fields
    revisit = fields["warc-type"] == "revisit"
    size = None
    payload = found.block
    if fields.get("content-type", "").lower().startswith("application/http"):
        head, _, payload = found.block.partition(_BREAK)
        length = _fields(head).get("content-length", "")
        size = int(length) if length.isdecimal() else None
    data = {"warc-block-digest": found.block}
    if not revisit:
        data["warc-payload-digest"] = payload
        size = len(payload)
    return (
        fields["warc-record-id"].strip("<>"),
        fields["warc-type"],
        fields.get("warc-target-uri"),
        fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        fields["warc-payload-digest"].partition(":")[2] if "warc-payload-digest" in fields else None,
        size,
        _verified(fields, data),
        payload if with_payload and not revisit else None,
    )


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    records_per_file: int = 5_000,
) -> None:
    """Write one record per row into archives under the new folder ``path``.

    An archive has at most ``records_per_file`` records, and fewer if pages are so
    large on average that it would exceed `ARCHIVE_BYTES`.

    Of rows with equal payloads of at least ``min_revisit_bytes``, that with
    the smallest key is a response and the others are revisits of it.

    - A null ``html`` is an empty payload; a null ``url`` leaves the target out.
    - A row with a null key never is the one referred to.
    - If the row with the smallest key is repeated, each is a response.
    - Other columns are ignored; an empty table writes no record.
    """
    rows = pages.select(
        F.col(key).alias("key"),
        F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    repeated = materialise(
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("key").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("sha1", "first"),
        "repeated-payloads",
    )
    mean = rows.agg(F.avg(F.octet_length("payload"))).first()[0] or 0
    records_per_file = max(1, min(records_per_file, int(ARCHIVE_BYTES / (mean + 1))))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def packed(
        keys: pd.Series, urls: pd.Series, payloads: pd.Series, firsts: pd.Series
    ) -> pd.Series:
        rows = zip(keys, urls, payloads, firsts, strict=True)
        return pd.Series([record(k, u, p, f, date) for k, u, p, f in rows], dtype=object)

    first = F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first"))
    member = F.pandas_udf(packed, "binary")(
        F.col("key").cast("string"), "url", "payload", first.cast("string")
    )
    (
        rows.join(repeated, "sha1", "left")
        .select(member.cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", _SEPARATOR.decode("latin-1"))
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def read_archives(spark: SparkSession, path: str, *, with_payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``, as `RECORD_FIELDS`.

    Archives made elsewhere may hold records of any type. ``payload`` is what
    follows an HTTP header, or the whole block of other records, and null for
    revisits. ``payload_bytes`` is its length; for revisits it is the length that
    their HTTP header names, null without one. ``verified`` tells whether SHA-1
    digests fit the data, null if the record has none.

    A task holds one packed archive at a time, of 2 GB at most, and unpacks it
    record by record.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for found in read_records(archive):
                    rows.append(_described(found, with_payload))
                    held += len(found.block)
                    if held > 1 << 24 or len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(
        records, RECORD_FIELDS
    )
