"""Read and write WARC 1.1 archives of web pages. Output is byte-for-byte deterministic.

Each record is a separate gzip member, so a reader can seek to any record's offset.
"""

import base64
import datetime as dt
import hashlib
import string
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, max_by, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.llm import shards
from patronage.llm.arrays import MEGABYTE, column_to_numpy, iter_chunks
from patronage.llm.corpus import prepare_pages, scratch_tables, stored
from patronage.operators.columns import union_all
from patronage.operators.joins import lookup_join

# Pages have no capture timestamp, and using the current time would make the output non-deterministic.
UNKNOWN_TIME = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, refers_to_record string, page_id bigint, "
    "url string, payload_bytes bigint, payload_digest string, payload binary"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_INFLATE_BYTES = 8192


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
        )
        + compressor.flush()
    )


def _build_page_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return a page's payload digest and compressed record: a revisit if it has an ``original``, else a response."""
    page_id = page["page_id"]
    payload = page["payload"]
    original = page.get("original")
    digest, size = (
        (page["digest"], page["payload_bytes"])
        if original
        else (sha1_base32(payload), len(payload))
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(f"{date}/{page_id}/{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, page["url"]),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(f"{date}/{original['page_id']}/{digest}"),
            "WARC-Refers-To-Target-URI": _target_uri(**original),
            "WARC-Refers-To-Date": date,
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % size
    )
    return digest, _compress_record(headers, http_headers + _BLANK_LINE + payload)


def _to_warc_records(pages: DataFrame, date: str, shard_lookup: Callable) -> DataFrame:
    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "payload"):
            page_rows = batch.to_pylist()
            digests, members = zip(
                *(_build_page_record(page, date) for page in page_rows)
            )
            yield pa.record_batch(
                {
                    "shard": shard_lookup(column_to_numpy(batch, "page_id")),
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "payload_bytes": batch["payload_bytes"],
                    "digest": digests,
                    "is_revisit": [
                        page.get("original") is not None for page in page_rows
                    ],
                    "member": members,
                }
            )

    return pages.mapInArrow(
        convert_partition,
        "shard int, page_id bigint, url string, payload_bytes int, digest string, is_revisit boolean, member binary",
    )


def _find_revisits(responses: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages that duplicate the payload of a page with a higher id, with the highest as their ``original``."""
    eligible = responses.where(col("payload_bytes") >= min_bytes).select(
        "page_id", "url", "payload_bytes", "digest"
    )
    originals = (
        eligible.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    duplicates = lookup_join(eligible, originals, ["digest"], "inner").where(
        "page_id != original.page_id"
    )
    return duplicates.withColumn("payload", lit(b""))


def _serialise_shard(
    number: int, batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[bytes]:
    """Yield a shard's gzip members. A duplicate page arrives as a revisit, then a response; only the first is kept."""
    previous_page_id = None
    for batch in iter_chunks(batches, "member"):
        for page_id, member in zip(
            batch["page_id"].to_pylist(), batch["member"].to_pylist()
        ):
            if previous_page_id is None:
                headers = {
                    "WARC-Type": "warcinfo",
                    "WARC-Record-ID": _record_id(f"warcinfo/{sha1_base32(member)}"),
                    "WARC-Date": date,
                    "Content-Type": "application/warc-fields",
                }
                yield _compress_record(
                    headers,
                    b"software: patronage\r\nformat: WARC File Format 1.1\r\nshard: %d\r\n"
                    % number,
                )
            if page_id != previous_page_id:
                yield member
            previous_page_id = page_id


def write_warc(
    pages: DataFrame,
    folder: str,
    shard_bytes: int = 32 * MEGABYTE,
    min_revisit_bytes: int = 0,
    captured_at: dt.datetime = UNKNOWN_TIME,
) -> list[shards.Shard]:
    """Write one record per page (``page_id``, ``url``, ``html``) in id order; return the manifest entries.

    Files roll over at about ``shard_bytes`` compressed bytes; a page is never split across files. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a response and the
    rest as revisits. A first pass computes record sizes and discards the content, so payloads are shuffled only
    once, in compressed form.

    Null HTML becomes an empty payload. A page without a URL gets ``urn:page:ID``; whitespace and non-ASCII
    characters in URLs are percent-encoded. Rows with a null id are dropped, the rest are deduplicated by id, and
    empty input produces a manifest with no files.
    """
    spark = pages.sparkSession
    shards.require_no_committed_output(spark, folder)
    date = captured_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = prepare_pages(pages).select(
        "page_id",
        "url",
        octet_length("html").alias("payload_bytes"),
        col("html").cast("binary").alias("payload"),
    )
    with scratch_tables(spark) as scratch:

        def compute_record_sizes(df: DataFrame) -> DataFrame:
            records = _to_warc_records(df, date, shards.make_shard_lookup([]))
            return records.withColumn("size", octet_length("member")).drop("member")

        responses = scratch(compute_record_sizes(pages))
        revisits = scratch(_find_revisits(responses, min_revisit_bytes))
        all_sizes = union_all(responses, compute_record_sizes(revisits))
        sizes = scratch(
            all_sizes.groupBy("page_id").agg(max_by("size", "is_revisit").alias("size"))
        )
        plan = shards.plan_shards(sizes, "page_id", shard_bytes)
        records = _to_warc_records(
            union_all(pages, revisits), date, shards.make_shard_lookup(plan)
        )
        records = records.select("shard", "page_id", "is_revisit", "member")
        sort_keys = ["page_id", desc("is_revisit")]
        return shards.write_shards(
            records,
            sort_keys,
            plan,
            folder,
            "warc.gz",
            partial(_serialise_shard, date=date),
        )


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and decompressed content of each gzip member."""
    stream = pa.BufferedInputStream(file, MEGABYTE)
    offset = 0
    pending = b""
    while pending := pending or stream.read(_INFLATE_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        start = offset
        while not decompressor.eof:
            pending = pending or stream.read(_INFLATE_BYTES)
            if not pending:
                raise ValueError(f"the record at offset {start} is cut short")
            chunks.append(decompressor.decompress(pending))
            offset += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield start, b"".join(chunks)


def parse_record(record: bytes) -> dict:
    """Parse an uncompressed record into its fields. Raises ``ValueError`` on a block or payload digest mismatch."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    block = body[: int(headers["Content-Length"])]
    record_type = headers["WARC-Type"]
    payload = block.partition(_BLANK_LINE)[2] if record_type == "response" else None
    for name, content in (
        ("WARC-Block-Digest", block),
        ("WARC-Payload-Digest", payload),
    ):
        if content is not None and headers[name] != f"sha1:{sha1_base32(content)}":
            raise ValueError(
                f"record {headers['WARC-Record-ID']} does not match its {name}"
            )
    return {
        "record_type": record_type,
        "record_id": headers["WARC-Record-ID"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "page_id": int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        "url": headers.get("WARC-Target-URI"),
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": headers.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
        "payload": payload,
    }


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the page records in a folder and verify their digests. Revisit records have a null payload."""
    schema = (
        RECORD_SCHEMA if payloads else RECORD_SCHEMA.removesuffix(", payload binary")
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_shard(
        file: pa.NativeFile, shard: shards.Shard
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for offset, record in _iter_gzip_members(file):
            fields = parse_record(record)
            if fields["record_type"] != "warcinfo":
                rows.append(fields | {"file": shard["file"], "offset": offset})
                buffered_bytes += len(record)
            if buffered_bytes >= 8 * MEGABYTE:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return shards.read_shards(
        spark, folder, shards.read_manifest(spark, folder), parse_shard, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its original response, adding that page's id as ``refers_to``."""
    records = stored(records)
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    originals = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    ).join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    return union_all(
        responses,
        lookup_join(revisits.drop(*payload_columns), originals, ["refers_to_record"]),
    )
