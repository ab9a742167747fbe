"""Test WARC round trips, the on-disk format, and recovery from interrupted writes."""

import base64
import gzip
import hashlib
import re
import shutil
import zlib

import pytest

from patronage.llm import jobs, shards, warc
from tests.llm.samples import expected_texts_by_id, collect_by_key, make_pages_df, prose

# Synthetic pages; some contain text that mimics WARC syntax.
ROWS = [
    *(
        (page_id, f"http://example.com/{page_id}", f"<p>{prose(page_id, 150)}")
        for page_id in range(40)
        if page_id % 3
    ),
    *(
        (page_id, f"http://example.com/{page_id}", "<p>Not found é")
        for page_id in range(0, 40, 3)
    ),
    (-5, None, None),
    (50, "", ""),
    *[
        (
            51,
            "http://example.com/a b\r\nWARC-Type: é",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
        )
    ]
    * 2,
    (52, "http://example.com/long", prose(1, 100_000)),
    (None, "http://example.com/", "no id"),
]
PAYLOADS = {
    page_id: html.encode()
    for page_id, html in expected_texts_by_id(
        (page_id, html) for page_id, _, html in ROWS
    ).items()
}
SHARD_BYTES = 5000


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc")
    return folder, warc.write_warc(
        make_pages_df(spark, ROWS), str(folder), SHARD_BYTES, min_revisit_bytes=1
    )


def test_archive_index_on_edge_cases(spark, tmp_path):
    make_pages_df(spark, ROWS).write.parquet(str(tmp_path / "pages.parquet"))
    last_id_by_payload = {payload: page_id for page_id, payload in PAYLOADS.items()}
    result = collect_by_key(jobs.page_archive_index(spark, str(tmp_path)))
    assert result.keys() == PAYLOADS.keys()
    for page_id, payload in PAYLOADS.items():
        type_and_ref = (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        assert result[page_id][:5] == (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )


def test_payloads_round_trip_and_offsets_point_to_records(spark, archive):
    folder, _ = archive
    records = warc.resolve_revisits(warc.read_warc(spark, str(folder))).collect()
    assert {row.page_id: row.payload for row in records} == PAYLOADS
    assert {row.page_id for row in records if row.refers_to} == set(range(0, 39, 3))
    assert {row.url for row in records if row.page_id in (-5, 50)} == {
        "urn:page:-5",
        "urn:page:50",
    }
    for row in records:
        record = zlib.decompressobj(31).decompress(
            (folder / row.file).read_bytes()[row.offset :]
        )
        assert f"WARC-Record-ID: {row.record_id}\r\n".encode() in record


def test_shards_are_well_formed_ordered_and_near_target_size(archive):
    folder, manifest = archive
    page_ids = []
    for shard in manifest:
        content = (folder / shard["file"]).read_bytes()
        assert hashlib.sha256(content).hexdigest() == shard["sha256"]
        remaining = gzip.decompress(content)
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            assert (
                b"WARC-Block-Digest: sha1:"
                + base64.b32encode(hashlib.sha1(remaining[:length]).digest())
                in header
            )
            page_ids += map(int, re.findall(rb"\r\nWARC-Page-ID: (-?\d+)", header))
            remaining = remaining[length + 4 :]
    assert page_ids == list(PAYLOADS)
    assert len(manifest) > 4 and all(
        abs(shard["bytes"] - SHARD_BYTES) < 1300 for shard in manifest[:-1]
    )


def test_interrupted_write_is_unreadable_and_rerun_is_byte_identical(
    spark, archive, tmp_path, many_partitions
):
    folder, manifest = archive
    shutil.copy(folder / manifest[0]["file"], tmp_path)
    (tmp_path / "_draft-of-a-lost-task").write_bytes(b"half a file")
    with pytest.raises(FileNotFoundError):
        warc.read_warc(spark, str(tmp_path))
    assert (
        warc.write_warc(
            make_pages_df(spark, ROWS[::-1]).repartition(5),
            str(tmp_path),
            SHARD_BYTES,
            1,
        )
        == manifest
    )
    assert shards.read_manifest(spark, str(tmp_path)) == manifest
    assert [path.name for path in tmp_path.glob("_draft*")] == ["_draft-of-a-lost-task"]


def test_rejects_corrupt_record(archive):
    folder, manifest = archive
    record = zlib.decompressobj(31).decompress(
        (folder / manifest[0]["file"]).read_bytes()
    )
    # Simulate corruption by altering the record's content.
    with pytest.raises(ValueError, match="Block-Digest"):
        warc.parse_record(record.replace(b"software", b"hardware"))


def test_empty_table(spark, tmp_path):
    assert warc.write_warc(make_pages_df(spark, []), str(tmp_path)) == []
    assert warc.resolve_revisits(warc.read_warc(spark, str(tmp_path))).collect() == []
