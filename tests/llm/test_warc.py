"""Tests for WARC reading and writing. The archives are synthetic, some deliberately corrupt."""

import gzip
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.made_up import generate_text
from tests.support import read_tree, rows, write_tree
from vitrine.llm.warc.reader import read_archives, resolve_revisits
from vitrine.llm.warc.writer import write_archives


def plain(block):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n" % len(
        block
    )
    return header + block + b"\r\n\r\n"


def stored(block):
    """Build a WARC record as an uncompressed gzip member, so the block's bytes appear verbatim."""
    return gzip.compress(plain(block), compresslevel=0)


def test_archives_inside_payloads_are_not_read_as_records(spark, tmp_path):
    archives = {"empty.warc": b"", "notes.txt": b"no archive"}
    expected = []
    for file_key, make_record in (("a.warc", plain), ("deep/b.warc.gz", stored)):
        nested_archive = b"".join(make_record(b"inner %d" % n) for n in range(12))
        # This nested record ends exactly where its enclosing record does, so parsing from it
        # continues into valid records without an error.
        aligned_record = make_record(b"tail")[:-4]
        blocks = [
            b"",
            nested_archive,
            b"WARC/1.0\r\n" * 50,
            aligned_record,
            bytes(range(256)) * 4,
            nested_archive,
            b"end",
        ]
        archives[file_key] = b"".join(map(make_record, blocks))
        expected += [(file_key, block) for block in blocks]
    archive_dir = write_tree(tmp_path, archives)
    for split_bytes in (97, 2**20):
        actual = rows(
            read_archives(spark, archive_dir, split_bytes),
            "file_key",
            "offset",
            "payload",
        )
        assert [(file_key, payload) for file_key, _, payload in actual] == expected


def test_reads_archive_compressed_as_single_gzip_member(spark, tmp_path):
    archive_dir = write_tree(
        tmp_path, {"a.warc.gz": gzip.compress(plain(b"1") + plain(b"2"))}
    )
    assert rows(read_archives(spark, archive_dir), "payload") == [b"1", b"2"]


def test_corrupt_record_raises_if_strict_and_otherwise_skips_rest_of_file(
    spark, tmp_path
):
    first_record = plain(b"first")
    archive_dir = write_tree(
        tmp_path, {"a.warc": first_record + b"junk" * 30 + plain(b"unreachable")}
    )
    with pytest.raises(
        PythonException,
        match=f"a.warc has no valid record at offset {len(first_record)}",
    ):
        read_archives(spark, archive_dir, split_bytes=len(first_record)).collect()
    assert rows(read_archives(spark, archive_dir, strict=False), "payload") == [
        b"first"
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_and_payloads_are_deduplicated(
    spark, table, tmp_path, compress
):
    duplicate_html = f"<p>{generate_text('hot')} é</p>\r\n\r\n{plain(b'fake').decode()}"
    pages = [
        (n, f"http://a.example/{n}", generate_text(n) if n % 3 else duplicate_html)
        for n in range(60)
    ]
    conflicting_cols = dict.fromkeys(["payload", "digest", "record_id"], lit(1))
    captured_at = datetime(2024, 1, 7, tzinfo=UTC)
    input_df = table("pages", pages).withColumns(conflicting_cols)
    manifest_df = write_archives(
        input_df, str(tmp_path), compress=compress, captured_at=captured_at
    )

    files = read_tree(tmp_path)
    assert rows(manifest_df) == sorted(
        (file_key, len(body)) for file_key, body in files.items()
    )
    content = b"".join(map(gzip.decompress if compress else bytes, files.values()))
    assert content.count(duplicate_html.encode()) == 1
    assert content.count(b"WARC-Date: 2024-01-07T00:00:00Z\r\n") == 60

    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path), 9_000), ["payload"]
    )
    restored_df = records_df.selectExpr(
        "page_id", "url", "string(coalesce(original.payload, payload))"
    )
    assert rows(restored_df) == pages
    with pytest.raises(FileExistsError):
        write_archives(input_df, str(tmp_path))
