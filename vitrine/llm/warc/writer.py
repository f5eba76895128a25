"""Write pages as WARC 1.1 records, deduplicating payloads with revisit records."""

import gzip
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    when,
)

from vitrine.filesystems import SharedPath
from vitrine.llm.batches import Batches, as_objects, slice_by_bytes, sanitize_text
from vitrine.operators.joins import lookup_join
from vitrine.scratch import stage
from vitrine.sinks.files import FileWriter

PAGE_ID_FIELD = "WARC-Page-ID"
# The WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 1


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record per row of `page_id`, `url` and `html`; return `file_key` and `size_bytes`.

    Among pages sharing a payload of at least `min_revisit_bytes`, the lowest id is written as a
    response and the rest as revisits. Rows tied for the lowest id are all responses, and null ids
    sort last. Null HTML becomes an empty payload, a null URL becomes `about:blank`, and tabs and
    line breaks in URLs are percent-encoded. Other columns are ignored. Empty input writes no files.

    Each task writes one file atomically; a retried task overwrites it.

    Raises:
        FileExistsError: the folder already contains archives from an earlier write.
    """
    spark = pages.sparkSession
    if SharedPath(spark, f"{folder}/pages-*.warc*").matches():
        raise FileExistsError(f"{folder} already holds archives")
    payload = sanitize_text("html").cast("binary")
    df = pages.select(
        "page_id", _sanitize_url("url").alias("url"), payload.alias("payload")
    )
    df = df.withColumn("digest", sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )
    revisits = _find_revisits(df.filter(length("payload") >= min_revisit_bytes))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = df.join(revisits, "record_id", "left").select(
        _serialize_record(date).alias("record")
    )
    write_partition = partial(_write_file, SharedPath(spark, folder).uri, compress)
    return stage(
        records.mapInArrow(write_partition, "file_key string, size_bytes bigint")
    )


def _find_revisits(df: DataFrame) -> DataFrame:
    """Return each revisit's `record_id`, with the id of its original response as `refers_to_id`."""
    digests = stage(df.select("digest", "page_id", "record_id"))
    first = F.min(when(isnotnull("page_id"), struct("page_id", "record_id")))
    digest_stats = digests.groupBy("digest").agg(
        first.alias("first"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        digests,
        digest_stats.filter("copies > 1"),
        ["digest"],
        "inner",
        spread_by=["record_id"],
    )
    revisits = duplicates.filter("NOT page_id <=> first.page_id")
    return stage(
        revisits.selectExpr("record_id", "first.record_id AS refers_to_id").distinct()
    )


def _sanitize_url(url: str) -> Column:
    """Percent-encode tabs and line breaks in a URL to prevent header injection."""
    sanitized = coalesce(make_valid_utf8(url), lit("about:blank"))
    for char in "\t\n\r":
        sanitized = replace(sanitized, lit(char), lit(f"%{ord(char):02X}"))
    return sanitized


def _record_id() -> Column:
    """Derive a deterministic UUID from the page, stable across recomputation and task retries."""
    page_hash = md5(to_json(struct("page_id", "url", "digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(page_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _serialize_record(date: str) -> Column:
    is_revisit = isnotnull("refers_to_id")
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    block = concat(_format_header("HTTP/1.1 200 OK", http_fields), body)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("refers_to_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block),
    }
    return concat(_format_header("WARC/1.1", warc_fields), block, lit(b"\r\n\r\n"))


def _format_header(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a header as the start line, one line per non-null field, and a blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _write_file(root: str, compress: bool, batches: Batches) -> Batches:
    columns = (batch["record"] for batch in batches)
    chunks = (
        as_objects(column[chunk])
        for column in columns
        for chunk in slice_by_bytes(column)
    )
    records = chain.from_iterable(chunks)
    if compress:
        records = (gzip.compress(record, GZIP_LEVEL, mtime=0) for record in records)
    if first_record := next(records, None):
        key = f"pages-{TaskContext.get().partitionId():06}.warc{'.gz' * compress}"
        size = FileWriter(root).publish(key, chain([first_record], records))
        yield pa.record_batch({"file_key": [key], "size_bytes": [size]})
