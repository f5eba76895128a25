"""Read archives in parallel splits by verifying the chain of record boundaries.

Within a split, a record is indistinguishable from a false match inside a payload, such as a nested
archive. However, each record gives the offset of the next, and the first starts at offset 0. Each
split therefore links its candidates to their successors, pointer jumping finds those reachable from
offset 0, and only those are read. Jumps within a split are resolved in its task, so the number of
Spark passes is logarithmic in the number of splits per file.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    decode,
    explode,
    instr,
    lit,
    nullif,
    regexp_extract,
    sequence,
    struct,
    substr,
    when,
)

from vitrine.filesystems import SharedPath, open_arrow_folder
from vitrine.llm.batches import Batches
from vitrine.llm.warc.framing import ArchiveReader
from vitrine.llm.warc.writer import PAGE_ID_FIELD
from vitrine.operators.columns import alias_columns
from vitrine.operators.joins import lookup_join
from vitrine.scratch import stage
from vitrine.sources.files import list_files, estimate_workload

SPLIT_BYTES = 4 * 2**20
BATCH_BYTES = 4 * 2**20
RAW_RECORD_SCHEMA = pa.schema(
    {
        "file_key": pa.string(),
        "offset": pa.int64(),
        "header": pa.string(),
        "block": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when the chain of valid records ends before the end of the file."""


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files under a folder.

    The output has `file_key`, `offset`, `record_type`, `record_id`, `refers_to_id`, `url`,
    `page_id`, the full `header`, and the `payload`: the block without any HTTP headers. Missing
    fields are null. Empty files and a missing folder produce no rows. A corrupt record fails the
    job with its file and offset; if `strict` is false, the file is read only up to that record.
    """
    root = SharedPath(spark, folder).uri
    files = list_files(spark, folder).filter(col("file_key").rlike(r"\.warc(\.gz)?$"))
    files = files.filter("size_bytes > 0")
    num_tasks = estimate_workload(files).tasks
    split_offsets = explode(sequence(lit(0), col("size_bytes") - 1, lit(split_bytes)))
    splits = files.select("file_key", split_offsets.alias("offset"))
    links = splits.repartition(num_tasks, "file_key", "offset").mapInArrow(
        partial(_link_candidates, root, split_bytes),
        "file_key string, offset bigint, target bigint",
    )

    max_hops = ((files.agg(F.max("size_bytes")).first()[0] or 1) - 1) // split_bytes
    reachable = _find_reachable_offsets(stage(links), passes=max_hops.bit_length())
    start_offsets = reachable.filter("offset > 0").union(splits.filter("offset = 0"))
    records = start_offsets.repartition(num_tasks, "file_key", "offset").mapInArrow(
        partial(_read_splits, root, split_bytes, strict),
        "file_key string, offset bigint, header string, block binary",
    )
    return records.select("file_key", "offset", *alias_columns(_parse_record()))


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add `original`, a struct of `columns` from the response that each revisit refers to.

    It is null for other records, and where that response is missing. `records` is read more than
    once, so stage it first.
    """
    responses = (
        records.filter("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to_id"))
        .agg(F.min(struct(*columns)).alias("original"))
    )
    record_keys = ["file_key", "offset"]
    return lookup_join(
        records, responses, ["refers_to_id"], "left", spread_by=record_keys
    )


def _find_reachable_offsets(links: DataFrame, passes: int) -> DataFrame:
    """Return the offsets reachable from offset 0 in fewer than `2**passes` hops.

    Each pass marks the targets of reached offsets as reached, then doubles the span of every link.
    """
    keys = ["file_key", "offset"]
    targets = links.selectExpr(
        "file_key", "explode(array(0, target)) AS offset"
    ).distinct()
    links = stage(links.join(targets, keys).withColumn("reached", col("offset") == 0))
    for _ in range(passes):
        marked = links.filter("reached").selectExpr(
            "file_key", "target AS offset", "true AS marked"
        )
        next_hops = links.selectExpr("file_key", "offset AS target", "target AS beyond")
        joined = links.join(marked, keys, "left").join(
            next_hops, ["file_key", "target"], "left"
        )
        links = stage(
            joined.selectExpr(
                *keys, "beyond AS target", "reached OR marked IS TRUE AS reached"
            )
        )
    return links.filter("reached").select(*keys)


def _parse_record() -> dict[str, Column]:
    def get_field(name: str) -> Column:
        value = regexp_extract("header", rf"(?imd)^{name}:([^\r]*)", 1)
        return nullif(btrim(value, lit(" \t")), lit(""))

    header_end = instr(decode("block", "ISO-8859-1"), "\r\n\r\n")
    is_http = get_field("Content-Type").startswith("application/http") & (
        header_end > 0
    )
    return {
        "record_type": get_field("WARC-Type"),
        "record_id": get_field("WARC-Record-ID"),
        "refers_to_id": get_field("WARC-Refers-To"),
        "url": get_field("WARC-Target-URI"),
        "page_id": get_field(PAGE_ID_FIELD).try_cast("bigint"),
        "header": col("header"),
        "payload": when(is_http, substr("block", header_end + 4)).otherwise(
            col("block")
        ),
    }


def _link_candidates(root: str, split_bytes: int, batches: Batches) -> Batches:
    """Link each well-formed candidate to the `target` offset where its chain leaves the split."""
    for key, start, archive in _iter_archives(root, batches):
        successors = {
            pos: archive.successor(pos)
            for pos in archive.find_magic(start, split_bytes)
        }
        links = [link for link in successors.items() if link[1]]
        if not links:
            continue
        offsets, targets = np.array(links).T
        next_idx = np.searchsorted(offsets, targets).clip(max=len(links) - 1)
        pointers = np.where(
            offsets[next_idx] == targets, next_idx, np.arange(len(links))
        )
        for _ in range(len(links).bit_length()):
            pointers = pointers[pointers]
        columns = {
            "file_key": [key] * len(links),
            "offset": offsets,
            "target": targets[pointers],
        }
        yield pa.record_batch(columns)


def _read_splits(
    root: str, split_bytes: int, strict: bool, batches: Batches
) -> Batches:
    """Read each split sequentially, starting from its first verified record."""
    rows, buffered_bytes = [], 0
    for key, offset, archive in _iter_archives(root, batches):
        split_end = min(offset - offset % split_bytes + split_bytes, archive.size)
        while offset < split_end and (result := archive.records_at(offset)):
            records, next_offset = result
            for header, block in records:
                rows.append((key, offset, header.decode(errors="replace"), block))
                buffered_bytes += len(header) + len(block)
                if buffered_bytes >= BATCH_BYTES:
                    yield _to_record_batch(rows)
                    rows, buffered_bytes = [], 0
            offset = next_offset
        is_intact = offset == archive.size or (
            offset >= split_end and archive.successor(offset)
        )
        if strict and not is_intact:
            raise CorruptArchiveError(f"{key} has no valid record at offset {offset}")
    if rows:
        yield _to_record_batch(rows)


def _iter_archives(
    root: str, batches: Batches
) -> Iterator[tuple[str, int, ArchiveReader]]:
    folder = open_arrow_folder(root)
    for row in (row for batch in batches for row in batch.to_pylist()):
        with ArchiveReader(folder, row["file_key"]) as archive:
            yield row["file_key"], row["offset"], archive


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(list, zip(*rows, strict=True))), schema=RAW_RECORD_SCHEMA
    )
