"""Sync stored records with a landing zone where files are overwritten.

An incoming file replaces all of its previous records, so records removed upstream are deleted.
Files that were not redelivered, or whose checksum is unchanged, are not parsed again.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vitrine.operators.joins import lookup_join
from vitrine.schema import RECORD_SCHEMA
from vitrine.scratch import scratch_scope, stage
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.files import compute_file_checksums, read_lines
from vitrine.sources.json_lines import is_shard, parse_lines, shard_lines

RECORDS_TABLE = "synced_records"
BAD_LINES = "synced_bad_lines"
FILES_TABLE = "synced_files"


@scratch_scope()
def store_landed_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the three sync tables from previously landed lines, marking each file `stale`."""
    file_keys = lines.select("file_key").distinct()
    files = file_keys.selectExpr(
        "file_key", "string(NULL) AS md5", "'stale' AS file_status"
    )
    with warehouse.together() as transaction:
        for name, df in _build_sync_tables(files, lines).items():
            transaction.replace(name, df)


@scratch_scope()
def apply_arrived_files(
    manifest: DataFrame, landing_dir: str, warehouse: Warehouse
) -> None:
    """Replace the records and bad lines of each file in `manifest` whose checksum has changed.

    Its `file_status` becomes `replaced`, or `new` if it was not part of the initial load.
    """
    known_files = warehouse.read(FILES_TABLE).withColumnRenamed("md5", "known_md5")
    status = expr("if(file_status != 'new', 'replaced', 'new')")
    changed = stage(
        compute_file_checksums(manifest.select("file_key", "size_bytes"), landing_dir)
        .join(known_files, "file_key", "left")
        .filter("NOT md5 <=> known_md5")
        .withColumn("file_status", status)
    )
    if changed.isEmpty():
        return
    lines = read_lines(changed.filter(is_shard()), landing_dir)
    file_keys = changed.select("file_key")
    with warehouse.together() as transaction:
        for name, df in _build_sync_tables(changed, lines).items():
            unchanged_rows = transaction.read(name).join(
                file_keys, "file_key", "left_anti"
            )
            transaction.replace(name, unchanged_rows.unionByName(df))


def synced_records(warehouse: Warehouse) -> DataFrame:
    """Return the stored records, each with its `file_status`."""
    records = warehouse.read(RECORDS_TABLE)
    statuses = warehouse.read(FILES_TABLE).drop("md5")
    return lookup_join(records, statuses, ["file_key"], "inner", spread_by=["line_no"])


def _build_sync_tables(files: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    parsed = parse_lines(shard_lines(lines), RECORD_SCHEMA)
    manifest = files.select("file_key", "md5", "file_status")
    return {
        RECORDS_TABLE: parsed.records,
        BAD_LINES: parsed.bad_lines,
        FILES_TABLE: manifest,
    }
