"""Jobs that stage exports as typed tables for inspection, without modifying the serving store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopsignals.operators import exports
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import Report, report
from shopsignals.schemas import PROFILE_SCHEMA
from shopsignals.sources.store import Store, Table

EXPORTED_PROFILES = Table(
    "exported_profiles",
    f"file_name string, doc_no int, export_date date, {PROFILE_SCHEMA}",
)
UNREADABLE_FILES = Table("unreadable_files", "file_name string, export_date date")
EXPORTED_PAIRS = Table(
    "exported_pairs",
    "export_date date, item_a string, item_b string, count bigint, count_valid boolean",
)


def stage_profiles(profile_files: DataFrame, output: Store) -> Report:
    """Publish the profiles from readable files, and a table listing the unreadable files."""
    with output.commit() as txn:
        parsed = materialize(exports.parse_files(profile_files))
        txn.replace_all(
            {
                EXPORTED_PROFILES: exports.get_valid_profiles(parsed),
                UNREADABLE_FILES: exports.unreadable_files(parsed),
            }
        )
    return report(
        "stage_profiles", unreadable_files=output.read(UNREADABLE_FILES).count()
    )


def stage_pairs(pair_rows: DataFrame, output: Store) -> Report:
    """Publish the typed pair rows, and report each export's row count, including skipped rows."""
    with output.commit() as txn:
        txn.replace(EXPORTED_PAIRS, exports.parse_pairs(pair_rows))
    rows_read = sorted(exports.pair_rows_read(pair_rows).collect())
    return report(
        "stage_pairs", rows_read={day.isoformat(): count for day, count in rows_read}
    )
