"""Jobs that maintain the serving store, which backs lookups and campaigns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shopsignals.operators import baskets, exports
from shopsignals.plans.actions import run_concurrently
from shopsignals.plans.scratch import materialize, scratch_scope
from shopsignals.reporting import Report, report
from shopsignals.schemas import PROFILE_SCHEMA, STORED_PAIR_SCHEMA
from shopsignals.sources.files import read_pair_rows, read_profile_texts
from shopsignals.sources.store import Store, Table

PROFILES = Table(
    "profiles",
    PROFILE_SCHEMA,
    key=("user_id",),
    bucket_by="user_id",
    sort_by=("user_id",),
)

# ``added_count`` is the part of ``pair_count`` that was merged in since the last full load.
PAIRS = Table(
    "pairs",
    f"{STORED_PAIR_SCHEMA}, added_count bigint",
    key=("item_a", "item_b"),
    bucket_by="item_a",
)

PARTNERS = Table(
    "partners",
    "product_id string, partner_count bigint, "
    "partners array<struct<product_id:string,count:bigint>>",
)


def refresh(
    store: Store, profiles_path: str, pairs_path: str, export_date: dt.date
) -> Report:
    """Overwrite profiles and pairs from one export on disk, or reject the entire export.

    The report's ``status`` gives the outcome.
    """
    with scratch_scope(store.spark):
        profile_files = read_profile_texts(store.spark, profiles_path, export_date)
        pair_rows = read_pair_rows(store.spark, pairs_path, export_date)
        return load_exports(store, profile_files, pair_rows, expected=export_date)[0]


def load_exports(
    store: Store,
    profile_files: DataFrame,
    pair_rows: DataFrame,
    expected: dt.date | None = None,
) -> list[Report]:
    """Apply a backlog of exports in date order, and report the table row counts after each.

    All exports are parsed and audited together. A valid export then overwrites both tables in one
    commit; an invalid one changes neither. The ``expected`` export is applied even if it is empty.
    """
    reports = []
    with scratch_scope(store.spark):
        parsed = materialize(exports.parse_files(profile_files))
        audit_results = {expected: (exports.LOADED, 0, 0, 0)} if expected else {}
        for export_date, *audit_result in exports.audit_exports(
            parsed, pair_rows
        ).collect():
            audit_results[export_date] = audit_result

        table_counts = _count_table_rows(store)
        for export_date, (status, rows_read, *export_counts) in sorted(
            audit_results.items()
        ):
            if status == exports.LOADED:
                in_export = col("export_date") == export_date
                profiles = exports.get_valid_profiles(parsed.filter(in_export))
                pairs = exports.parse_pairs(pair_rows.filter(in_export))
                pairs = _init_added_count(
                    pairs.withColumnRenamed("count", "pair_count")
                )
                with store.commit(export_date=export_date.isoformat()) as txn:
                    txn.replace_all({PROFILES: profiles, PAIRS: pairs})
                table_counts = dict(zip(table_counts, export_counts))
            metrics = {
                "export_date": export_date,
                "status": status,
                "pair_rows_read": rows_read,
            }
            reports.append(report("store_refresh", **metrics, **table_counts))
    return reports


def load_tables(
    store: Store,
    profiles: DataFrame | None = None,
    pairs: DataFrame | None = None,
    run_id: str | None = None,
) -> Report:
    """Overwrite either table, or both, with rows that are already typed. Keys must be unique."""
    with store.commit(run_id=run_id) as txn:
        if profiles is not None:
            exports.require_unique(txn.replace(PROFILES, profiles), PROFILES.key)
        if pairs is not None:
            exports.require_unique(
                txn.replace(PAIRS, _init_added_count(pairs)), PAIRS.key
            )
    return report("store_load", **_count_table_rows(store))


def upsert_profiles(store: Store, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the profiles table, leaving all other profiles unchanged.

    Returns the updated table with each user's ``action``: 'inserted', 'replaced' or 'kept'.
    """
    existing_users = store.read(PROFILES).select("user_id", lit(True).alias("known"))
    updates = materialize(updates)
    exports.require_unique(updates, PROFILES.key)
    with store.commit() as txn:
        txn.upsert(PROFILES, updates)
    actions = updates.join(existing_users, "user_id", "left").select(
        "user_id", when(col("known"), "replaced").otherwise("inserted").alias("action")
    )
    return (
        store.read(PROFILES).join(actions, "user_id", "left").fillna({"action": "kept"})
    )


def publish_partners(store: Store, log: DataFrame) -> None:
    """Rebuild the bought-together documents from all baskets in the log."""
    with store.commit() as txn:
        txn.replace(PARTNERS, baskets.product_partners(log))


def _init_added_count(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("added_count", lit(0))


def _count_table_rows(store: Store) -> Report:
    count_actions = (store.read(table).count for table in (PROFILES, PAIRS))
    num_profiles, num_pairs = (
        run_concurrently(store.spark, *count_actions) if store.tables else (0, 0)
    )
    return {"profiles_in_store": num_profiles, "pairs_in_store": num_pairs}
