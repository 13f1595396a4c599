"""Affinity job: build user profiles from the event log and publish exports and a run summary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, to_json

from shopsignals.functions.events import EVENT_WEIGHTS
from shopsignals.operators import affinity
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import Report, report
from shopsignals.schemas import PROFILE_SCHEMA, TOP_PRODUCTS_TYPE
from shopsignals.sources.store import Snapshot, Store, Table

PROFILE_EXPORTS = {
    "parquet": Table("profiles", PROFILE_SCHEMA, exported=True),
    "json": Table("profiles_json", PROFILE_SCHEMA, "json"),
    "csv": Table("profiles_csv", "user_id string, top_products string", "csv"),
}
FLAT_PROFILES_CSV = Table(
    "top_products_csv",
    "user_id string, product_id string, score bigint, rank int",
    "csv",
)
SUMMARY_JSON = Table(
    "summary_json",
    "total_rows_processed bigint, valid_events bigint, valid_pct double, unique_users bigint, "
    "total_user_product_pairs bigint, avg_top_products_per_user double, "
    "top_10_products array<struct<product_id:string,user_count:bigint>>",
    "json",
)


def run(
    log: DataFrame,
    output: Store,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
    top_k: int = affinity.PROFILE_LENGTH,
    summary_only: bool = False,
    run_id: str | None = None,
) -> Report:
    """Publish the run summary and, unless ``summary_only``, all profiles in every format."""
    with output.commit(run_id=run_id) as txn:
        scores = materialize(affinity.aggregate_scores(log, weights))
        profiles = affinity.build_profiles(scores, top_k)
        if summary_only:
            profiles, exports = materialize(profiles), {}
        else:
            profiles = txn.replace(PROFILE_EXPORTS["parquet"], profiles)
            exports = {
                **_build_text_exports(profiles),
                FLAT_PROFILES_CSV: affinity.explode_profiles(profiles),
            }
        txn.replace_all(
            {
                **exports,
                SUMMARY_JSON: affinity.summarize_affinity_run(log, scores, profiles),
            }
        )
    return report(
        "affinity_profiles", **output.read(SUMMARY_JSON).first().asDict(recursive=True)
    )


def export_profiles(profiles: DataFrame, output: Store) -> None:
    """Publish profiles as Parquet, nested JSON, and CSV with ``top_products`` as a JSON string."""
    with output.commit() as txn:
        txn.replace_all(
            {PROFILE_EXPORTS["parquet"]: profiles, **_build_text_exports(profiles)}
        )


def read_export(snapshot: Snapshot, file_format: str) -> DataFrame:
    """Read exported profiles in the given format, restoring their original schema and values."""
    profiles = snapshot.read(PROFILE_EXPORTS[file_format])
    if file_format == "csv":
        return profiles.withColumn(
            "top_products", from_json("top_products", TOP_PRODUCTS_TYPE)
        )
    return profiles


def _build_text_exports(profiles: DataFrame) -> dict[Table, DataFrame]:
    return {
        PROFILE_EXPORTS["json"]: profiles,
        PROFILE_EXPORTS["csv"]: profiles.withColumn(
            "top_products", to_json("top_products")
        ),
    }
