"""Campaign jobs: build marketing mailing lists from the event log and the stored profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopsignals.operators import abandonment, campaign
from shopsignals.plans.actions import run_concurrently
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import Report, report
from shopsignals.sources.store import Store, Table

TARGET_SCHEMA = "user_id string, product_id string, campaign_flag string"
_MESSAGE_SCHEMA = f"{TARGET_SCHEMA}, abandoned_at timestamp_ntz"

CAMPAIGN = Table("campaign", TARGET_SCHEMA, exported=True)
CAMPAIGN_CSV = Table("campaign_csv", TARGET_SCHEMA, "csv")
CAMPAIGN_CSV_BY_FLAG = {
    flag: Table(f"{flag.lower()}_csv", TARGET_SCHEMA, "csv")
    for flag in campaign.CAMPAIGN_FLAGS
}

MESSAGES = Table("messages", _MESSAGE_SCHEMA, exported=True)
MESSAGES_CSV_BY_FLAG = {
    flag: Table(f"messages_{flag.lower()}_csv", _MESSAGE_SCHEMA, "csv")
    for flag in campaign.CAMPAIGN_FLAGS
}


def run(
    log: DataFrame, profiles: DataFrame, output: Store, run_id: str | None = None
) -> Report:
    """Publish the full campaign and one CSV list per flag, and report the counts at each stage."""
    with output.commit(run_id=run_id) as txn:
        purchase_sessions = materialize(abandonment.purchase_sessions(log))
        cart_counts = materialize(abandonment.count_cart_events(log, purchase_sessions))
        targets = cart_counts.filter(col("abandoned") > 0)
        flagged = txn.replace(
            CAMPAIGN, campaign.flag_targets(targets, profiles, unique=True)
        )

        _, stage_counts, profiles_read, segments = run_concurrently(
            output.spark,
            lambda: txn.replace_all(
                {CAMPAIGN_CSV: flagged, **_split_by_flag(flagged, CAMPAIGN_CSV_BY_FLAG)}
            ),
            abandonment.count_abandonment_stages(purchase_sessions, cart_counts).first,
            profiles.count,
            campaign.compute_segment_sizes(flagged).collect,
        )
        txn.notes["report"] = report(
            "cart_campaign",
            **stage_counts.asDict(),
            profiles_read=profiles_read,
            segments=[segment.asDict() for segment in segments],
        )
    return output.notes["report"]


def publish_send_list(
    log: DataFrame, profiles: DataFrame, sends: DataFrame, output: Store
) -> None:
    """Publish the next message to send to each user, with one CSV list per flag."""
    messages = campaign.select_best_target_per_recipient(
        "user_id", campaign.get_open_targets(log, profiles, sends)
    )
    with output.commit() as txn:
        txn.replace_all(
            _split_by_flag(txn.replace(MESSAGES, messages), MESSAGES_CSV_BY_FLAG)
        )


def _split_by_flag(
    df: DataFrame, tables_by_flag: dict[str, Table]
) -> dict[Table, DataFrame]:
    return {
        table: df.filter(col("campaign_flag") == flag)
        for flag, table in tables_by_flag.items()
    }
