"""Resumable pipeline that runs baskets, affinity, store refresh and campaign in order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopsignals.jobs import affinity_profiles, cart_campaign, market_basket, serving
from shopsignals.reporting import Report
from shopsignals.sources.store import Store


def run(log: DataFrame, output_dir: str, run_id: str) -> dict[str, Report | None]:
    """Run the four phases, writing to ``output_dir/{baskets,affinity,store,campaign}``.

    Each phase commits its files with the ``run_id``. Rerunning with the same id skips completed
    phases and returns None for their reports; a new id replaces all outputs.
    """

    def open_store(phase: str) -> Store:
        return Store(log.sparkSession, f"{output_dir}/{phase}")

    phases = {
        "baskets": lambda out: market_basket.run(
            log, out, require_baskets=False, run_id=run_id
        ),
        "affinity": lambda out: affinity_profiles.run(log, out, run_id=run_id),
        "store": lambda out: _refresh_serving_store(
            open_store("baskets"), open_store("affinity"), out, run_id
        ),
        "campaign": lambda out: cart_campaign.run(
            log, open_store("store").read(serving.PROFILES), out, run_id
        ),
    }
    reports: dict[str, Report | None] = {}
    for phase, run_phase in phases.items():
        phase_store = open_store(phase)
        # Running a phase invalidates the output of all downstream phases.
        is_done = phase_store.notes.get("run_id") == run_id and not any(
            reports.values()
        )
        reports[phase] = None if is_done else run_phase(phase_store)
        phase_store.hand_over()
    return reports


def _refresh_serving_store(
    basket_store: Store, affinity_store: Store, serving_store: Store, run_id: str
) -> Report:
    profiles = affinity_profiles.read_export(affinity_store, "parquet")
    pairs = basket_store.read(market_basket.TOP_PAIRS_JSON).toDF(
        "item_a", "item_b", "pair_count"
    )
    return serving.load_tables(serving_store, profiles, pairs, run_id)
