"""Resumable end-to-end job: ingest raw CSV deliveries and publish files for downstream systems."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from shopsignals.jobs import all_phases, ingest
from shopsignals.reporting import Report
from shopsignals.sources.store import Store


def run(
    lines: DataFrame, output_dir: str, load_date: dt.date | None = None
) -> dict[str, Report | None]:
    """Ingest new files into ``output_dir/log``, then refresh all four phases from that log.

    The run id is derived from the number of files loaded so far, so a restart resumes the phases
    where they stopped, and a run with no new files leaves the results unchanged.
    """
    log_store = Store(lines.sparkSession, f"{output_dir}/log")
    ingest_report = ingest.run(lines, log_store, load_date)
    run_id = f"{log_store.read(ingest.PROCESSED_FILES).count()} files"
    return {
        "ingest": ingest_report,
        **all_phases.run(log_store.read(ingest.EVENTS_TABLE), output_dir, run_id),
    }
