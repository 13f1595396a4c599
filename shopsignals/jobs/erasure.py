"""Retention job: publish copies of the personal data tables with inactive users removed.

An erased user's events stay in the log with a null ``user_id``, so basket and product metrics are
unaffected. The job writes copies and deletes nothing. The source tables and superseded copies from
earlier runs still contain those users until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_sub, lit, when

from shopsignals.functions.events import not_null
from shopsignals.functions.numbers import total
from shopsignals.operators.periods import get_latest_load_date
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.reporting import JobError, Report, report
from shopsignals.schemas import INPUT_SCHEMAS
from shopsignals.sources.store import Store, Table

RETENTION_DAYS = 28

# Redacted output tables, keyed by the receipt column that counts their affected rows.
REDACTED_TABLES = {
    count_column: Table(name, INPUT_SCHEMAS[name], exported=True)
    for count_column, name in {
        "log_rows": "shop_log",
        "profiles": "stored_profiles",
        "messages": "campaign_sends",
        "requests": "lookup_requests",
    }.items()
}
RECEIPT = Table(
    "receipt",
    "user_id string, last_load_date date, log_rows bigint, profiles bigint, messages bigint, "
    "requests bigint",
    exported=True,
)


def run(
    log: DataFrame,
    profiles: DataFrame,
    sends: DataFrame,
    requests: DataFrame,
    output: Store,
    retention_days: int = RETENTION_DAYS,
) -> Report:
    """Erase users with no log rows in the ``retention_days`` ending on the latest load date.

    The four redacted tables and an erasure receipt are published in one commit, after verifying
    that no redacted table contains an erased user. If the log is empty, no users are erased.
    """
    tables = dict(zip(REDACTED_TABLES, (log, profiles, sends, requests)))
    with output.commit() as txn:
        erased_users = txn.replace(
            RECEIPT, _build_receipt(tables, retention_days)
        ).select("user_id")
        redacted = {
            name: lookup(tables[name], erased_users, ["user_id"], "left_anti")
            for name in tables
        }
        redacted["log_rows"] = _anonymise_log(log, erased_users)
        txn.replace_all({REDACTED_TABLES[name]: df for name, df in redacted.items()})

        written_users = union_by_name(
            *(txn.read(table).select("user_id") for table in REDACTED_TABLES.values())
        )
        if (
            not written_users.distinct()
            .join(erased_users, "user_id", "left_semi")
            .isEmpty()
        ):
            raise JobError("an erased user is still in the written tables")
    counts = [total(name).alias(name) for name in REDACTED_TABLES]
    metrics = output.read(RECEIPT).agg(count("*").alias("users"), *counts).first()
    return report("erasure", **metrics.asDict())


def _build_receipt(tables: dict[str, DataFrame], retention_days: int) -> DataFrame:
    all_records = union_by_name(
        *(df.withColumn("table", lit(name)) for name, df in tables.items())
    )
    users = all_records.filter(not_null("user_id")).groupBy("user_id")
    users = users.agg(
        F.max("load_date").alias("last_load_date"),
        *(count_if(col("table") == name).alias(name) for name in tables),
    )
    cutoff = date_sub(get_latest_load_date(tables["log_rows"]), retention_days)
    return users.filter(coalesce("last_load_date", cutoff) <= cutoff)


def _anonymise_log(log: DataFrame, erased_users: DataFrame) -> DataFrame:
    flagged_log = lookup(
        log, erased_users.withColumn("erased", lit(True)), ["user_id"], "left"
    )
    return flagged_log.withColumn(
        "user_id", when(col("erased").isNull(), col("user_id"))
    )
