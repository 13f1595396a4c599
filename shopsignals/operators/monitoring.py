"""Health checks for ingestion completeness and latency, and for store coverage and freshness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    size,
    sqrt,
    var_samp,
    when,
)

from shopsignals.functions.events import is_shopping_event, not_empty, not_null
from shopsignals.functions.times import to_day
from shopsignals.operators.affinity import get_profile_products, compute_list_drift
from shopsignals.operators.baskets import product_partners
from shopsignals.operators.lookups import get_top_partners
from shopsignals.operators.periods import get_latest_load_date
from shopsignals.operators.quality import deduplicate_events
from shopsignals.plans.joins import lookup, union_by_name


def delivery_delays(events: DataFrame) -> DataFrame:
    """Count events by type and first-arrival delay (``days_late``), with the cumulative share.

    This shows how long to wait for late data before treating a cart as abandoned. An event
    timestamped after its load date (clock skew) counts as on time.
    """
    delay_days = greatest(datediff("load_date", to_day("event_time")), lit(0))
    delay_counts = (
        deduplicate_events(events.filter(is_shopping_event() & not_null("event_time")))
        .groupBy("event_type", delay_days.alias("days_late"))
        .agg(count("*").alias("events"))
    )
    type_window = Window.partitionBy("event_type")
    cumulative_count = F.sum("events").over(type_window.orderBy("days_late"))
    return delay_counts.withColumn(
        "arrived_share", cumulative_count / F.sum("events").over(type_window)
    )


def compute_volume_deviations(events: DataFrame, history_days: int = 14) -> DataFrame:
    """Compare each category's event count per load date with the preceding ``history_days``.

    ``deviation`` is a z-score whose standard deviation is floored at the Poisson noise level.
    Missing dates for a previously seen category are filled with 0 so that outages are detected.
    """
    daily_counts = (
        events.filter(not_empty("category")).groupBy("category", "load_date").count()
    )
    category_window = Window.partitionBy("category").orderBy("load_date")
    range_end = date_sub(lead("load_date").over(category_window), 1)
    date_ranges = daily_counts.withColumn(
        "until", coalesce(range_end, get_latest_load_date(events))
    )
    filled_counts = date_ranges.withColumn(
        "day", explode(sequence("load_date", "until"))
    ).select(
        "category",
        col("day").alias("load_date"),
        when(col("day") == col("load_date"), col("count")).otherwise(0).alias("events"),
    )

    trailing_window = category_window.rowsBetween(-history_days, -1)
    rolling_stats = filled_counts.withColumns(
        {
            "known_days": count("*").over(trailing_window),
            "usual": avg("events").over(trailing_window),
            "variance": var_samp("events").over(trailing_window),
        }
    )
    stddev = sqrt(greatest("variance", "usual", lit(1.0)))
    return rolling_stats.filter(col("known_days") == history_days).select(
        *filled_counts.columns,
        "usual",
        ((col("events") - col("usual")) / stddev).alias("deviation"),
    )


def lookup_coverage(
    requests: DataFrame, profiles: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute request counts and the store hit rate per day and kind, deduplicating retries."""

    def select_lookup_keys(kind: str, df: DataFrame, subject: Column) -> DataFrame:
        return df.select(lit(kind).alias("request_kind"), subject.alias("subject"))

    stored_keys = union_by_name(
        select_lookup_keys(
            "recommend", profiles.filter(size("top_products") > 0), col("user_id")
        ),
        select_lookup_keys("discount", profiles, col("user_id")),
        select_lookup_keys("together", pairs, explode(array("item_a", "item_b"))),
        select_lookup_keys(
            "interested", get_profile_products(profiles), col("product_id")
        ),
    ).distinct()
    is_user_request = col("request_kind").isin("recommend", "discount")
    unique_requests = requests.select(
        "request_id",
        "request_kind",
        to_day("requested_at").alias("request_date"),
        when(is_user_request, col("user_id"))
        .otherwise(col("item_id"))
        .alias("subject"),
    ).distinct()
    daily_counts = (
        lookup(
            unique_requests,
            stored_keys.withColumn("known", lit(True)),
            stored_keys.columns,
            "left",
        )
        .groupBy("request_date", "request_kind")
        .agg(count("*").alias("requests"), count("known").alias("answered"))
    )
    return daily_counts.withColumn("answer_rate", col("answered") / col("requests"))


def partner_drift(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the top partners per product that a refresh from events would keep, add and drop."""
    fresh_partners = product_partners(events).select(
        "product_id", col("partners.product_id").alias("fresh")
    )
    stored_partners = (
        get_top_partners(pairs)
        .groupBy(col("item_id").alias("product_id"))
        .agg(collect_set("other_item").alias("stored"))
    )
    return compute_list_drift(fresh_partners, stored_partners, "product_id")
