"""Market basket job that exports the top products and product pairs from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopsignals.operators import baskets
from shopsignals.plans.actions import run_concurrently
from shopsignals.plans.ranking import top_n
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import JobError, Report, report
from shopsignals.sources.store import Store, Table

_PRODUCT_COUNT_SCHEMA = "product_id string, count bigint"
_PAIR_COUNT_SCHEMA = "product_1 string, product_2 string, count bigint"

TOP_PRODUCTS_CSV = Table("top_products_csv", _PRODUCT_COUNT_SCHEMA, "csv")
TOP_PRODUCTS_JSON = Table("top_products_json", _PRODUCT_COUNT_SCHEMA, "json")
TOP_PAIRS_CSV = Table("top_pairs_csv", _PAIR_COUNT_SCHEMA, "csv")
TOP_PAIRS_JSON = Table("top_pairs_json", _PAIR_COUNT_SCHEMA, "json")


def run(
    log: DataFrame,
    output: Store,
    num_products: int = 20,
    num_pairs: int = 100,
    require_baskets: bool = True,
    run_id: str | None = None,
) -> Report:
    """Publish the most frequent basket products and pairs as CSV and JSON, by descending count.

    Raises ``JobError`` if no session bought two distinct products, which usually indicates the
    wrong input. Set ``require_baskets=False`` to skip this check.
    """
    with output.commit(run_id=run_id) as txn:
        items = materialize(baskets.get_purchased_items(log))
        rows_loaded, counts, support = run_concurrently(
            output.spark,
            log.count,
            baskets.summarize_baskets(items).first,
            lambda: materialize(baskets.compute_product_support(items)),
        )
        metrics = report("market_basket", rows_loaded=rows_loaded, **counts.asDict())
        if require_baskets and not counts["multi_product_sessions"]:
            raise JobError("no session bought two different products")

        top_products, top_pairs = run_concurrently(
            output.spark,
            lambda: materialize(top_n(support, "count", ["product_id"], num_products)),
            lambda: baskets.top_pairs(
                baskets.filter_basket_lines(items), support, num_pairs
            ),
        )
        txn.replace_all(
            {
                TOP_PRODUCTS_CSV: top_products,
                TOP_PRODUCTS_JSON: top_products,
                TOP_PAIRS_CSV: top_pairs,
                TOP_PAIRS_JSON: top_pairs,
            }
        )
        txn.notes["report"] = metrics
    return metrics
