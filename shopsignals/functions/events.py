"""Event types, their weights, and common filter predicates."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit, when

# The three shopping event types and their interest weights. Types are matched exactly.
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
EVENT_WEIGHTS: Mapping[str, int] = MappingProxyType({VIEW: 1, CART: 3, PURCHASE: 5})


def is_event(*event_types: str) -> Column:
    """Check whether the row has one of the given event types. Supports predicate pushdown."""
    return col("event_type").isin(*event_types)


def is_shopping_event() -> Column:
    """Check whether the row is a view, add-to-cart or purchase event."""
    return is_event(VIEW, CART, PURCHASE)


def not_null(*columns: str) -> Column:
    """Check that all given columns are non-null. Empty strings count as non-null."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def not_empty(*columns: str) -> Column:
    """Check that all given string columns are non-null and non-empty. Never evaluates to null."""
    return reduce(
        operator.and_, (col(column) != "" for column in columns), not_null(*columns)
    )


def event_weight(weights: Mapping[str, int] = EVENT_WEIGHTS) -> Column:
    """Return the weight of the row's event type, or 0 if the type is not in ``weights``."""
    weight = lit(0)
    for event_type, value in weights.items():
        weight = when(is_event(event_type), value).otherwise(weight)
    return weight


def counts_by_type() -> list[Column]:
    """Return aggregate expressions that count ``views``, ``carts`` and ``purchases``."""
    return [
        count_if(is_event(VIEW)).alias("views"),
        count_if(is_event(CART)).alias("carts"),
        count_if(is_event(PURCHASE)).alias("purchases"),
    ]
