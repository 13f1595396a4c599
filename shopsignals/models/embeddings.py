"""Product embeddings learned by averaging over sessions (after Rychalska et al., "Cleora", 2021).

Product vectors are randomly initialised. Each iteration sets a session's vector to the mean of its
products and a product's vector to the mean of its sessions, which moves co-occurring products
closer together. No product pairs are generated and, unlike with Word2Vec, the full embedding table
is never held on one machine.

Sessions are hash-partitioned into blocks of bounded size. In each iteration a block receives one
vector and emits one partial sum per product, so session vectors are never shuffled. Sessions too
large to collect into an array are averaged using joins instead.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from shopsignals.functions.events import is_shopping_event, not_empty, not_null
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.scratch import materialize
from shopsignals.session import get_slice_rows

# Fraction of the global mean subtracted after each iteration to stop the vectors collapsing to one
# point. It is just below 1 to avoid zero vectors when all products share the same sessions.
CENTERING = 0.99

# Approximate maximum number of events per block of sessions.
BLOCK_EVENTS = 4_000_000


def learn_embeddings(
    event_log: DataFrame,
    dimensions: int = 32,
    min_sessions: int = 5,
    iterations: int = 3,
) -> DataFrame:
    """Learn a unit-length ``embedding`` for each product in at least ``min_sessions`` sessions."""
    events = event_log.filter(
        is_shopping_event() & not_null("session_id") & not_empty("product_id")
    )
    sessions = _SessionProducts(events.select("session_id", "product_id"))
    products = sessions.per_product().filter(col("count") >= min_sessions)

    axes = [f"axis_{index}" for index in range(dimensions)]
    vectors = materialize(products.select("product_id")).select(
        "product_id", *_init_vectors(axes)
    )
    for i in range(iterations):
        means = _mean_vector_by_key(
            "product_id", sessions.sums(vectors, axes, at_start=i == 0), axes
        )
        vectors = _center_and_scale(
            materialize(means.filter(col("rows") >= min_sessions)), axes
        )
    return vectors.select(
        "product_id", array(*axes).cast("array<float>").alias("embedding")
    )


class _SessionProducts:
    """Distinct products per session, as arrays partitioned by block or rows for large sessions."""

    def __init__(self, events: DataFrame) -> None:
        spark = events.sparkSession
        session_sizes = events.groupBy("session_id").count()
        large_sessions = materialize(
            session_sizes.filter(col("count") > get_slice_rows(spark)).select(
                "session_id"
            )
        )
        self._long = None
        if not large_sessions.isEmpty():
            self._long = materialize(
                lookup(events, large_sessions, ["session_id"], "left_semi").distinct()
            )
            events = lookup(events, large_sessions, ["session_id"], "left_anti")

        min_blocks = math.ceil(events.count() / BLOCK_EVENTS)
        self._blocks = max(spark.sparkContext.defaultParallelism, min_blocks)
        block = pmod(xxhash64("session_id"), lit(self._blocks)).cast("int")
        grouped = self._by_block(events.withColumn("block", block)).groupBy(
            "block", "session_id"
        )
        sessions = grouped.agg(collect_set("product_id").alias("products"))
        self._lists = materialize(sessions.drop("session_id"))
        block_products = self._lists.select(
            "block", explode("products").alias("product_id")
        )
        self._routes = materialize(
            block_products.groupBy("block", "product_id").count()
        )

    def per_product(self) -> DataFrame:
        """Return the session ``count`` for each product."""
        counts = self._routes
        if self._long is not None:
            counts = union_by_name(counts, self._long.withColumn("count", lit(1)))
        return counts.groupBy("product_id").agg(F.sum("count").alias("count"))

    def sums(self, vectors: DataFrame, axes: list[str], at_start: bool) -> DataFrame:
        """Return partial sums of session means per product, with session counts in ``rows``."""
        sums = self._block_sums(vectors, axes, at_start)
        if self._long is None:
            return sums
        session_products = self._long.withColumn("rows", lit(1))
        means = _mean_vector_by_key(
            "session_id", lookup(session_products, vectors, ["product_id"]), axes
        )
        return union_by_name(
            sums, lookup(session_products, means.drop("rows"), ["session_id"])
        )

    def _block_sums(
        self, vectors: DataFrame, axes: list[str], at_start: bool
    ) -> DataFrame:
        # Nested so that it is pickled by value and executors need not import this package.
        def sum_session_means(sessions: pa.Table, block_vectors: pa.Table) -> pa.Table:
            products = sessions["products"].combine_chunks()
            ids = block_vectors["product_id"].combine_chunks()
            positions = pc.index_in(products.flatten(), ids)
            session_idx = (
                pc.list_parent_indices(products).filter(positions.is_valid()).to_numpy()
            )
            product_idx = positions.drop_null().to_numpy().astype(np.intp)
            session_sizes = np.maximum(np.bincount(session_idx), 1)
            embeddings = (
                block_vectors["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, len(axes))
            )
            sums = {
                "product_id": ids,
                "rows": np.bincount(product_idx, minlength=len(ids)),
            }
            for axis, values in zip(axes, embeddings.T):
                means = (
                    np.bincount(session_idx, values.astype(float)[product_idx])
                    / session_sizes
                )
                sums[axis] = np.bincount(
                    product_idx, means.astype(np.float32)[session_idx], len(ids)
                )
            types = [ids.type, pa.int64(), *[pa.float64()] * len(axes)]
            return pa.table(sums, schema=pa.schema(zip(sums, types)))

        packed_df = vectors.select("product_id", array(*axes).alias("vector")).hint(
            "merge"
        )
        joined_df = self._routes.join(packed_df, "product_id")
        block_vectors = self._by_block(
            joined_df.select(col("block").alias("block"), "product_id", "vector")
        )
        if at_start:
            # Initial vectors are derived from the product IDs, so compute them after the shuffle.
            block_vectors = block_vectors.withColumn(
                "vector", array(*_init_vectors(axes))
            )
        blocks = (
            self._by_block(self._lists)
            .groupBy("block")
            .cogroup(block_vectors.groupBy("block"))
        )
        schema = ", ".join(
            ["product_id string", "rows bigint", *(f"{a} double" for a in axes)]
        )

        # Shuffle each sum as a float and its rounding error, which is often 0 and compresses well.
        errors = [col(axis) - col(axis).cast("float") for axis in axes]
        sums = blocks.applyInArrow(sum_session_means, schema).select(
            "product_id",
            "rows",
            array(*axes).cast("array<float>").alias("rounded"),
            array(*errors).cast("array<float>").alias("error"),
        )
        restored_sums = [
            f"double(rounded[{i}]) + error[{i}] AS {axis}"
            for i, axis in enumerate(axes)
        ]
        return sums.repartition(self._blocks, "product_id").selectExpr(
            "product_id", "rows", *restored_sums
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._blocks, "block")


def _init_vectors(axes: list[str]) -> list[Column]:
    return [
        expr(f"xxhash64('{axis}', product_id) / pow(2, 63) AS {axis}") for axis in axes
    ]


def _mean_vector_by_key(key: str, sums: DataFrame, axes: list[str]) -> DataFrame:
    """Return the mean vector per key and the number of ``rows`` averaged."""
    means = [expr(f"float(sum({axis}) / sum(rows)) AS {axis}") for axis in axes]
    return sums.groupBy(key).agg(F.sum("rows").alias("rows"), *means)


def _center_and_scale(vectors: DataFrame, axes: list[str]) -> DataFrame:
    centroid = vectors.selectExpr(
        *(f"coalesce(avg({axis}), 0)" for axis in axes)
    ).first()
    centered_df = vectors.withColumns(
        {axis: col(axis) - CENTERING * mean for axis, mean in zip(axes, centroid)}
    )
    squared_norm = " + ".join(f"{axis} * {axis}" for axis in axes)
    with_norm_df = centered_df.withColumn("length", sqrt(expr(squared_norm)))
    return with_norm_df.selectExpr(
        "product_id", *(f"float({a} / length) AS {a}" for a in axes)
    )
