"""Find exact Jaccard similarity links within groups of shingle sets, without emitting pair rows.

Each group is split into blocks of bounded size. Each pair of blocks (a tile) is compared and emits
one row per linked set. In a multi-block group, sets within half the distance threshold of a pivot
form a clique, because Jaccard distance satisfies the triangle inequality. Clique links are counted
without pairwise comparison, so a large cluster of near-duplicates takes linear time.

To avoid double counting, a pair is counted only in the group where its larger set has ``probes``
set to true.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from shopsignals.llm.shingles import ShingleSets
from shopsignals.llm.steps import join_narrow, settle
from shopsignals.llm.tasks import Columns, arrow_schema, to_table
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.ordered import aggregate_preceding_rows
from shopsignals.session import get_shuffle_partitions

# Minimum weight of a set when sizing blocks, which bounds the number of sets per block.
_MIN_WEIGHT = 512


class SimilarityLinkFinder:
    """Compares ``sets`` (``set_id``, ``copies``, ``text``) in blocks of ``block_shingles``."""

    def __init__(
        self, sets: DataFrame, width: int, percent: int, block_shingles: int
    ) -> None:
        self._sets = sets.select("set_id", "copies", "text")
        self._width = width
        self._percent = percent
        self._block_shingles = block_shingles

    def stars(self, members: DataFrame) -> DataFrame:
        """Return edges from each ``set_id`` to a connected ``root``, with partial ``links`` counts.

        ``members`` has the columns ``group``, ``set_id``, ``size`` and a per-group ``probes`` flag.
        Summing ``links`` over a set's rows gives the total copies of all sets linked to it.
        """
        cliques = settle(self._cliques(members).withColumn("in_clique", lit(True)))
        members = join_narrow(members, cliques, ["group", "set_id"], "left")
        tile_links = self._compare(members.drop("copies").fillna({"in_clique": False}))
        if cliques.isEmpty():
            return tile_links
        return union_by_name(
            tile_links, _count_clique_links(settle(members.filter("in_clique")))
        )

    def _cliques(self, members: DataFrame) -> DataFrame:
        pivot = F.min(when(col("probes"), col("set_id"))).alias("pivot")
        groups = members.groupBy("group").agg(
            self._blocks(lit(True)).alias("blocks"), pivot
        )
        candidates = join_narrow(
            members, settle(groups.filter("blocks > 1")), ["group"], "inner"
        )
        hash_block = array(pmod(xxhash64("set_id"), "blocks"))
        blocks = when(expr("set_id = pivot"), _index_range(col("blocks"))).otherwise(
            hash_block
        )
        assigned = candidates.withColumn("block", explode(blocks))
        schema = "group bigint, set_id bigint, copies bigint"
        return self._with_texts(
            assigned, ["group", "block"], _filter_near_pivot, schema
        ).distinct()

    def _compare(self, members: DataFrame) -> DataFrame:
        """Compare all block pairs except clique-clique ones, numbering non-clique blocks first."""
        in_clique = col("in_clique")
        set_hash = xxhash64("set_id")
        groups = members.groupBy("group").agg(
            self._blocks(~in_clique).alias("loose"),
            self._blocks(in_clique).alias("tight"),
        )
        n_non_clique = col("loose")
        n_clique = col("tight")
        block = when(in_clique, n_non_clique + pmod(set_hash, n_clique)).otherwise(
            pmod(set_hash, n_non_clique)
        )
        other_blocks = _index_range(
            when(in_clique, n_non_clique).otherwise(n_non_clique + n_clique)
        )
        assigned = lookup(
            members, groups.filter(n_non_clique > 0), ["group"]
        ).withColumn("block", block)
        tiled = assigned.withColumn("other", explode(other_blocks)).withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        schema = "set_id bigint, root bigint, links bigint"
        return self._with_texts(
            tiled, ["group", "low", "high"], _find_tile_components, schema
        )

    def _blocks(self, condition: Column) -> Column:
        weight = F.sum(when(condition, greatest("size", lit(_MIN_WEIGHT))))
        return least(ceil(weight / self._block_shingles), count_if(condition))

    def _with_texts(
        self, df: DataFrame, keys: list[str], func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        output_schema = arrow_schema(schema)
        width = self._width
        percent = self._percent

        def process_group(group: pa.Table) -> pa.Table:
            group = group.sort_by("set_id")
            sets = ShingleSets(group["text"].combine_chunks(), width)
            return to_table(func(group, sets, percent), output_schema)

        with_texts = lookup(df, self._sets, ["set_id"])
        repartitioned = with_texts.repartition(
            get_shuffle_partitions(df.sparkSession), *keys
        )
        return repartitioned.groupBy(keys).applyInArrow(process_group, schema)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _filter_near_pivot(block: pa.Table, sets: ShingleSets, percent: int) -> Columns:
    pivot = np.flatnonzero(block["set_id"].to_numpy() == block["pivot"].to_numpy())
    overlap = sets.overlaps(pivot, np.arange(len(block)))[0]
    is_near = 200 * overlap >= (100 + percent) * (
        sets.sizes + sets.sizes[pivot] - overlap
    )
    return {
        name: block[name].to_numpy()[is_near] for name in ("group", "set_id", "copies")
    }


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    """Count each set's clique links to larger probing sets and, if it probes, to smaller sets."""
    probes = col("probes").cast("int")
    members = cliques.withColumns(
        {"before": col("copies"), "probing": probes * col("copies")}
    )
    totals = members.groupBy("group").agg(
        F.min("set_id").alias("root"), F.sum("probing").alias("all")
    )
    prefix_sums = aggregate_preceding_rows(
        members, ["group"], ["size", "set_id"], before=F.sum, probing=F.sum
    )
    links_to_larger = col("all") - zeroifnull("probing") - probes * col("copies")
    links = (probes * zeroifnull("before") + links_to_larger).alias("links")
    return lookup(prefix_sums, totals, ["group"]).select("set_id", "root", links)


def _find_tile_components(tile: pa.Table, sets: ShingleSets, percent: int) -> Columns:
    ids, copies, blocks, probes, low, high = (
        tile[name].to_numpy()
        for name in ("set_id", "copies", "block", "probes", "low", "high")
    )
    rows = np.flatnonzero(blocks == low)
    columns = np.flatnonzero(blocks == high)
    overlap = sets.overlaps(rows, columns)
    union = sets.sizes[rows, None] + sets.sizes[columns] - overlap
    is_unique_pair = (rows[:, None] < columns) | (low[0] != high[0])
    left, right = np.nonzero((100 * overlap >= percent * union) & is_unique_pair)
    left, right = rows[left], columns[right]

    sort_key = sets.sizes * len(ids) + np.arange(len(ids))
    smaller, larger = np.where(
        sort_key[left] < sort_key[right], (left, right), (right, left)
    )
    smaller = smaller[probes[larger]]
    larger = larger[probes[larger]]
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, smaller, copies[larger])
    np.add.at(links, larger, copies[smaller])
    roots = _find_component_roots(len(ids), smaller, larger)
    is_linked = links > 0
    return {
        "set_id": ids[is_linked],
        "root": ids[roots[is_linked]],
        "links": links[is_linked],
    }


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
