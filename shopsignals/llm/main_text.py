"""Extract the main text of web pages by removing each host's repeated boilerplate.

The token streams (words and block tags) of a host's pages are concatenated. A suffix array finds
long token runs shared by many distinct pages; blocks covered by those runs form the template.

Large hosts are sharded without affecting the result. A run that is frequent on the host must be
frequent in at least one shard, so each shard generates candidate runs from its suffix array, and
the candidates are then counted across all shards (Savasere, Omiecinski and Navathe, VLDB 1995).

Frequency alone is not enough: user comments are unique, while republished articles are repeated.
Blocks marked up as menus, adverts or comments are therefore always removed, and within the article
only text that appears on nearly every page of the host is treated as template.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
)

from shopsignals.llm.html_blocks import CHROME, LOOSE, split_blocks
from shopsignals.llm.steps import join_narrow, settle
from shopsignals.llm.suffix_array import count_distinct_streams, find_shared_runs
from shopsignals.llm.tasks import Columns, arrow_schema, map_texts, to_table
from shopsignals.llm.words import KeyIndex, split_words

_UNIQUE, _REPEATED, _PERVASIVE = range(3)
_SHARD_HTML_BYTES = 16 << 20
_PAGE_SCHEMA = "page_id bigint, url string, host bigint, identity bigint"
_RUNS_SCHEMA = "host bigint, shards bigint, run bigint, pages bigint"
_MAIN_TEXT_SCHEMA = "page_id bigint, url string, text string, template_blocks bigint"


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying text as part of a host's template.

    A run is an n-gram of ``run_tokens`` tokens. It is repeated if it appears on at least
    ``min_pages`` distinct pages and ``min_share`` of the host's pages, and pervasive if it reaches
    ``article_pages`` and ``article_share``. A block is repeated or pervasive if such runs cover at
    least ``coverage`` of its tokens.
    """

    run_tokens: int = 6
    min_pages: int = 3
    min_share: float = 0.01
    article_pages: int = 5
    article_share: float = 0.8
    coverage: float = 0.7


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    shard_pages: int = 500,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and a ``template_blocks`` count for each row.

    The text has one line per block. Null or empty ``html`` yields empty text, and a page whose URL
    has no host is treated as its own host. Duplicate rows are preserved but count as one page. If
    regions tie for the article, the earliest is chosen. Other columns are ignored.
    """
    page_hash = xxhash64("page_id", "url", "html")
    hostname = nullif(lower(regexp_extract("url", "://([^/?#]*)", 1)), lit(""))
    host_key = when(hostname.isNull(), page_hash).otherwise(xxhash64(hostname))
    host_pages = pages.select(col("page_id").cast("bigint"), "url", "html")
    host_pages = host_pages.withColumns({"host": host_key, "identity": page_hash})
    parsed = map_texts(
        host_pages,
        _parse_pages,
        f"{_PAGE_SCHEMA}, stream binary, regions array<int>",
        "html",
    )
    sharded = join_narrow(
        parsed, _find_large_hosts(host_pages, shard_pages), ["host"], "left"
    )
    sharded = sharded.fillna(1, "shards").withColumn(
        "shard", pmod("identity", "shards")
    )

    # All three passes reuse the same shuffle of the parsed pages.
    shards = sharded.groupBy("host", "shard")
    runs_schema = arrow_schema(_RUNS_SCHEMA)
    candidates = shards.applyInArrow(
        lambda rows: to_table(_HostShard(rows, thresholds).propose(), runs_schema),
        _RUNS_SCHEMA,
    )
    run_counts = _apply_with_host_runs(
        shards, candidates, thresholds, _HostShard.count, _RUNS_SCHEMA
    )
    return _apply_with_host_runs(
        shards, run_counts, thresholds, _HostShard.extract, _MAIN_TEXT_SCHEMA
    )


def _find_large_hosts(pages: DataFrame, shard_pages: int) -> DataFrame:
    """Return the hosts that need multiple ``shards``, with their distinct page counts."""
    page_sizes = pages.groupBy("host", "identity").agg(
        F.sum(octet_length("html")).alias("bytes")
    )
    load = greatest(F.count("*") / shard_pages, F.sum("bytes") / _SHARD_HTML_BYTES)
    hosts = page_sizes.groupBy("host").agg(
        ceil(load).alias("shards"), F.count("*").alias("size")
    )
    return settle(hosts.filter(col("shards") > 1))


def _apply_with_host_runs(
    shards: GroupedData,
    runs: DataFrame,
    thresholds: TemplateThresholds,
    func: Callable[[_HostShard, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Sum the page counts in ``runs`` per host and apply ``func`` to each shard with the totals."""
    output_schema = arrow_schema(schema)

    def process_shard(rows: pa.Table, run_totals: pa.Table) -> pa.Table:
        if not len(rows):
            return output_schema.empty_table()
        return to_table(func(_HostShard(rows, thresholds), run_totals), output_schema)

    totals = runs.groupBy("host", "shards", "run").agg(F.sum("pages").alias("pages"))
    replicated = totals.withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    return shards.cogroup(replicated.groupBy("host", "shard")).applyInArrow(
        process_shard, schema
    )


def _parse_pages(batch: pa.RecordBatch) -> Columns:
    """Parse each page into a token stream with one line per block, compressed for the shuffle."""
    compressor = zstandard.ZstdCompressor(level=1)
    streams, regions = [], []
    for blocks in map(split_blocks, batch["html"].to_pylist()):
        lines = (f"<{block.tag}> {block.text} </{block.tag}>" for block in blocks)
        streams.append(compressor.compress("\n".join(lines).encode()))
        regions.append([block.region for block in blocks])
    return {
        **dict(zip(batch.column_names, batch.columns)),
        "stream": streams,
        "regions": regions,
    }


class _HostShard:
    """A host shard's deduplicated pages, with the candidate, counting and extraction passes."""

    def __init__(self, rows: pa.Table, thresholds: TemplateThresholds) -> None:
        self._rows, self._template = rows, thresholds
        _, unique_indices, self._page_of_row = np.unique(
            rows["identity"].to_numpy(), return_index=True, return_inverse=True
        )
        decompress = zstandard.ZstdDecompressor().decompress
        compressed = rows["stream"].take(unique_indices).to_pylist()
        self._streams = pa.array(list(map(decompress, compressed)), pa.binary()).cast(
            pa.string()
        )
        self._regions = rows["regions"].take(unique_indices)
        self._tokens = split_words(self._streams)
        self._run_starts, self._runs = self._tokens.ngrams(thresholds.run_tokens)
        self._shards = rows["shards"][0].as_py()
        n_host_pages = rows["size"][0].as_py() or len(unique_indices)
        self._least_pages = {
            _REPEATED: max(thresholds.min_pages, thresholds.min_share * n_host_pages),
            _PERVASIVE: max(
                thresholds.article_pages, thresholds.article_share * n_host_pages
            ),
        }

    def propose(self) -> Columns:
        """Return candidate runs that meet this shard's share of the host's minimum page count."""
        tokens = self._tokens
        starts, counts = find_shared_runs(
            tokens.hashes, tokens.owners, self._template.run_tokens
        )
        is_frequent = counts * self._shards >= min(self._least_pages.values())
        runs = self._runs[np.searchsorted(self._run_starts, starts[is_frequent])]
        return self._counted(runs, counts[is_frequent])

    def count(self, runs: pa.Table) -> Columns:
        """Count the distinct pages in this shard that contain each of the ``runs``."""
        starts, run_indices = self._locate(runs)
        counts = count_distinct_streams(
            run_indices, self._tokens.owners[starts], len(runs)
        )
        return self._counted(runs["run"].to_numpy()[counts > 0], counts[counts > 0])

    def extract(self, runs: pa.Table) -> Columns:
        """Extract each row's main text using the host-level page counts in ``runs``."""
        levels = iter(self._block_levels(runs).tolist())
        texts, template_blocks = [], []
        for stream, regions in zip(
            self._streams.to_pylist(), self._regions.to_pylist()
        ):
            blocks = [
                line.partition(" ")[2].rpartition(" ")[0] for line in stream.split("\n")
            ]
            page_levels = [next(levels) for _ in regions]
            texts.append("\n".join(_select_main_blocks(blocks, regions, page_levels)))
            template_blocks.append(len(regions) - page_levels.count(_UNIQUE))
        return {
            "page_id": self._rows["page_id"].combine_chunks(),
            "url": self._rows["url"].combine_chunks(),
            "text": pa.array(texts).take(self._page_of_row),
            "template_blocks": np.array(template_blocks)[self._page_of_row],
        }

    def _counted(self, runs: np.ndarray, page_counts: np.ndarray) -> Columns:
        return {
            "host": np.full(len(runs), self._rows["host"][0].as_py()),
            "shards": np.full(len(runs), self._shards),
            "run": runs.view(np.int64),
            "pages": page_counts,
        }

    def _locate(self, runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start token of each run occurrence and its row index in ``runs``."""
        keys = runs["run"].to_numpy().view(np.uint64)
        matches, key_indices = KeyIndex(keys).find(self._runs)
        return self._run_starts[matches], np.argsort(keys)[key_indices]

    def _block_levels(self, runs: pa.Table) -> np.ndarray:
        is_block_end = self._tokens.data[self._tokens.ends] == ord("\n")
        token_block_ids = np.cumsum(is_block_end) - is_block_end
        sizes = np.bincount(token_block_ids)
        starts, run_indices = self._locate(runs)
        page_counts = runs["pages"].to_numpy()[run_indices]

        levels = np.full(len(sizes), _UNIQUE)
        for level, min_pages in self._least_pages.items():
            covered = np.zeros(len(token_block_ids), bool)
            covered[
                starts[page_counts >= min_pages, None]
                + np.arange(self._template.run_tokens)
            ] = True
            covered_counts = np.bincount(token_block_ids[covered], minlength=len(sizes))
            levels[covered_counts >= self._template.coverage * sizes] = level
        return levels


def _select_main_blocks(
    texts: list[str], regions: list[int], levels: list[int]
) -> list[str]:
    """Select unique blocks, plus repeated blocks in the region with the most unique text."""
    blocks = [block for block in zip(texts, regions, levels) if block[1] != CHROME]
    char_counts: Counter[tuple[int, int]] = Counter()
    for text, region, level in blocks:
        char_counts[region, level] += len(text)
    sizes = {
        region: [char_counts[region, level] for level in range(3)]
        for region, _ in char_counts
    }
    if not sizes:
        return []
    article = max(
        sizes, key=lambda region: 100 * sizes[region][_UNIQUE] + sum(sizes[region])
    )

    max_level = _UNIQUE if article == LOOSE else _REPEATED
    # If under 10% of the article would remain, treat it as republished content, not template.
    while 10 * sum(sizes[article][: max_level + 1]) < sum(sizes[article]):
        max_level += 1
    return [
        text
        for text, region, level in blocks
        if level <= (max_level if region == article else _UNIQUE)
    ]
