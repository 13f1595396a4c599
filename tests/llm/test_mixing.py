"""Tests that source mixing stays within one block of the target weights and fills every block."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, length

from shopsignals.llm import steps
from shopsignals.llm.mixing import mix_sources, temperature_weights
from shopsignals.llm.pfair import PfairSchedule
from tests.helpers import assert_rows, create_df, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id bigint, source string, tokens int"
WEIGHTS = {"web": 0.5, "books": 0.35, None: 0.15}
ROWS = [
    (n, ["books", None, *["web"] * 6][n % 8], 1 + n * 37 % 150) for n in range(4000)
]


def compute_max_lag(source_order: list, weights: dict) -> Fraction:
    allocated, lag = Counter(), Fraction(0)
    for slots, source in enumerate(source_order, 1):
        allocated[source] += 1
        lag = max(
            lag,
            *(
                abs(allocated[name] - weight * slots)
                for name, weight in weights.items()
            ),
        )
    return lag


def run_mix_sources(spark, rows, weights=WEIGHTS, partitions=3, **options):
    docs = with_conflicting_columns(
        create_df(spark, SCHEMA, rows).repartition(partitions)
    )
    return mix_sources(docs, weights, col("tokens"), **{"block_size": 100, **options})


@pytest.fixture(scope="module")
def spans(spark):
    return (
        run_mix_sources(spark, ROWS)
        .orderBy("slot", "slot_offset")
        .toArrow()
        .to_pylist()
    )


@pytest.mark.parametrize("seed", range(8))
def test_source_lag_stays_below_one_block(seed):
    rng = random.Random(seed)
    quotas = [rng.choice([0, 1, 2, 7, 40, 151]) for _ in range(8)] + [1]
    weights = {
        source: Fraction(quota, sum(quotas)) for source, quota in enumerate(quotas)
    }

    assignments = PfairSchedule(quotas).turns(0, 2 * sum(quotas))

    assert compute_max_lag([source for _, source, _ in assignments], weights) < 1


def test_schedules_released_blocks_earliest_deadline_first():
    weights = [Fraction(percent, 100) for percent in (1, 3, 3, 17, 31, 45)]
    allocated, expected = [0] * len(weights), []
    for slot in range(250):
        released = [
            n for n, weight in enumerate(weights) if allocated[n] // weight <= slot
        ]
        source = min(released, key=lambda n: math.ceil((allocated[n] + 1) / weights[n]))
        expected.append((slot, source, allocated[source]))
        allocated[source] += 1

    assert list(PfairSchedule(weights).turns(0, 250)) == expected


@pytest.mark.parametrize("seed", range(6))
def test_slot_ranges_can_be_computed_independently(seed):
    rng = random.Random(seed)
    schedule = PfairSchedule(
        [10 ** rng.uniform(-seed - 1, 0) for _ in range(2 + 3 * seed)]
    )
    assignments = list(schedule.turns(0, 150_000))

    for start in [*range(30), *rng.sample(range(149_000), 100)]:
        assert (
            list(schedule.turns(start, start + 1000))
            == assignments[start : start + 1000]
        )


def test_schedule_does_not_drift_after_ten_billion_slots():
    weights = [314_159_265_359, 271_828_182_846, 141_421_356_237, 100_000_007]
    shares = [Fraction(weight, sum(weights)) for weight in weights]

    for slot, source, block in PfairSchedule(weights).turns(10**10, 10**10 + 20_000):
        assert -1 < block - shares[source] * slot
        assert block + 1 - shares[source] * (slot + 1) < 1


def test_allocates_blocks_to_source_with_tiny_weight():
    assignments = PfairSchedule([0.999996, 0.000004]).turns(0, 500_000)

    assert Counter(source for _, source, _ in assignments) == {0: 499_998, 1: 2}


def test_slot_allocation_matches_weights(spans):
    sources = {
        span["slot"]: span["source"] for span in spans if span["slot"] is not None
    }

    assert list(sources) == list(range(-(-sum(size for *_, size in ROWS) // 100)))
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in WEIGHTS.items()
    }
    assert compute_max_lag(list(sources.values()), exact_weights) < 1


def test_each_block_is_filled_by_one_source_without_gaps(spans):
    block_sizes = Counter()
    for span in (span for span in spans if span["slot"] is not None):
        assert span["slot_offset"] == block_sizes[span["slot"], span["source"]]
        block_sizes[span["slot"], span["source"]] += (
            span["span_end"] - span["span_start"]
        )

    assert set(block_sizes.values()) == {100}


def test_every_document_is_reported_and_used_once_per_epoch(spans):
    offsets, epochs = Counter(), defaultdict(set)
    for span in (span for span in spans if span["slot"] is not None):
        assert span["span_start"] == offsets[span["doc_id"], span["epoch"]]
        offsets[span["doc_id"], span["epoch"]] = span["span_end"]
        epochs[span["source"]].add(span["epoch"])

    assert {span["doc_id"] for span in spans} == set(range(len(ROWS)))
    assert epochs == {"web": {0}, "books": {0, 1, 2}, None: {0, 1}}
    assert all(offsets[n, 1] == size for n, source, size in ROWS if source == "books")


def test_mix_is_independent_of_partitioning(spark, spans, as_if_huge):
    assert collect_sorted_rows(
        run_mix_sources(spark, ROWS[::-1], partitions=7)
    ) == collect_sorted_rows(spans)


def test_mix_is_unchanged_with_many_tasks_and_no_broadcast(spark, spans, monkeypatch):
    monkeypatch.setattr(steps, "BROADCAST_ROWS", 0)

    assert collect_sorted_rows(
        run_mix_sources(spark, ROWS, task_slots=333)
    ) == collect_sorted_rows(spans)


def test_text_column_is_sliced_to_spans(spark):
    rows = [(1, "web", "abcdé"), (2, "web", None)]
    docs = create_df(spark, "doc_id bigint, source string, text string", rows)

    result = mix_sources(docs, WEIGHTS, length("text"), 2, cut_column="text")

    expected = [(0, "ab"), (1, "cd"), (2, "é"), (2, "a"), (None, None)]
    assert_rows(result.select("slot", "text"), expected)


def test_empty_weights_assign_no_slots(spark):
    assert_rows(
        run_mix_sources(spark, ROWS[:2], {}).select("doc_id", "slot"),
        [(0, None), (1, None)],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "web", 2),
        (1, "web", 2),
        (2, "web", None),
        (3, "books", 0),
        (None, "other", 5),
    ]

    result = run_mix_sources(spark, rows, block_size=2, slots=3)

    unassigned = [(2, None, None, 1.0), (3, None, None, 0.0), (None, None, None, 0.0)]
    assigned = [(1, 0, 0, 1.0), (1, 1, 0, 1.0), (1, 2, 1, 1.0)]
    assert_rows(
        result.select("doc_id", "slot", "epoch", "weight"), assigned + unassigned
    )


def test_temperature_upsamples_small_sources_within_bounds(spark):
    docs = create_df(
        spark, SCHEMA, [(1, "a", 10_000), (2, "b", 2500), (3, "c", 1), (4, "d", 0)]
    )

    assert temperature_weights(docs, col("tokens"), 0.5) == {
        "a": 10_000,
        "b": 5000,
        "c": 4,
    }


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        run_mix_sources(spark, ROWS[:1], {"web": -1})
