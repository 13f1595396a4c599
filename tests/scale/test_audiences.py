"""Tests that sketches are compared only for product pairs that can meet the similarity threshold."""

from __future__ import annotations

import itertools
import random

import pytest

from shopsignals.operators.estimates import generate_audience_candidates
from tests.helpers import create_df, collect_sorted_rows


def collect_candidate_pairs(
    spark, audiences: dict[str, set[int]], min_percent: int
) -> set[frozenset[str]]:
    rows = [
        (product, user, len(users))
        for product, users in audiences.items()
        for user in users
    ]
    audience_df = create_df(spark, "product_id string, user bigint, users bigint", rows)
    return {
        frozenset(row[:2])
        for row in collect_sorted_rows(
            generate_audience_candidates(audience_df, min_percent)
        )
    }


def test_prunes_different_sized_audiences_sharing_one_rare_user(spark):
    small = {0, *range(100, 119)}
    large = {0, *range(200, 239)}
    audiences = {"A": small, "B": large, "like A": small - {0}, "like B": large - {0}}

    candidates = collect_candidate_pairs(spark, audiences, 30)

    assert candidates == {frozenset(("A", "like A")), frozenset(("B", "like B"))}


@pytest.mark.parametrize("min_percent", [30, 50])
def test_every_similar_pair_is_a_candidate(spark, min_percent):
    rng = random.Random(1)
    audiences = {
        f"p{n}": set(rng.sample(range(40), rng.randint(2, 26))) for n in range(200)
    }
    similar_pairs = {
        frozenset((product_a, product_b))
        for (product_a, a), (product_b, b) in itertools.combinations(
            audiences.items(), 2
        )
        if 100 * len(a & b) >= min_percent * len(a | b)
    }

    assert similar_pairs and similar_pairs <= collect_candidate_pairs(
        spark, audiences, min_percent
    )
