"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark import TaskContext

from shopsignals.llm.jaccard_join import jaccard_classes, deduplicate_by_class
from shopsignals.llm.links import SimilarityLinkFinder
from shopsignals.llm.segments import SizeBands
from tests.helpers import assert_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_jaccard_join(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = list(map(get_shingles, texts))
    class_ids, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), class_ids, link_counts)
    )


def make_edge_case_corpus() -> list[str | None]:
    base_text = generate_text("base", 150)
    prefix_words = generate_text("growing", 140).split()
    texts = [replace_words(base_text, n, n % 6) for n in range(150)]
    texts += [" ".join(prefix_words[:count]) for count in range(1, 140)]
    texts += [
        f"{generate_text('notice', 60)} {generate_text(n, n % 40)}" for n in range(120)
    ]
    for n in range(60):
        original = generate_text(f"pair {n}", 40 + 9 * n)
        texts += [original, replace_words(original, n, 1 + n // 5)]
    return [
        *texts,
        "Short TEXT",
        "short\ttext",
        "text short",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        None,
        "",
    ]


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_compatible_set_sizes_share_band_within_distance_bounds(percent):
    bands, sizes = SizeBands(percent), np.arange(400)
    primary = bands.place(sizes, False)
    lower = bands.place(sizes, True)
    for small, large in itertools.combinations_with_replacement(range(1, 400), 2):
        min_overlap = -(-percent * (small + large) // (100 + percent))
        if min_overlap <= small:
            probe = primary if primary.band[large] == primary.band[small] else lower
            distance = small + large - 2 * min_overlap

            assert probe.placed[large] and probe.band[large] == primary.band[small]
            assert distance <= probe.reach[large] < probe.segments[large]
            assert distance <= min(primary.exposure[small], probe.exposure[large])


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(5, 80, 1 << 19), (2, 65, 20_000)]
)
def test_classes_and_link_counts_match_brute_force(spark, width, percent, block):
    texts = make_edge_case_corpus()

    result = jaccard_classes(
        with_conflicting_columns(documents(spark, texts)), width, percent, block
    )

    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_jaccard_join(texts, width, percent)
    ]
    assert_rows(result.drop("text_hash"), expected)


def test_boilerplate_and_near_duplicate_cluster_need_few_comparisons(
    spark, monkeypatch
):
    row_counts = []
    original_with_texts = SimilarityLinkFinder._with_texts

    def spy_with_texts(finder, df, *args):
        row_counts.append(df.count())
        return original_with_texts(finder, df, *args)

    monkeypatch.setattr(SimilarityLinkFinder, "_with_texts", spy_with_texts)
    texts = [
        f"{generate_text('notice', 120)} {generate_text(n, 80)}" for n in range(1000)
    ]
    texts += [replace_words(generate_text("crowd", 200), n, 1) for n in range(1000)]

    result = jaccard_classes(documents(spark, texts), block_shingles=20_000)

    assert collect_column(result, "n_links") == [0] * 1000 + [999] * 1000
    assert sum(row_counts) < 1100


def test_keeps_one_row_per_class_despite_task_failures(spark, as_if_huge, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    monkeypatch.setattr("shopsignals.llm.steps.BROADCAST_ROWS", 0)
    rows = [
        (5, generate_text(1)),
        (3, replace_words(generate_text(1), 0, 1)),
        (None, generate_text(1)),
        (7, generate_text(2)),
    ]
    rows += [(7, generate_text(2)), (8, generate_text(3)), (9, None), (10, None)]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )

    classes = jaccard_classes(docs.mapInArrow(fail_first_attempt, docs.schema))
    deduplicated = deduplicate_by_class(docs, classes)

    assert deduplicated.columns == docs.columns
    assert collect_column(deduplicated, "doc_id") == [3, 7, 8, 9, 10]


def test_deduplicates_by_text_when_ids_are_duplicate_or_null(spark):
    duplicates = [
        (1, generate_text(1)),
        (2, generate_text(1)),
        (None, generate_text(1)),
    ]
    id_collisions = [
        (2, generate_text(2)),
        (None, generate_text(3)),
        (None, generate_text(4)),
        (1, None),
        (1, None),
    ]
    near_duplicates = [
        (5, generate_text(5)),
        (5, replace_words(generate_text(5), 0, 1)),
    ]
    docs = create_df(
        spark, "doc_id int, text string", duplicates + id_collisions + near_duplicates
    )

    deduplicated = deduplicate_by_class(docs, jaccard_classes(docs))

    assert_rows(
        deduplicated.filter("doc_id IS DISTINCT FROM 5"),
        [duplicates[0], *id_collisions],
    )
    assert deduplicated.filter("doc_id = 5").count() == 1
