"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets.
2. Partition each set into segments (see ``segments``). Prune sets with more unshared segments than
   a match could differ by, which leaves a small fraction of the corpus.
3. Allocate each remaining set's probes to the segments with the shortest posting lists. If the
   lists are still long, reallocate using one-deletion neighbourhoods.
4. Group sets with the posting lists they probe and verify candidates exactly (see ``links``).

No step enumerates all pairs in a group of duplicates, regardless of its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
)

from shopsignals.llm.links import SimilarityLinkFinder
from shopsignals.llm.segments import SizeBands, signatures
from shopsignals.llm.shingles import ShingleSets
from shopsignals.llm.steps import join_narrow, filter_documents_by_id, settle, text_hash
from shopsignals.llm.tasks import Columns, map_texts
from shopsignals.plans.components import connected_components
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.session import get_shuffle_partitions

# Skip deletion neighbourhoods for sets that only probe posting lists up to this length.
_SHORT_POSTING_LIST_SIZE = 8

_SET_KEY = ["size", "fingerprint", "fingerprint_rest"]
_POSTING_LIST_KEY = ["signature", "deleted"]
_PLACEMENT_COLUMNS = ["set_id", "size", "visiting", "band", "segments", "reach"]


def jaccard_classes(
    docs: DataFrame, width: int = 5, percent: int = 80, block_shingles: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingles is at least
    ``percent`` / 100; shingles are compared by 64-bit hashes. ``n_links`` counts the rows linked to
    this one, and ``component_id`` is the smallest ID in its connected component. Since IDs may be
    null or duplicated, ``text_hash`` distinguishes their texts, and ``leads`` flags the
    representative (ID, text) pair of each component.

    Texts that are null or contain no words have no links. Duplicate rows count as separate
    documents, so they link to each other. ``component_id`` is null only if every ID in the
    component is null. Other columns are ignored. ``block_shingles`` bounds the work per task and
    does not affect the result.
    """
    shingler = _Shingler(width, SizeBands(percent))
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    texts = texts.withColumn("origin", struct("doc_id", text_hash()))
    doc_metadata = settle(shingler.describe(texts))
    sets = doc_metadata.filter(col("size") > 0).groupBy(*_SET_KEY, "exposures")
    sets = sets.agg(count("*").alias("copies"), F.min("origin").alias("origin"))
    sets = settle(sets.withColumn("set_id", monotonically_increasing_id()))

    candidates = _find_candidate_sets(texts, sets, shingler)
    groups = _group_candidates(*_build_probes_and_index(candidates, shingler))
    stars = settle(
        SimilarityLinkFinder(candidates, width, percent, block_shingles).stars(groups)
    )

    edges = stars.filter("set_id != root").selectExpr(
        "set_id AS first", "root AS second"
    )
    components = connected_components(edges).selectExpr("node AS set_id", "component")
    link_counts = stars.groupBy("set_id").agg(F.sum("links").alias("links"))
    classes = sets.join(components, "set_id", "left").join(
        link_counts, "set_id", "left"
    )
    classes = classes.select(
        *_SET_KEY,
        coalesce("component", "set_id").alias("class"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    members = doc_metadata.select("doc_id", "origin.text_hash", *_SET_KEY)
    return _label_components(members, classes.filter(col("n_links") > 0))


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one row with the smallest ID per ``jaccard_classes`` component, with all its columns."""
    linked = settle(classes.filter(col("n_links") > 0))
    representatives = linked.filter("leads")
    deduped = filter_documents_by_id(docs, representatives, keep=True).dropDuplicates(
        ["doc_id", "text"]
    )
    return filter_documents_by_id(docs, linked, keep=False).union(deduped)


class _Shingler:
    """Transforms that compute shingle set fingerprints and signatures from texts."""

    def __init__(self, width: int, bands: SizeBands) -> None:
        self._width, self._bands = width, bands

    def describe(self, texts: DataFrame) -> DataFrame:
        """Return each text's set key and its exposure in its own size band and the band below.

        Exposure is the most unshared segments a set can have and still match, or -1 if the set is
        not placed in that band.
        """

        def convert(batch: pa.RecordBatch) -> Columns:
            sets = ShingleSets(batch["text"], self._width)
            placements = [
                self._bands.place(sets.sizes, lower_band)
                for lower_band in (False, True)
            ]
            exposures = np.column_stack(
                [np.where(p.placed, p.exposure, -1) for p in placements]
            )
            key_columns = dict(zip(_SET_KEY, (sets.sizes, *sets.fingerprints())))
            passthrough = {"doc_id": batch["doc_id"], "origin": batch["origin"]}
            return {**passthrough, **key_columns, "exposures": exposures.tolist()}

        key_fields = ", ".join(f"{name} bigint" for name in _SET_KEY)
        origin_field = "origin struct<doc_id:bigint,text_hash:bigint>"
        schema = f"doc_id bigint, {origin_field}, {key_fields}, exposures array<int>"
        return map_texts(texts, convert, schema)

    def all_subsets(self, texts: DataFrame) -> DataFrame:
        """Return each subset's ``signature`` and ``owner`` (fingerprint, XOR 1 if lower band)."""

        def convert(batch: pa.RecordBatch) -> Columns:
            sets = ShingleSets(batch["text"], self._width)
            fingerprints, parts = sets.fingerprints()[0], []
            for lower_band in (False, True):
                subsets = signatures(
                    sets, self._bands.place(sets.sizes, lower_band), deleted=False
                )
                parts.append(
                    (subsets.signature, fingerprints[subsets.owner] ^ lower_band)
                )
            return dict(zip(("signature", "owner"), map(np.concatenate, zip(*parts))))

        return map_texts(
            texts.select("text"), convert, "signature bigint, owner bigint"
        )

    def entries(self, sets: DataFrame, deleted: bool) -> DataFrame:
        """Return each set's subset signatures, or its one-deletion signatures if ``deleted``.

        The ``at_home`` and ``below`` flags select the set's own size band and the band below it.
        """
        columns = [*_PLACEMENT_COLUMNS, "segment", "signature"]

        def convert(batch: pa.RecordBatch) -> Columns:
            shingles = ShingleSets(batch["text"], self._width)
            parts = []
            for lower_band, flag in enumerate(("at_home", "below")):
                mask = batch[flag].to_numpy(zero_copy_only=False)
                placement = self._bands.place(shingles.sizes, lower_band)._replace(
                    placed=mask
                )
                set_indices, *signature_cols = signatures(shingles, placement, deleted)
                set_cols = (
                    batch["set_id"].to_numpy(),
                    shingles.sizes,
                    np.full(len(batch), lower_band),
                )
                set_cols += (placement.band, placement.segments, placement.reach)
                parts.append(
                    [*(values[set_indices] for values in set_cols), *signature_cols]
                )
            return dict(zip(columns, map(np.concatenate, zip(*parts))))

        schema = ", ".join(f"{name} bigint" for name in columns)
        entries = map_texts(
            sets.select("set_id", "at_home", "below", "text"), convert, schema
        )
        return entries.withColumn("deleted", lit(deleted))


def _find_candidate_sets(
    texts: DataFrame, sets: DataFrame, shingler: _Shingler
) -> DataFrame:
    """Return sets that may match in their own band (``at_home``) or ``below``, with a text each."""
    owners = shingler.all_subsets(texts).groupBy("signature")
    owners = owners.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unshared = settle(owners.filter("owner = last_owner").groupBy("owner").count())

    placements = sets.select("*", posexplode("exposures").alias("visiting", "exposure"))
    placements = placements.withColumn(
        "owner", col("fingerprint").bitwiseXOR(col("visiting"))
    )
    eligible = placements.join(unshared, "owner", "left").filter(
        "coalesce(count, 0) <= exposure"
    )
    candidates = eligible.groupBy("set_id", "copies", "origin").agg(
        (F.min("visiting") == 0).alias("at_home"),
        (F.max("visiting") == 1).alias("below"),
    )
    joined = join_narrow(texts, settle(candidates), ["origin"], "inner").drop(
        "origin", "doc_id"
    )
    return settle(
        joined.repartition(
            get_shuffle_partitions(sets.sparkSession), "set_id"
        ).distinct()
    )


def _build_probes_and_index(
    candidates: DataFrame, shingler: _Shingler
) -> tuple[DataFrame, DataFrame]:
    """Return the posting lists each set probes and the inverted index of all postings."""
    subsets = settle(shingler.entries(candidates, deleted=False))
    index = subsets.filter("visiting = 0")
    posting_stats = settle(_lists(index))
    # In its own band, a set appears in each of its subsets' posting lists, so exclude it.
    num_others = col("length") - 1 + col("visiting")
    exact_matches = lookup(subsets, posting_stats, _POSTING_LIST_KEY).withColumns(
        {"length": num_others, "step": lit(1)}
    )
    exact_matches = settle(exact_matches.filter(col("length") > 0))
    probes = settle(_allocate_probes(exact_matches, steps=1))

    placement_key = ["set_id", "visiting", "band"]
    skewed = settle(
        probes.filter(col("length") > _SHORT_POSTING_LIST_SIZE)
        .select(placement_key)
        .distinct()
    )
    skewed_bands = [band for (band,) in skewed.select("band").distinct().collect()]
    if not skewed_bands:
        return probes, index

    def filter_to_skewed(df: DataFrame) -> DataFrame:
        return join_narrow(df, skewed, placement_key, "left_semi")

    def build_deletions(placements: DataFrame) -> DataFrame:
        flags = {"at_home": col("visiting") == 0, "below": col("visiting") == 1}
        selected = join_narrow(candidates, placements, ["set_id"], "inner").withColumns(
            flags
        )
        return shingler.entries(selected, deleted=True)

    queries = filter_to_skewed(subsets).withColumn("deleted", lit(True))
    band_sets = index.filter((col("segment") == 0) & col("band").isin(skewed_bands))
    deletion_index = build_deletions(settle(band_sets.select(placement_key))).select(
        "set_id", "size", *_POSTING_LIST_KEY
    )
    deletion_index = settle(
        lookup(
            deletion_index,
            queries.select(_POSTING_LIST_KEY).distinct(),
            _POSTING_LIST_KEY,
        )
    )
    near_matches = union_by_name(
        lookup(queries, _lists(deletion_index), _POSTING_LIST_KEY),
        lookup(
            build_deletions(skewed).withColumn("deleted", lit(False)),
            posting_stats,
            _POSTING_LIST_KEY,
        ),
    )
    refined_probes = _allocate_probes(
        union_by_name(
            filter_to_skewed(exact_matches), near_matches.withColumn("step", lit(2))
        ),
        steps=2,
    )
    unskewed_probes = join_narrow(probes, skewed, placement_key, "left_anti")
    return union_by_name(unskewed_probes, settle(refined_probes)), union_by_name(
        index, deletion_index
    )


def _lists(entries: DataFrame) -> DataFrame:
    return entries.groupBy(_POSTING_LIST_KEY).agg(
        count("*").alias("length"), F.min("set_id").alias("first")
    )


def _allocate_probes(candidate_probes: DataFrame, steps: int) -> DataFrame:
    """Select the posting lists for the ``reach + 1`` lowest-cost steps of each placement.

    A segment's first step probes identical subsets; its second probes those that differ by one
    shingle. A step's cost is the total length of its posting lists, and ``candidate_probes``
    contains only non-empty lists. The second step costs at least as much as the first, so it is
    never selected alone.
    """
    first_cost, second_cost = (
        expr(f"sum(if(step = {step}, length, 0))") for step in (1, 2)
    )
    costs = [first_cost, greatest(first_cost, second_cost)][:steps]
    segments = candidate_probes.repartition("set_id").groupBy(
        *_PLACEMENT_COLUMNS, "segment"
    )
    segments = segments.agg(
        collect_list(struct("step", *_POSTING_LIST_KEY, "length", "first")).alias(
            "lists"
        ),
        array(*costs).alias("costs"),
    )
    step_costs = segments.select(
        "*", posexplode("costs").alias("earlier_steps", "cost")
    )
    cost_window = Window.partitionBy("set_id", "visiting").orderBy(
        desc("cost"), desc("earlier_steps"), "segment"
    )
    num_to_skip = steps * col("segments") - col("reach") - 1
    selected = step_costs.withColumn(
        "taken", row_number().over(cost_window) > num_to_skip
    ).filter("taken")
    posting_lists = F.filter(
        "lists", lambda entry: entry["step"] == col("earlier_steps") + 1
    )
    return selected.select(*_PLACEMENT_COLUMNS, inline(posting_lists))


def _group_candidates(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Group each probing set (flagged ``probes``) with all sets in the posting lists it probes.

    Each set probes in only one group. It proposes the smallest set ID in its posting lists as the
    group ID, then takes the smallest ID proposed by any set that probes one of those lists. Near
    duplicates thus converge on one group, and a long posting list is replicated to a few groups
    rather than to every probing set.
    """

    def assign_group(column: str, df: DataFrame) -> DataFrame:
        return settle(
            df.withColumn("group", F.min(column).over(Window.partitionBy("set_id")))
        )

    probes = assign_group(
        "first", probes.select("set_id", "size", "first", *_POSTING_LIST_KEY)
    )
    proposals = probes.groupBy(_POSTING_LIST_KEY).agg(F.min("group").alias("proposed"))
    probes = assign_group("proposed", lookup(probes, proposals, _POSTING_LIST_KEY))
    postings = lookup(
        index, probes.select("group", *_POSTING_LIST_KEY).distinct(), _POSTING_LIST_KEY
    )
    member_key = ["group", "set_id", "size"]
    members = union_by_name(
        probes.select(*member_key, lit(True).alias("probes")),
        postings.select(member_key),
    )
    return settle(
        members.groupBy(member_key).agg((count("probes") > 0).alias("probes"))
    )


def _label_components(docs: DataFrame, linked_sets: DataFrame) -> DataFrame:
    docs = lookup(docs, linked_sets, _SET_KEY, "left")
    docs = settle(docs.select("doc_id", "text_hash", "size", "class", "n_links"))
    linked = docs.filter("class IS NOT NULL")
    singletons = docs.filter("class IS NULL")
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    representatives = linked.groupBy("class").agg(F.min(sort_key).alias("leader"))
    labelled = union_by_name(
        lookup(linked, representatives, ["class"]),
        singletons.withColumns({"leader": sort_key, "n_links": lit(0)}),
    )
    return labelled.select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        "n_links",
        "text_hash",
        (col("leader") == sort_key).alias("leads"),
    )
