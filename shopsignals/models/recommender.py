"""Product recommendations by matrix factorisation of affinity scores.

Alternating least squares (ALS) for implicit feedback (Hu, Koren and Volinsky, ICDM 2008) learns a
latent factor vector for every user and product from all of their scores. Scoring every user-product
pair would be quadratic, so users are clustered by their normalised vectors, candidate products are
selected once per cluster, and the candidates are reranked with each user's own vector.
"""

from __future__ import annotations

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    from_json,
    lit,
    log1p,
    posexplode,
    sequence,
    size,
)

from shopsignals.operators.affinity import (
    USER_PRODUCT,
    compute_product_scores,
    get_weighted_events,
)
from shopsignals.operators.periods import is_held_out
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.ordered import rank_within_groups
from shopsignals.plans.ranking import top_k, top_n
from shopsignals.plans.scratch import materialize
from shopsignals.plans.sizing import estimate_num_partitions
from shopsignals.reporting import ResultWithReport, report

NUM_FACTORS = 16

# Number of products per page of the popularity ranking.
PAGE_SIZE = 16
# Number of popular products beyond the top k that are considered for every user.
POPULAR_HEAD_MARGIN = 64


def learn_recommendations(log: DataFrame, k: int = 5) -> ResultWithReport:
    """Recommend ``k`` unseen products per user, training on all but the holdout weeks.

    The report compares the number of hits in the holdout weeks with a popularity baseline.
    """
    held_out = is_held_out(log)
    scores = materialize(compute_product_scores(log.filter(~held_out)))
    baseline_recs = materialize(recommend_popular_unseen(scores, k))
    model_recs = materialize(recommend(scores, baseline_recs, k))

    all_recs = union_by_name(
        model_recs.withColumn("learned", lit(True)),
        baseline_recs.withColumn("learned", lit(False)),
    )
    holdout_pairs = (
        get_weighted_events(log.filter(held_out)).select(*USER_PRODUCT).distinct()
    )
    hits = all_recs.join(holdout_pairs, USER_PRODUCT).agg(
        count_if("learned").alias("hits"),
        count_if(~col("learned")).alias("baseline_hits"),
    )
    return ResultWithReport(
        model_recs, report("learned_recommendations", **hits.first().asDict())
    )


def recommend(
    scores: DataFrame,
    fallback: DataFrame,
    k: int = 5,
    num_clusters: int = 64,
    num_candidates: int = 100,
) -> DataFrame:
    """Return each user's top ``k`` unseen products, ranked by ``predicted`` score.

    Users are grouped into ``num_clusters`` clusters with ``num_candidates`` candidate products each.
    If a user has already seen nearly all of their candidates, the ranked ``fallback`` products fill
    the remaining slots with a score of 0.
    """
    if scores.isEmpty():
        return fallback.select(
            "user_id", "rank", "product_id", lit(0.0).alias("predicted")
        )
    users, products = _compute_latent_factors(scores)
    users, centroids = _cluster_users(users, num_clusters)
    scored = products.select("*", posexplode(centroids).alias("taste", "centre"))
    scored = scored.select(
        *products.columns,
        "taste",
        _dot_product("centre", "product_vector").alias("fit"),
    )
    cluster_candidates = top_k(
        scored, ["taste"], [desc("fit"), "product_id"], num_candidates
    )
    predictions = _score_unseen_products(
        materialize(users), materialize(cluster_candidates), scores, num_candidates
    )
    top_predictions = top_k(
        predictions, ["user_id"], [desc("predicted"), "product_id"], k
    ).drop("rank")
    candidates = (
        union_by_name(top_predictions, fallback.withColumn("predicted", lit(0.0)))
        .groupBy(*USER_PRODUCT)
        .agg(
            F.max("predicted").alias("predicted"), F.min("rank").alias("fallback_rank")
        )
    )
    sort_order = [desc("predicted"), asc_nulls_last("fallback_rank"), "product_id"]
    recommendations = top_k(candidates, ["user_id"], sort_order, k)
    return recommendations.select("user_id", "rank", "product_id", "predicted")


def recommend_popular_unseen(scores: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most popular products, by user count, that each user has no score for.

    The head of the popularity ranking covers nearly all users. For the rest, the results lie within
    the top ``k`` ranks plus one per seen product, so only the pages covering those ranks are joined.
    """
    product_counts = materialize(scores.groupBy("product_id").count())
    most_popular = top_n(
        product_counts, "count", ["product_id"], k + POPULAR_HEAD_MARGIN
    ).collect()
    most_popular = [row["product_id"] for row in sorted(most_popular)]
    seen = scores.filter(col("product_id").isin(most_popular)).groupBy("user_id")
    seen = seen.agg(collect_list("product_id").alias("touched"))
    users = scores.select("user_id").distinct().join(seen, "user_id", "left")
    unseen = array_except(
        lit(most_popular).cast("array<string>"), coalesce("touched", array())
    )
    users = materialize(
        users.select("user_id", F.slice(unseen, 1, k).alias("products"))
    )

    has_k_products = size("products") == k
    head_recs = users.filter(has_k_products).select("user_id", posexplode("products"))
    head_recs = head_recs.selectExpr("user_id", "col AS product_id", "pos + 1 AS rank")
    remaining_users = materialize(users.filter(~has_k_products).select("user_id"))
    if remaining_users.isEmpty():
        return head_recs
    return union_by_name(
        head_recs,
        _paginate_unseen_products(
            lookup(scores, remaining_users, ["user_id"], "left_semi"), product_counts, k
        ),
    )


def _paginate_unseen_products(
    scores: DataFrame, product_counts: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen products by ``count`` from the full popularity ranking."""
    product_counts = product_counts.withColumn("list", lit(0))
    ranked_products = rank_within_groups(
        product_counts, ["list"], [desc("count"), "product_id"]
    ).select(
        "product_id",
        col("rank").alias("place"),
        ceil(col("rank") / PAGE_SIZE).alias("page"),
    )
    pages = sequence(lit(1), ceil((col("count") + k) / PAGE_SIZE))
    user_pages = scores.groupBy("user_id").count().withColumn("page", explode(pages))
    unseen = (
        lookup(user_pages, ranked_products, ["page"])
        .filter(col("place") <= col("count") + k)
        .join(scores, USER_PRODUCT, "left_anti")
    )
    return top_k(unseen, ["user_id"], ["place"], k).select(*USER_PRODUCT, "rank")


def _score_unseen_products(
    users: DataFrame, candidates: DataFrame, scores: DataFrame, num_candidates: int
) -> DataFrame:
    """Compute each user's ``predicted`` score for the unseen ``candidates`` of their cluster.

    The candidate lists have a fixed size, so they are broadcast. The output is partitioned by user,
    so the top rows can be selected without shuffling the rest.
    """
    candidate_scores = scores.join(
        broadcast(candidates.select("product_id")), "product_id", "left_semi"
    )
    seen = candidate_scores.groupBy("user_id").agg(
        collect_list("product_id").alias("touched")
    )
    return (
        users.join(seen.hint("merge"), "user_id", "left")
        .repartition(
            estimate_num_partitions(users.sparkSession, users.count() * num_candidates),
            "user_id",
        )
        .join(broadcast(candidates), "taste")
        .filter(col("touched").isNull() | ~array_contains("touched", col("product_id")))
        .select(
            *USER_PRODUCT,
            _dot_product("user_vector", "product_vector").alias("predicted"),
        )
    )


def _compute_latent_factors(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return each user's ``user_vector`` and each product's ``product_vector``."""
    ratings = scores.withColumn("rating", log1p("score"))
    id_mappings = {}
    for entity in ("user", "product"):
        ids = materialize(
            scores.select(f"{entity}_id", lit(0).alias("list")).distinct()
        )
        indexed_ids = rank_within_groups(ids, ["list"], [f"{entity}_id"]).select(
            f"{entity}_id", "rank"
        )
        id_mappings[entity] = materialize(indexed_ids.toDF(f"{entity}_id", entity))
        ratings = lookup(ratings, id_mappings[entity], [f"{entity}_id"])

    als = ALS(
        rank=NUM_FACTORS,
        implicitPrefs=True,
        alpha=2.0,
        regParam=0.3,
        itemCol="product",
        seed=1,
    )
    model = als.setNumBlocks(scores.sparkSession.sparkContext.defaultParallelism).fit(
        ratings
    )
    users, products = (
        materialize(
            factors.toDF(entity, f"{entity}_vector")
            .join(id_mappings[entity], entity)
            .drop(entity)
        )
        for entity, factors in (
            ("user", model.userFactors),
            ("product", model.itemFactors),
        )
    )
    return users, products


def _cluster_users(users: DataFrame, num_clusters: int) -> tuple[DataFrame, Column]:
    """Return the users with their cluster id in ``taste``, and the centroids as a constant array."""
    normalized = Normalizer(inputCol="vector", outputCol="features").transform(
        users.withColumn("vector", array_to_vector("user_vector"))
    )
    model = KMeans(k=num_clusters, seed=1, solver="row", predictionCol="taste").fit(
        normalized
    )
    centroids_json = json.dumps(
        [centroid.tolist() for centroid in model.clusterCenters()]
    )
    clustered = model.transform(normalized).select(*users.columns, "taste")
    return clustered, from_json(lit(centroids_json), "array<array<double>>")


def _dot_product(left_col: str, right_col: str) -> Column:
    return expr(
        " + ".join(
            f"double({left_col}[{i}]) * {right_col}[{i}]" for i in range(NUM_FACTORS)
        )
    )
