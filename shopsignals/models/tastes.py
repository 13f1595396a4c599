"""User segmentation by the distribution of affinity scores across the top categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, sqrt, when

from shopsignals.functions.numbers import total
from shopsignals.operators.affinity import compute_category_scores
from shopsignals.plans.ranking import top_n
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import ResultWithReport, reports_to_dataframe, report


def cluster_users_by_category(
    log: DataFrame, num_segments: int = 8, num_categories: int = 8, seed: int = 1
) -> ResultWithReport:
    """Return each user's k-means ``segment`` and ``distance`` from its centroid.

    A user's feature vector holds their share of score in each of the top categories by total
    score. The report contains the size and centroid of every segment.
    """
    scores = materialize(compute_category_scores(log))
    category_totals = scores.groupBy("category").agg(F.sum("score").alias("score"))
    top_categories = top_n(
        category_totals, "score", ["category"], num_categories
    ).collect()
    share_cols = {f"share_{row['rank']}": row["category"] for row in top_categories}
    if not share_cols:
        empty_df = reports_to_dataframe(
            log.sparkSession, [], "user_id string, segment int, distance double"
        )
        return ResultWithReport(empty_df, report("taste_segments", segments=[]))

    user_shares = materialize(
        scores.filter(col("category").isin(*share_cols.values()))
        .groupBy("user_id")
        .agg(
            *(
                (
                    total(when(col("category") == c, col("score"))) / F.sum("score")
                ).alias(name)
                for name, c in share_cols.items()
            )
        )
        .sortWithinPartitions("user_id")
    )
    features = VectorAssembler(
        inputCols=list(share_cols), outputCol="features"
    ).transform(user_shares)
    # The default block solver fails when there are fewer distinct vectors than segments.
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, solver="row", predictionCol="segment"
    )
    clustered = k_means.fit(features).transform(features)

    # One row per segment, so the broadcast and the collect below are bounded.
    centroids = materialize(
        clustered.groupBy("segment").agg(
            count("*").alias("size"),
            *(avg(name).alias(f"mean_{name}") for name in share_cols),
        )
    )
    distance = sqrt(sum((col(name) - col(f"mean_{name}")) ** 2 for name in share_cols))
    users = clustered.join(broadcast(centroids), "segment").select(
        "user_id", "segment", distance.alias("distance")
    )
    segment_summaries = [
        {
            "segment": row["segment"],
            "size": row["size"],
            "mean": {
                category: row[f"mean_{name}"] for name, category in share_cols.items()
            },
        }
        for row in sorted(centroids.collect())
    ]
    return ResultWithReport(users, report("taste_segments", segments=segment_summaries))
