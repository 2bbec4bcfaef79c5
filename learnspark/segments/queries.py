"""Segmentation queries over the onboarding survey in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, get, lit, posexplode

from learnspark.features.encoding import Preprocessing
from learnspark.features.engineered import LABEL, MEASURES
from learnspark.functions.numbers import number_sql
from learnspark.operators.bounded import create_local_df
from learnspark.operators.joins import skew_aware_join
from learnspark.segments import assignment, kmeans, profiles, search, silhouette
from learnspark.segments.cells import choose_pivots, summarize_cells
from learnspark.segments.space import LearnerFeatureSpace, build_feature_space
from learnspark.segments.ward import ward_cluster
from learnspark.session import materialize, spread
from learnspark.sources.tables import read_table

GOAL_COLUMN = "answers.onboarding_goals_label"


def principal_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each learner's scores on the principal components needed to explain 90% of the variance."""
    space = _load_onboarding_space(spark, sf_dir).projected()
    scores = space.for_rows(space.points, "vector").select(
        "row_id", posexplode("vector")
    )
    variance_ratio = get(lit(space.projection.shares.tolist()), "pos")
    return scores.withColumn("explained_variance_ratio", variance_ratio).selectExpr(
        "row_id",
        "pos + 1 as component_no",
        "col as component_score",
        "explained_variance_ratio",
    )


def kmeans_segments(spark: SparkSession, sf_dir: str, k: int = 4) -> DataFrame:
    """Return each learner's k-means cluster and squared distance to its centroid."""
    space = _load_onboarding_space(spark, sf_dir).projected()
    centres = kmeans.fit_kmeans(
        space.points, summarize_cells(space.points, choose_pivots(space.points)), [k]
    )[k]
    columns = {
        "cluster_id": kmeans.nearest_cluster(centres),
        "squared_distance": kmeans.squared_gap(centres),
    }
    return space.for_rows(space.points.withColumns(columns), *columns).select(
        "row_id", *columns
    )


def choose_cluster_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the k-means inertia and silhouette score for k from 2 to 8, flagging the best k."""
    points = _load_onboarding_space(spark, sf_dir).projected().points
    pivots = choose_pivots(points)
    trials = search.evaluate_cluster_counts(
        points, pivots, summarize_cells(points, pivots)
    )
    rows = [
        (
            t.k,
            t.learners,
            t.inertia,
            t.silhouette,
            t is search.select_best_trial(trials),
        )
        for t in trials
    ]
    return create_local_df(
        spark,
        rows,
        "k int, learners bigint, inertia double, silhouette double, is_best boolean",
    )


def ward_segments(spark: SparkSession, sf_dir: str, k: int = 4) -> DataFrame:
    """Return each learner's Ward cluster and the size of that cluster."""
    space = _load_onboarding_space(spark, sf_dir).projected()
    pivots = choose_pivots(space.points)
    points = space.points.withColumn(
        "cluster_id", ward_cluster(pivots, summarize_cells(space.points, pivots), k)
    )
    sizes = points.groupBy("cluster_id").agg(
        expr("bigint(sum(weight)) as cluster_size")
    )
    # Safe to broadcast: there is only one row per cluster.
    points_with_sizes = points.join(broadcast(sizes), "cluster_id")
    return space.for_rows(points_with_sizes, *sizes.columns).select(
        "row_id", *sizes.columns
    )


def silhouette_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact mean silhouette scores for learners grouped by onboarding goal."""
    scored = silhouette.exact_silhouettes(
        _load_onboarding_space(spark, sf_dir), GOAL_COLUMN
    )
    return silhouette.mean_silhouette_by_cluster(scored).withColumnRenamed(
        "cluster", "segment"
    )


def silhouette_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the mean silhouette scores of buyers and non-buyers on the six standardized measures."""
    learners = read_table(spark, sf_dir, "purchase_training").dropna(subset=MEASURES)
    encoder = Preprocessing({name: number_sql(name) for name in MEASURES}).fit(learners)
    distinct = learners.groupBy(LABEL, *MEASURES).agg(
        expr("min(row_id) point_id"), expr("double(count(*)) weight")
    )
    encoded = encoder.transform(spread(distinct, "point_id"))
    points = materialize(
        encoded.selectExpr(
            "point_id", "weight", "features as vector", f"{LABEL} as cluster"
        )
    )
    scored = silhouette.approx_silhouettes(points, choose_pivots(points), ["cluster"])
    means = silhouette.mean_silhouette_by_cluster(
        scored.withColumn("silhouette", expr("silhouettes[0]"))
    )
    return means.withColumnRenamed("cluster", LABEL)


def assign_to_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each learner to the nearest goal centroid, which may differ from their stated goal."""
    space = _load_onboarding_space(spark, sf_dir)
    assigned = assignment.assign(
        space.points, assignment.compute_segment_centroids(space.points, GOAL_COLUMN)
    )
    labelled = space.for_rows(assigned, "segment", "distance")
    return labelled.selectExpr(
        "row_id", "user_id", "segment", "round(distance, 6) as distance"
    )


def segment_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile learners by registration year, using year 0 when the date is unknown."""
    students = read_table(spark, sf_dir, "student_info")
    registration_years = students.selectExpr(
        "student_id as user_id", "year(date_registered) as segment"
    )
    members = skew_aware_join(
        read_table(spark, sf_dir, "onboarding_survey"),
        registration_years,
        "user_id",
        "left",
    )
    return profiles.build_segment_profiles(members.fillna(0, ["segment"]), "segment")


def segment_playbook(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a learner persona with marketing and retention actions for each country."""
    members = read_table(spark, sf_dir, "onboarding_survey").withColumn(
        "segment", col("onboarding_country")
    )
    return profiles.playbook(profiles.build_segment_profiles(members, "segment")).drop(
        "segment_size", *profiles.TOP_ANSWERS
    )


def _load_onboarding_space(spark: SparkSession, source: str) -> LearnerFeatureSpace:
    return build_feature_space(read_table(spark, source, "onboarding_survey"))
