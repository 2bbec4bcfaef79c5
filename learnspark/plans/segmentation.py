"""End-to-end learner segmentation using k-means, with Ward hierarchical clustering for comparison."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from learnspark.config import DEFAULTS, Settings
from learnspark.operators.bounded import create_local_df
from learnspark.segments.cells import choose_pivots, summarize_cells
from learnspark.segments.kmeans import nearest_cluster
from learnspark.segments.profiles import (
    TOP_ANSWERS,
    SegmentActions,
    playbook,
    build_segment_profiles,
)
from learnspark.segments.search import (
    ClusteringTrial,
    select_best_trial,
    evaluate_cluster_counts,
)
from learnspark.segments.silhouette import approx_silhouettes
from learnspark.segments.space import (
    ID_COLUMNS,
    LearnerFeatureSpace,
    build_feature_space,
)
from learnspark.segments.ward import ward_cluster
from learnspark.session import materialize, run_concurrently
from learnspark.sources import storage
from learnspark.sources.formats import read_rows, collect_as_dicts, write_csv
from learnspark.sources.tables import SCHEMAS

# Clustering method -> output column that holds its cluster ID.
CLUSTER_COLUMNS = {"kmeans": "kmeans_cluster", "hierarchical": "hier_cluster"}
PROFILE_FIELDS = ("segment_size", "paid_share", *TOP_ANSWERS)
SUMMARY_SCHEMA = (
    "method string, cluster_id int, silhouette double, cluster_size bigint, paid_share double, top_country string, "
    "top_goal string, top_learning_interest string, persona string"
)


def segment_learners(
    spark: SparkSession,
    survey_path: str,
    output_dir: str,
    exclude_cols: Collection[str] = ID_COLUMNS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster onboarding survey responses from a CSV or Parquet file, using all columns except `exclude_cols`.

    Writes the rows with their cluster IDs for each method, plus a JSON report. Returns one row per method and cluster.
    """
    feature_space = build_feature_space(
        materialize(read_rows(spark, survey_path, SCHEMAS["onboarding_survey"])),
        exclude_cols,
    ).projected()
    pivots = choose_pivots(feature_space.points, settings.segment_cells, settings.seed)
    cells = summarize_cells(feature_space.points, pivots)
    trials = evaluate_cluster_counts(
        feature_space.points, pivots, cells, seed=settings.seed
    )
    best_trial = select_best_trial(trials)
    cluster_exprs = {
        "kmeans_cluster": nearest_cluster(best_trial.centres),
        "hier_cluster": ward_cluster(pivots, cells, best_trial.k),
    }
    points = materialize(feature_space.points.withColumns(cluster_exprs))

    def compute_ward_silhouette() -> float:
        scored = approx_silhouettes(points, pivots, ["hier_cluster"])
        return scored.selectExpr("sum(weight * silhouettes[0]) / sum(weight)").first()[
            0
        ]

    def write_and_profile(method: str, cluster_col: str) -> list[dict]:
        clustered_df = feature_space.for_rows(points, cluster_col).select(
            *feature_space.rows.columns, cluster_col
        )
        write_csv(clustered_df, f"{output_dir}/segmentation_with_{method}")
        profiles = playbook(
            build_segment_profiles(clustered_df, cluster_col)
        ).withColumnRenamed(cluster_col, "cluster_id")
        with_action_lists = profiles.withColumns(
            {field: split(field, "\n") for field in SegmentActions._fields}
        )
        return collect_as_dicts(with_action_lists.orderBy("cluster_id"))

    jobs = [partial(write_and_profile, *item) for item in CLUSTER_COLUMNS.items()]
    ward_score, *profile_results = run_concurrently(
        spark, [compute_ward_silhouette, *jobs]
    )
    profiles = dict(zip(CLUSTER_COLUMNS, profile_results, strict=True))
    silhouettes = {"kmeans": best_trial.silhouette, "hierarchical": ward_score}
    storage.write_json(
        spark,
        f"{output_dir}/segmentation_report.json",
        _build_report(feature_space, trials, silhouettes, profiles),
    )

    def build_summary_row(method: str, profile: dict) -> tuple:
        persona = profile["persona"] if method == "kmeans" else None
        return (
            method,
            profile["cluster_id"],
            silhouettes[method],
            *map(profile.get, PROFILE_FIELDS),
            persona,
        )

    return create_local_df(
        spark,
        [build_summary_row(m, profile) for m in profiles for profile in profiles[m]],
        SUMMARY_SCHEMA,
    )


def _build_report(
    feature_space: LearnerFeatureSpace,
    trials: list[ClusteringTrial],
    silhouettes: dict,
    profiles: dict[str, list[dict]],
) -> dict:
    def index_by_cluster(method: str, fields: Collection[str]) -> dict:
        return {
            profile["cluster_id"]: {name: profile[name] for name in fields}
            for profile in profiles[method]
        }

    return {
        "input": {
            "rows": trials[0].learners,
            "columns": len(feature_space.rows.columns),
            "numeric": [feature.name for feature in feature_space.encoder.numeric],
            "categorical": [
                feature.name for feature in feature_space.encoder.categorical
            ],
        },
        "projection": {
            "components": len(feature_space.projection.shares),
            "variance": float(feature_space.projection.shares.sum()),
        },
        "search": {
            "silhouette_by_k": {trial.k: trial.silhouette for trial in trials},
            "best_k": select_best_trial(trials).k,
        },
        "methods": {
            method: {
                "silhouette": silhouettes[method],
                "profiles": index_by_cluster(method, PROFILE_FIELDS),
            }
            for method in profiles
        },
        "playbook": index_by_cluster("kmeans", ("persona", *SegmentActions._fields)),
    }
