import numpy as np
import pandas as pd
import pytest

from learnspark.features.engineered import MEASURES
from learnspark.operators.bounded import create_local_df
from learnspark.segments import kmeans, profiles, queries, search, sql
from learnspark.segments.cells import choose_pivots, summarize_cells
from learnspark.segments.silhouette import approx_silhouettes
from learnspark.segments.space import build_feature_space
from learnspark.segments.ward import ward_cluster, ward_labels
from learnspark.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows, frame, write_source

ANSWER_COLUMNS = [
    "onboarding_country",
    "onboarding_goals_label",
    "onboarding_learn_label",
]
POINTS_SCHEMA = "point_id bigint, weight double, vector array<double>, cluster int"


def encode_answers(source):
    """Return the imputed survey rows sorted by `row_id`, and their encoded feature matrix."""
    rows = pd.read_parquet(f"{source}/onboarding_survey.parquet").sort_values(
        "row_id", ignore_index=True
    )
    rows = rows.fillna(
        {
            "user_paid": rows.user_paid.median(),
            **{name: rows[name].mode()[0] for name in ANSWER_COLUMNS},
        }
    )
    scaled_paid = (rows.user_paid - rows.user_paid.mean()) / rows.user_paid.std(ddof=0)
    return rows, np.c_[scaled_paid, pd.get_dummies(rows[ANSWER_COLUMNS], dtype=float)]


def project_answers(source):
    _, vectors = encode_answers(source)
    centred = vectors - vectors.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    components = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in axes[: np.argmax(variance_ratios.cumsum() > 0.9) + 1]
    ]
    return centred @ np.transpose(components), variance_ratios[: len(components)]


def silhouettes(vectors, labels):
    """Compute each row's exact silhouette score from all pairwise distances."""
    labels, scores = np.asarray(labels), []
    for vector, label in zip(vectors, labels, strict=True):
        distances, size = (
            np.linalg.norm(vectors - vector, axis=1),
            (labels == label).sum(),
        )
        intra_distance = distances[labels == label].sum() / max(size - 1, 1)
        inter_distance = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if size > 1
            else 0.0
        )
    return pd.Series(scores)


def inertia(vectors, labels):
    return sum(
        vectors[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def reference_ward(vectors, num_clusters):
    """Return Ward cluster labels by repeatedly merging the pair that increases inertia the least."""
    labels = np.unique(vectors.round(9), axis=0, return_inverse=True)[1]
    while len(cluster_ids := np.unique(labels)) > num_clusters:
        sizes = np.bincount(labels)[cluster_ids]
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in cluster_ids]
        )
        costs = np.square(centroids[:, None] - centroids).sum(axis=2) / (
            1 / sizes[:, None] + 1 / sizes
        )
        np.fill_diagonal(costs, np.inf)
        target_index, source_index = np.unravel_index(costs.argmin(), costs.shape)
        labels[labels == cluster_ids[source_index]] = cluster_ids[target_index]
    return labels


def best_kmeans_inertia(vectors, num_clusters, num_restarts=150):
    """Return the lowest inertia across randomly initialized k-means runs."""
    rng = np.random.default_rng(num_clusters)
    distinct_vectors = np.unique(vectors, axis=0)
    inertias = []
    for _ in range(num_restarts):
        centroids = rng.choice(distinct_vectors, num_clusters, replace=False)
        for _ in range(12):
            labels = (
                np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T
            ).argmin(axis=1)
            centroids = np.array(
                [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(inertia(vectors, labels))
    return min(inertias)


def to_sorted_pandas(df):
    return frame(df).sort_values("row_id", ignore_index=True)


def test_principal_components_match_svd(spark, source):
    scores, variance_ratios = project_answers(source)
    actual = frame(queries.principal_components(spark, source)).pivot(
        index="row_id", columns="component_no"
    )
    np.testing.assert_allclose(actual.component_score, scores, atol=1e-8)
    np.testing.assert_allclose(actual.explained_variance_ratio.iloc[0], variance_ratios)


def test_kmeans_converges_with_rows_assigned_to_nearest_centroid(spark, source):
    vectors = project_answers(source)[0]
    actual = to_sorted_pandas(queries.kmeans_segments(spark, source))
    centroids = np.array(
        [vectors[actual.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    np.testing.assert_allclose(
        actual.squared_distance,
        np.square(vectors[:, None] - centroids).sum(axis=2).min(axis=1),
    )


def test_cluster_count_search_metrics_match_kmeans_segments(spark, source):
    vectors = project_answers(source)[0]
    labels = to_sorted_pandas(queries.kmeans_segments(spark, source)).cluster_id
    trials = frame(queries.choose_cluster_count(spark, source)).set_index("k")
    assert (
        list(trials.index) == list(range(2, 9))
        and trials.inertia.is_monotonic_decreasing
    )
    assert list(trials.index[trials.is_best]) == [trials.silhouette.idxmax()]
    expected = [
        len(vectors),
        inertia(vectors, labels),
        silhouettes(vectors, labels).mean(),
    ]
    assert list(trials.loc[4, ["learners", "inertia", "silhouette"]]) == pytest.approx(
        expected
    )


def test_weighted_ward_matches_reference_on_duplicated_rows():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 3))
    weights = rng.integers(1, 6, 60)
    actual = ward_labels(vectors, weights.astype(float), 5).repeat(weights)
    assert (
        len(
            set(
                zip(
                    actual,
                    reference_ward(vectors.repeat(weights, axis=0), 5),
                    strict=True,
                )
            )
        )
        == 5
    )


@pytest.mark.parametrize("folder", ["small_sample", "awkward"])
def test_ward_segments_match_reference_inertia(spark, request, folder):
    source = request.getfixturevalue(folder)
    vectors = project_answers(source)[0]
    actual = to_sorted_pandas(queries.ward_segments(spark, source))
    assert inertia(vectors, actual.cluster_id) == pytest.approx(
        inertia(vectors, reference_ward(vectors, 4))
    )
    assert (
        actual.cluster_size == actual.groupby("cluster_id").row_id.transform("size")
    ).all()


def test_recovers_synthetic_clusters_and_silhouette_with_few_cells(spark):
    rng = np.random.default_rng(5)
    true_labels = rng.integers(0, 3, 1500)
    vectors = rng.standard_t(5, (1500, 4)) + 25 * np.eye(4)[true_labels]
    points_df = create_local_df(
        spark,
        [(n, 1.0, v, int(true_labels[n])) for n, v in enumerate(vectors.tolist())],
        POINTS_SCHEMA,
    )
    pivots = choose_pivots(points_df, 200)
    cells = summarize_cells(points_df, pivots)
    assert len(pivots) <= 200 and cells.weights.sum() == 1500

    for cluster_expr in (
        kmeans.nearest_cluster(kmeans.fit_kmeans(points_df, cells, [3])[3]),
        ward_cluster(pivots, cells, 3),
    ):
        pairs = points_df.select("cluster", cluster_expr).distinct().collect()
        assert sorted(label for _, label in pairs) == [0, 1, 2]
    estimate = (
        approx_silhouettes(points_df, pivots, ["cluster"])
        .selectExpr("avg(silhouettes[0])")
        .first()[0]
    )
    assert estimate == pytest.approx(
        silhouettes(vectors, true_labels).mean(), abs=0.005
    )


def test_error_bounds_hold_with_more_points_than_cells(spark, sample):
    vectors = project_answers(sample)[0]
    space = build_feature_space(
        read_table(spark, sample, "onboarding_survey")
    ).projected()
    pivots = choose_pivots(space.points, space.points.count() // 2)
    cells = summarize_cells(space.points, pivots)

    def collect_labels(cluster_expr):
        return to_sorted_pandas(
            space.for_rows(space.points.withColumn("cluster", cluster_expr), "cluster")
        ).cluster

    for trial in search.evaluate_cluster_counts(space.points, pivots, cells, [2, 4, 8]):
        assert trial.inertia <= (1.05 if trial.k == 4 else 1.15) * best_kmeans_inertia(
            vectors, trial.k
        )
        exact = silhouettes(
            vectors, collect_labels(kmeans.nearest_cluster(trial.centres))
        ).mean()
        assert trial.silhouette == pytest.approx(exact, abs=0.02)
    assert inertia(
        vectors, collect_labels(ward_cluster(pivots, cells, 4))
    ) <= 1.1 * inertia(vectors, reference_ward(vectors, 4))


def test_exact_silhouettes_match_pairwise_reference(spark, source):
    rows, vectors = encode_answers(source)
    scores = silhouettes(vectors, pd.factorize(rows.onboarding_goals_label)[0])
    scores_by_goal = scores.groupby(rows.onboarding_goals_label)
    expected = [
        (goal, len(group), group.mean(), scores.mean())
        for goal, group in scores_by_goal
    ]
    assert_rows(queries.silhouette_exact(spark, source), expected)


def test_approx_silhouettes_are_close_to_pairwise_reference(spark, source):
    rows = pd.read_parquet(f"{source}/purchase_training.parquet").dropna(
        subset=MEASURES, ignore_index=True
    )
    measures = rows[list(MEASURES)]
    scores = silhouettes(
        (measures / measures.std(ddof=0).replace(0, 1)).to_numpy(), rows.purchased
    )
    expected = [
        (label, len(group), group.mean(), scores.mean())
        for label, group in scores.groupby(rows.purchased)
    ]
    assert_rows(queries.silhouette_approx(spark, source), expected, tolerance=0.005)


def test_identical_answers_give_null_silhouette_and_empty_cluster_count_search(
    spark, tmp_path
):
    source = write_source(
        tmp_path, onboarding_survey=[(n, n, None, "DE", "Goal", None) for n in range(3)]
    )
    assert_rows(queries.silhouette_exact(spark, source), [("Goal", 3, None, None)])
    assert queries.choose_cluster_count(spark, source).isEmpty()


def test_learners_are_assigned_to_nearest_goal_centroid(spark, source):
    rows, vectors = encode_answers(source)
    centroids = pd.DataFrame(vectors).groupby(rows.onboarding_goals_label).mean()
    distances = np.linalg.norm(vectors[:, None] - centroids.to_numpy(), axis=2)
    actual = to_sorted_pandas(queries.assign_to_segments(spark, source))
    assert list(actual.segment) == list(
        centroids.index[distances.round(9).argmin(axis=1)]
    )
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-6)


def test_profiles_match_sql(spark, source):
    assert_matches_sql(
        queries.segment_profiles(spark, source), source, sql.SEGMENT_PROFILES
    )


def test_missing_columns_give_null_profile_fields(spark):
    members_df = create_local_df(
        spark,
        [(1, "b"), (1, "a"), (1, None), (1, None)],
        "segment int, onboarding_country string",
    )
    assert_rows(
        profiles.build_segment_profiles(members_df, "segment"),
        [(1, 4, None, "a", None, None)],
    )


def test_playbook_selects_persona_by_paid_share_and_extra_actions_by_top_answers(
    spark, tmp_path
):
    answers_by_country = {
        "A": ([1, 1, 1, 1, 0, None], "Be a DATA Scientist!", "Business analysis"),
        "B": ([1, 0, 0, 0, 0], None, "BUSINESS ANALYSIS"),
        "b": ([1, 0], "data science", "SQL"),
        None: ([None], None, None),
    }
    answers = [
        (paid, country, *labels)
        for country, (paid_flags, *labels) in answers_by_country.items()
        for paid in paid_flags
    ]
    source = write_source(
        tmp_path,
        onboarding_survey=[(n, n, *answer) for n, answer in enumerate(answers)],
    )
    playbook = {
        row.segment: row for row in queries.segment_playbook(spark, source).collect()
    }
    assert {segment: row[1:6] for segment, row in playbook.items()} == {
        "A": (0.8, "Committed Career Accelerator", True, True, 5),
        "B": (0.2, "Exploring Free Learner", False, True, 4),
        "b": (0.5, "Hybrid Progress Learner", False, False, 3),
        None: (None, "Hybrid Progress Learner", False, False, 3),
    }
    assert all(
        len(actions.split("\n")) == row.action_count
        for row in playbook.values()
        for actions in row[6:]
    )
    assert (
        playbook["A"].retention_ideas.split("\n")[-1]
        == playbook["B"].retention_ideas.split("\n")[-1]
    )
    extra_strategies = [
        actions.marketing_strategies[0]
        for *_, actions in profiles.EXTRA_ACTIONS.values()
    ]
    assert (
        playbook["A"].marketing_strategies.split("\n")[3:] == extra_strategies
        and "goal" in extra_strategies[0]
    )
