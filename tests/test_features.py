import pytest
from pyspark.ml import Pipeline, PipelineModel

from learnspark.config import Settings
from learnspark.features import queries, sql
from learnspark.features.categories import MAX_INLINE_CATEGORIES
from learnspark.features.encoding import Preprocessing
from learnspark.operators.bounded import SizeLimitError, create_local_df
from learnspark.sources.tables import read_table
from learnspark.stages import save_and_reload
from tests.support import assert_matches_sql, assert_rows, query_name, write_source


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.engineered_features, sql.ENGINEERED_FEATURES),
        (queries.impute_missing, sql.IMPUTE_MISSING),
        (queries.clip_outliers, sql.CLIP_OUTLIERS),
        (queries.encode_scoring_records, sql.ENCODE_SCORING_RECORDS),
        (queries.prepare_features, sql.PREPARE_FEATURES),
    ],
    ids=query_name,
)
def test_query_matches_sql(spark, source, query, statement):
    assert_matches_sql(query(spark, source), source, statement)


def test_feature_weights_come_from_settings(spark, tmp_path):
    source = write_source(
        tmp_path, purchase_training=[(1, "DE", 0, 50.0, 2, 3, 4, 1.0, 0)]
    )
    settings = Settings(
        minutes_watched_weight=1,
        days_on_platform_weight=2,
        courses_started_weight=-3,
        epsilon=1,
    )
    assert_rows(
        queries.engineered_features(spark, source, settings), [(1, 44.0, 1.0, 50.0)]
    )


def test_reloaded_pipeline_applies_fitted_statistics_to_new_rows(spark, output):
    schema = "x double, kind string"
    train_df = create_local_df(
        spark,
        zip([1.0, 2.0, 3.0, 4.0, 100.0], ["b", "a", "b", "a", None], strict=True),
        schema,
    )
    Pipeline(
        stages=[Preprocessing({"x": "x"}, ["kind"], fill=True, clip_factor=1.5)]
    ).fit(train_df).save(output)
    test_df = create_local_df(
        spark, [(None, None), (1000.0, "b"), (-1000.0, "unseen")], schema
    )
    features = [
        row.features for row in PipelineModel.load(output).transform(test_df).collect()
    ]
    # The training values clip to 1, 2, 3, 4, 7, with mean 3.4 and variance 4.24.
    scaled = [pytest.approx((value - 3.4) / 4.24**0.5) for value in (3, 7, -1)]
    assert features == [[scaled[0], 1, 0], [scaled[1], 0, 1], [scaled[2], 0, 0]]


def test_high_cardinality_categories_are_indexed_by_join(spark):
    num_categories = MAX_INLINE_CATEGORIES + 5
    train_df = spark.range(num_categories).selectExpr(
        "id", "format_string('%06d', id) as kind"
    )
    encoder = save_and_reload(
        spark, Preprocessing({}, ["kind"], fill=True).fit(train_df)
    )
    test_df = train_df.unionByName(
        create_local_df(spark, [(-1, "unseen"), (-2, None)], "id bigint, kind string")
    )
    entries_df = encoder.entries(test_df, "id").select("id", "feature_index")
    assert_rows(entries_df, [(-2, 0), *((i, i) for i in range(num_categories))])
    with pytest.raises(SizeLimitError, match="too many categories"):
        encoder.transform(test_df)


def test_all_null_columns_stay_null_after_imputation(spark, tmp_path):
    source = write_source(
        tmp_path, purchase_training=[(1, None, None, None, 1, 2, None, 4.0, 0)]
    )
    assert_rows(
        queries.impute_missing(spark, source),
        [(1, None, None, None, 1.0, 2.0, None, 4.0)],
    )
