import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from learnspark.config import Settings
from learnspark.features import sparse
from learnspark.features.categories import MAX_INLINE_CATEGORIES, CategoricalFeature
from learnspark.features.encoding import FeatureEncoder, NumericFeature, Preprocessing
from learnspark.features.sparse import MISSING_INDEX, SparseLayout
from learnspark.models.logistic import fit_logistic
from learnspark.operators.bounded import create_local_df


def test_sparse_representations_match_dense_encoding(spark):
    vocabularies = {"kind": list("abcdefghij"), "blank": [], "size": ["l", "s"]}
    categorical_features = [
        CategoricalFeature(name, vocabulary=vocab)
        for name, vocab in vocabularies.items()
    ]
    encoder = FeatureEncoder([NumericFeature("x", "x")], categorical_features)
    rows = [(-2.0, "a", None, "s"), (0.0, "j", "new", "l"), (3.0, "new", None, None)]
    df = create_local_df(
        spark, rows, "x double, kind string, blank string, size string"
    )
    dense = np.array([row.features for row in encoder.transform(df).collect()])
    layout = encoder.layout
    encoded_df = encoder.sparse(df)

    features, sq_norms = map(
        np.array,
        zip(*encoded_df.selectExpr("features", layout.power_sum_sql(2)).collect()),
    )
    assert np.array_equal(layout.dense(features), dense) and np.array_equal(
        sq_norms, np.square(dense).sum(axis=1)
    )
    positions, slots = layout.locate(np.arange(layout.width))
    assert np.array_equal(
        np.where(
            slots == MISSING_INDEX,
            features[:, positions],
            features[:, positions] == slots,
        ),
        dense,
    )
    vectors = [row.features for row in layout.for_mllib(encoded_df).collect()]
    assert all(isinstance(vector, SparseVector) for vector in vectors)
    assert np.array_equal([vector.toArray() for vector in vectors], dense)


@pytest.mark.parametrize("sizes", [(), (5,)])
def test_dense_batches_respect_cell_limit(monkeypatch, sizes):
    monkeypatch.setattr(sparse, "DENSE_CELLS", 20)
    layout = SparseLayout(2, sizes)
    rows = np.random.default_rng(0).integers(6, size=(25, 2 + len(sizes)))
    batches = list(layout.dense_parts(rows))
    assert max(batch.size for batch in batches) <= 20 and np.array_equal(
        np.concatenate(batches), layout.dense(rows)
    )


def test_logistic_model_fits_categories_above_inline_limit(spark):
    cardinality = MAX_INLINE_CATEGORIES + 6
    train_df = spark.range(cardinality, numPartitions=2).selectExpr(
        "string(id) as kind", "int(id % 2) as purchased"
    )
    model = fit_logistic(
        train_df,
        Preprocessing({}, ["kind"]).fit(train_df),
        Settings(logistic_max_iter=5),
    )
    assert len(model.weights) == cardinality
    assert (
        model.transform(train_df)
        .filter("(probability > 0.5) = (purchased = 1)")
        .count()
        == cardinality
    )
