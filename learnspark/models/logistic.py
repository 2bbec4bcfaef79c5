"""L2-regularized logistic regression, fitted with MLlib and scored as a single SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from learnspark.config import DEFAULTS, Settings
from learnspark.features.encoding import FeatureEncoder
from learnspark.functions.numbers import double_literal
from learnspark.models.examples import require_examples, sparse_examples
from learnspark.stages import Stage

SOLVER_TOLERANCE = 1e-9


@dataclass(eq=False)
class LogisticModel(Stage):
    """Adds `margin` (the log-odds) and `probability` columns. There is one weight per encoded feature."""

    encoder: FeatureEncoder
    weights: Sequence[float]
    intercept: float

    def _transform(self, learners: DataFrame) -> DataFrame:
        weights = map(double_literal, self.weights)
        terms = [
            double_literal(self.intercept),
            *(f"{next(weights)} * {x.sql}" for x in self.encoder.numeric),
        ]
        for index, size in enumerate(self.encoder.layout.sizes):
            # The trailing 0 is the weight for unseen categories.
            category_weights = ", ".join([*(next(weights) for _ in range(size)), "0d"])
            terms.append(f"array({category_weights})[coalesce(slots[{index}], {size})]")
        scored = (
            self.encoder.with_slots(learners)
            .withColumn("margin", expr(" + ".join(terms)))
            .drop("slots")
        )
        return scored.withColumn("probability", expr("1 / (1 + exp(-margin))"))


def fit_logistic(
    learners: DataFrame, encoder: FeatureEncoder, settings: Settings = DEFAULTS
) -> LogisticModel:
    """Fit a logistic regression minimizing `C * sum(log loss) + ||w||^2 / 2`. The intercept is not regularized."""
    require_examples(learners)
    # MLlib regularizes the mean loss rather than the sum, so divide by the row count.
    mllib_model = LogisticRegression(
        regParam=1 / (settings.logistic_c * learners.count()),
        standardization=False,
        maxIter=settings.logistic_max_iter,
        tol=SOLVER_TOLERANCE,
    ).fit(sparse_examples(learners, encoder))
    return LogisticModel(
        encoder, mllib_model.coefficients.toArray().tolist(), mllib_model.intercept
    )
