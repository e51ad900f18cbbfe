"""Regression with a random effect per vendor, product or other ID.

Low-cardinality attributes are feature-hashed into an MLlib regression. ID cardinality grows
with the data and would not fit in one coefficient vector, so ID effects are stored in tables.
Each is one Newton step on the residuals, shrunk toward zero for IDs with few orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from ordermart.operators.joins import lookup_all
from ordermart.sources.scratch import checkpoint, materialize, new_scratch_path

HASHED_FEATURES = 2**12
RIDGE = 1e-3
MAX_ITERATIONS = 50
TOLERANCE = 1e-4


@dataclass(frozen=True)
class MixedModel:
    """A linear mixed model of the ``label`` column, or of its log-odds if ``logistic`` is set.

    ``features`` maps names to SQL expressions: strings are categorical, numbers continuous.
    ``effects`` maps each ID column to its prior weight, the number of orders of average Fisher
    information at which an ID's effect is shrunk by half.
    """

    features: Mapping[str, str]
    effects: Mapping[str, float]
    logistic: bool = False

    def fit_predict(
        self, train_df: DataFrame, scoring_df: DataFrame, row_id: str
    ) -> DataFrame:
        """Fit on ``train_df`` only and add ``prediction`` to ``scoring_df`` (null without training rows)."""
        inputs = {f"_{name}": expr(sql) for name, sql in self.features.items()}
        hasher = FeatureHasher(
            inputCols=list(inputs), outputCol="features", numFeatures=HASHED_FEATURES
        )
        passthrough_columns = [row_id, "label", *self.effects]
        hashed = hasher.transform(train_df.withColumns(inputs))
        examples = checkpoint(hashed.select(*passthrough_columns, "features"))
        if examples.isEmpty():
            return scoring_df.withColumn("prediction", lit(None).cast("double"))

        regression = self._fit(examples)
        fitted = checkpoint(
            self._with_linear(regression, examples, passthrough_columns)
        )
        effect_tables: list[tuple[DataFrame, list[str]]] = []
        fisher_information = "prediction * (1 - prediction)" if self.logistic else "1"
        for key, prior in self.effects.items():
            newton_step = f"try_divide(sum(label - prediction), (count(*) + {prior}) * avg({fisher_information}))"
            train_predictions = self._with_prediction(
                fitted, effect_tables, row_id
            ).filter(isnotnull(key))
            effects = train_predictions.groupBy(key).agg(
                expr(f"{newton_step} AS {key}_effect")
            )
            effect_tables.append((materialize(effects), [key]))

        hashed = hasher.transform(scoring_df.withColumns(inputs))
        scored = self._with_linear(regression, hashed, scoring_df.columns)
        return self._with_prediction(scored, effect_tables, row_id).select(
            *scoring_df.columns, "prediction"
        )

    def _fit(self, examples: DataFrame) -> Model:
        params = {"regParam": RIDGE, "maxIter": MAX_ITERATIONS, "tol": TOLERANCE}
        if not self.logistic:
            return LinearRegression(solver="l-bfgs", **params).fit(examples)
        # Save and reload the model so its training session is not serialized into every task.
        model_path = new_scratch_path(examples.sparkSession)
        LogisticRegression(family="binomial", **params).fit(examples).save(model_path)
        return LogisticRegressionModel.load(model_path)

    def _with_linear(
        self, regression: Model, df: DataFrame, passthrough_columns: list[str]
    ) -> DataFrame:
        log_odds = vector_to_array(col("rawPrediction"))[1]
        linear_predictor = log_odds if self.logistic else col("prediction")
        return regression.transform(df).select(
            *passthrough_columns, linear_predictor.alias("linear")
        )

    def _with_prediction(
        self, df: DataFrame, effect_tables: list, row_id: str
    ) -> DataFrame:
        linear_predictor = " + ".join(
            ["linear", *(f"coalesce({key}_effect, 0)" for _, (key,) in effect_tables)]
        )
        prediction = (
            f"1 / (1 + exp(-({linear_predictor})))"
            if self.logistic
            else linear_predictor
        )
        return lookup_all(df, effect_tables, row_id).withColumn(
            "prediction", expr(prediction)
        )
