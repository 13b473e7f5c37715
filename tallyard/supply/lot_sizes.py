"""An additive model that predicts a shipment's quantity.

ln(1 + qty) is modeled as a global mean plus one effect each for the part's weight class, the part, the supplier and
the project. Each effect is a table with one row per key, fitted by a single aggregation, so the model scales with the
master data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    sqrt,
    when,
)

from tallyard.functions.logic import all_not_null
from tallyard.operators.joins import skew_join
from tallyard.sources.scratch import materialize, materialize_with_metrics

# Coarsest first: each feature is fitted to the remaining residuals, so a rare part falls back on its weight class.
FEATURE_COLUMNS = ("weight_class", "pno", "sno", "jno")


@dataclass(frozen=True)
class LotSizeModel:
    parts: DataFrame
    mean: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, shipments: DataFrame, parts: DataFrame, shrinkage: float = 3.0
    ) -> LotSizeModel:
        """Fit the model to shipments with a valid ``qty``. ``parts`` must have one row per key.

        Each effect is shrunk towards 0 as if its key had ``shrinkage`` additional shipments with zero residual.
        """
        residuals = shipments.groupBy("sno", "pno", "jno").agg(
            count("*").alias("rows"), avg(log1p("qty")).alias("residual")
        )
        residual_sum = F.sum(col("rows") * col("residual"))
        residuals, metrics = materialize_with_metrics(
            _with_weight_class(residuals, parts), mean=residual_sum / F.sum("rows")
        )
        mean, effects = metrics["mean"] or 0.0, {}

        residuals = residuals.withColumn("residual", col("residual") - mean)
        for feature in FEATURE_COLUMNS:
            effect = (residual_sum / (F.sum("rows") + shrinkage)).alias("effect")
            effects[feature] = materialize(
                residuals.filter(all_not_null(feature)).groupBy(feature).agg(effect)
            )
            residuals = skew_join(residuals, effects[feature], feature, "left")
            residuals = residuals.withColumn(
                "residual", col("residual") - _effect_or_zero()
            ).drop("effect")
        return cls(parts, mean, effects)

    def predict(self, shipments: DataFrame) -> DataFrame:
        """Add ``predicted_qty``, which is never null or negative. Null or unseen keys contribute an effect of 0."""
        df = _with_weight_class(shipments, self.parts).withColumn(
            "log_qty", lit(self.mean)
        )
        for feature, effects in self.effects.items():
            df = skew_join(df, effects, feature, "left")
            df = df.withColumn("log_qty", col("log_qty") + _effect_or_zero()).drop(
                "effect"
            )
        return df.select(
            *shipments.columns,
            greatest(expm1("log_qty"), lit(0.0)).alias("predicted_qty"),
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return the RMSE in ln(1 + qty) of the predictions and of a baseline that always predicts the mean."""

        def rmse(estimate: Column) -> Column:
            return sqrt(avg(F.pow(estimate - log1p("qty"), 2)))

        return predictions.agg(
            count("*").alias("test_rows"),
            rmse(log1p("predicted_qty")).alias("model_rmse"),
            rmse(lit(self.mean)).alias("mean_rmse"),
        )


def _with_weight_class(df: DataFrame, parts: DataFrame) -> DataFrame:
    """Add ``weight_class``, the part's weight binned as floor(2 * log2(weight)); null if unknown or not positive."""
    weight_class = when(col("weight") > 0, floor(2 * log2("weight")))
    return skew_join(
        df, parts.select("pno", weight_class.alias("weight_class")), "pno", "left"
    )


def _effect_or_zero() -> Column:
    return coalesce("effect", lit(0.0))
