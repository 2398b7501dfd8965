"""Classifiers for whether an approach is hazardous and whether its forecast will be revised."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analyses.forecasts import forecast_values, filter_valid_forecasts
from skyledger.datasets import APPROACHES, STAGED_ORDER
from skyledger.functions.times import days_ahead
from skyledger.models.scorecard import Binning, Scorecard
from skyledger.scratch import materialize

# An object counts as potentially hazardous if its orbit comes within 0.05 au of Earth's.
_HAZARD_DISTANCE_KM = 0.05 * 149_597_870.7


def predict_hazard_probabilities(approaches: DataFrame, cutoff_date: date) -> DataFrame:
    """Train a hazard classifier on approaches before ``cutoff_date`` and score the rest."""
    log_distance_ratio = F.log2(
        (F.col("distance_km").cast("double") + 1) / _HAZARD_DISTANCE_KM
    )
    features = [
        Binning(F.col("magnitude"), start=16, width=1, bands=12),
        Binning(F.log10("diameter_km"), start=-2.5, width=0.5, bands=7),
        Binning(log_distance_ratio, start=-3, width=1, bands=7),
        Binning(F.col("velocity_kms"), start=0, width=10, bands=4),
    ]
    in_scoring_set = F.col("reference_date") >= cutoff_date
    train_df = approaches.filter(~in_scoring_set & F.isnotnull("is_hazardous"))
    model = Scorecard.fit(train_df, features, F.col("is_hazardous") == 1, penalty=0.5)
    return approaches.filter(in_scoring_set).select(
        *APPROACHES.key, model.probability.alias("hazard_probability")
    )


def predict_revision_probabilities(
    staged_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Predict the probability of a forecast revision from each approach's first record alone.

    The model is trained on approaches dated before ``cutoff_date`` and scores the rest.
    """
    observation = F.struct("ingestion_ts", "magnitude", "diameter_km", "velocity_kms")
    labelled_df = materialize(
        filter_valid_forecasts(staged_df)
        .groupBy(*APPROACHES.key)
        .agg(
            F.min_by(observation, F.struct(*STAGED_ORDER)).alias("first"),
            (F.min(forecast_values()) != F.max(forecast_values())).alias("is_revised"),
        )
        .withColumn(
            "lead_days",
            days_ahead(F.col("reference_date"), F.col("first.ingestion_ts")),
        )
    )
    features = [
        Binning(F.col("lead_days"), start=-1, width=1, bands=10),
        Binning(F.col("first.magnitude"), start=14, width=1.5, bands=12),
        Binning(F.log10("first.diameter_km"), start=-2.5, width=0.5, bands=7),
        Binning(F.col("first.velocity_kms"), start=0, width=10, bands=4),
    ]
    in_scoring_set = F.col("reference_date") >= cutoff_date
    model = Scorecard.fit(
        labelled_df.filter(~in_scoring_set), features, F.col("is_revised")
    )
    return labelled_df.filter(in_scoring_set).select(
        *APPROACHES.key, model.probability.alias("revision_probability")
    )
