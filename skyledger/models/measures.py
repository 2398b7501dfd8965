"""Diameter imputation and outlier detection for approaches, each fitted in one aggregation."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES

VALID_MAGNITUDE_RANGE = (0, 40)

# Correlations are accurate to about 1e-15, so eigenvalues below this count as rounding noise.
_SINGULARITY_THRESHOLD = 1e-12


def fill_diameters(approaches: DataFrame) -> DataFrame:
    """Impute missing diameters from magnitude, labelling each row reported, estimated or unknown.

    Brightness depends on size, so log10(diameter) is fitted by linear regression on magnitude.
    """
    magnitude = F.when(
        F.col("magnitude").between(*VALID_MAGNITUDE_RANGE),
        F.col("magnitude").cast("double"),
    )
    diameter = F.col("diameter_km").cast("double")
    regression_aggs = (
        agg_fn(F.log10(diameter), magnitude)
        for agg_fn in (F.regr_intercept, F.regr_slope)
    )
    intercept, slope = (
        approaches.filter("diameter_km > 0").agg(*regression_aggs).first()
    )
    estimate = F.pow(10.0, F.lit(intercept) + F.lit(slope) * magnitude)
    origin = F.when(diameter.isNotNull(), "reported").when(
        estimate.isNotNull(), "estimated"
    )
    return approaches.select(
        *APPROACHES.key,
        F.coalesce(diameter, estimate).alias("filled_diameter_km"),
        origin.otherwise("unknown").alias("origin"),
    )


def find_outlier_approaches(approaches: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` multivariate outliers by distance, velocity and diameter.

    The score is the squared Mahalanobis distance of the log-transformed features, so it is
    independent of units. If the covariance matrix is singular, the result is empty.
    """
    feature_cols = ("distance_km", "velocity_kms", "diameter_km")
    features_df = approaches.filter(
        " AND ".join(f"{name} > 0" for name in feature_cols)
    ).select(*APPROACHES.key, *(F.log(name).alias(name) for name in feature_cols))
    covariances = (F.covar_samp(x, y) for x, y in product(feature_cols, repeat=2))
    moments = np.array(
        features_df.agg(*map(F.avg, feature_cols), *covariances).first(), dtype=float
    )
    means = moments[:3].tolist()
    covariance = moments[3:].reshape(3, 3)
    if not _is_invertible(covariance):
        return features_df.select(*APPROACHES.key, F.lit(0.0).alias("score")).filter(
            F.lit(False)
        )

    centred = [F.col(name) - mean for name, mean in zip(feature_cols, means)]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened = (
        sum(weight * value for weight, value in zip(row, centred)) for row in whitening
    )
    scored_df = features_df.select(
        *APPROACHES.key, sum(z * z for z in whitened).alias("score")
    )
    return scored_df.orderBy(F.desc("score"), *APPROACHES.key).limit(top_n)


def _is_invertible(covariance: np.ndarray) -> bool:
    variances = np.diag(covariance)
    if not (variances > 0).all():
        return False
    correlation = covariance / np.sqrt(np.outer(variances, variances))
    return np.linalg.eigvalsh(correlation).min() > _SINGULARITY_THRESHOLD
