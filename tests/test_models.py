"""Tests validating models against holdout data, synthetic ground truth and NumPy references."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.analyses.forecasts import filter_valid_forecasts
from skyledger.datasets import APPROACHES, POSITIONS, STAGED_ORDER
from skyledger.models import clusters, measures, orbit, risk
from skyledger.models.position_forecast import forecast_positions
from skyledger.operators.dedup import keep_first
from skyledger.plans import estimates, track
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import JUNE_FIRST_UNIX, create_df, staged_approaches

KEY_COLUMNS = list(APPROACHES.key)
SECONDS_PER_DAY = 86400


def as_pandas(df):
    decimal_columns = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    double_casts = {name: F.col(name).cast("double") for name in decimal_columns}
    return df.withColumns(double_casts).toArrow().to_pandas()


def create_approaches_df(spark, columns, *points):
    rows = [
        {
            "object_id": str(n),
            "reference_date": date(2026, 6, 1),
            **dict(zip(columns, map(Decimal, point))),
        }
        for n, point in enumerate(points)
    ]
    return create_df(spark, rows, APPROACHES.stored_schema)


def create_synthetic_track_df(spark, seconds, revolutions, spikes=0.0):
    """Simulate readings of an orbit inclined 51.6 degrees from its cumulative ``revolutions``."""
    rng = np.random.default_rng(0)
    latitudes = np.degrees(
        np.arcsin(np.sin(np.radians(51.6)) * np.sin(2 * np.pi * revolutions))
    )
    latitudes += rng.normal(0, 0.001, len(seconds))
    is_spike = rng.random(len(seconds)) < spikes
    latitudes[is_spike] = rng.uniform(-90, 90, is_spike.sum())
    rows = [
        {"timestamp_unix": JUNE_FIRST_UNIX + s, "latitude": x}
        for s, x in zip(seconds.tolist(), latitudes)
    ]
    return create_df(spark, rows, "timestamp_unix long, latitude double")


def area_under_curve(scores, labels):
    ranks = scores.rank()
    positive_count = labels.sum()
    return (ranks[labels].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


def separation_deg(latitude, longitude, other_latitude, other_longitude):
    lat1, lat2, delta_lon = np.radians(
        [latitude, other_latitude, longitude - other_longitude]
    )
    cosine = np.sin(lat1) * np.sin(lat2) + np.cos(lat1) * np.cos(lat2) * np.cos(
        delta_lon
    )
    return np.degrees(np.arccos(np.clip(cosine, -1, 1)))


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_clusters_are_compact_and_converged(request, tables):
    snapshot = request.getfixturevalue(tables)
    features = ["distance_km", "velocity_kms", "magnitude"]
    complete_pdf = as_pandas(snapshot.stored(APPROACHES)).dropna(subset=features)
    clustered_pdf = complete_pdf.merge(
        as_pandas(estimates.approach_clusters(snapshot.spark, snapshot.folder)), "outer"
    )
    scaled_pdf = (
        clustered_pdf[features] - clustered_pdf[features].mean()
    ) / clustered_pdf[features].std(ddof=0)
    centroids_pdf = scaled_pdf.groupby(clustered_pdf.cluster).mean()
    distances = np.linalg.norm(
        scaled_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert list(centroids_pdf.index) == list(range(6))
    assert np.allclose(
        clustered_pdf.centre_distance,
        distances[np.arange(len(complete_pdf)), clustered_pdf.cluster],
    )
    assert (distances.argmin(axis=1) == clustered_pdf.cluster).mean() >= 0.99
    assert (clustered_pdf.centre_distance**2).mean() < 1.2


@pytest.mark.parametrize("distances", [[5], [1, 2, 3], [1, 2, 3, 4, 5, 10**6]])
def test_few_distinct_points_each_get_a_cluster(spark, distances):
    points = [(distance, 7, 7) for distance in distances * 3]
    df = create_approaches_df(
        spark, ["distance_km", "velocity_kms", "magnitude"], *points
    )
    clustered_pdf = as_pandas(clusters.cluster_approaches(df))
    assert clustered_pdf.cluster.value_counts().to_dict() == dict.fromkeys(
        range(len(distances)), 3
    )
    assert np.allclose(clustered_pdf.centre_distance, 0)


def test_extreme_outliers_form_singleton_clusters(spark):
    points = np.random.default_rng(0).integers(100, size=(3000, 3)).tolist()
    points += (90_000 * np.eye(3, dtype=int)).tolist()
    df = create_approaches_df(
        spark, ["distance_km", "velocity_kms", "magnitude"], *points
    )
    clustered_pdf = as_pandas(clusters.cluster_approaches(df))
    assert sorted(clustered_pdf.cluster.value_counts())[:3] == [1, 1, 1]
    assert clustered_pdf.cluster.nunique() == 6


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_outlier_scores_match_numpy_squared_mahalanobis_distance(request, tables):
    snapshot = request.getfixturevalue(tables)
    features = ["distance_km", "velocity_kms", "diameter_km"]
    pdf = as_pandas(snapshot.stored(APPROACHES))
    pdf = pdf[(pdf[features] > 0).all(axis=1)]
    centred_pdf = np.log(pdf[features]) - np.log(pdf[features]).mean()
    pdf = pdf.assign(
        score=(
            centred_pdf.to_numpy() @ np.linalg.inv(centred_pdf.cov()) * centred_pdf
        ).sum(axis=1)
    )
    expected_pdf = pdf.sort_values(
        ["score", *KEY_COLUMNS], ascending=[False, True, True]
    ).head(100)
    actual_pdf = as_pandas(
        estimates.unusual_approaches(snapshot.spark, snapshot.folder)
    )
    pd.testing.assert_frame_equal(
        actual_pdf,
        expected_pdf[[*KEY_COLUMNS, "score"]].reset_index(drop=True),
        rtol=1e-9,
    )


@pytest.mark.parametrize(
    "points",
    [
        [(1, 2, 3)],
        [(1, 2, 3), (2, 3, 5), (7, 1, 4)],
        [(n, n * n % 7 + 1, 3) for n in range(1, 20)],
        [(n, 3 * n, n * n % 7 + 1) for n in range(1, 20)],
    ],
    ids=["one point", "a plane", "a constant", "proportional"],
)
def test_singular_covariance_yields_no_outliers(spark, points):
    df = create_approaches_df(
        spark, ["distance_km", "velocity_kms", "diameter_km"], *points
    )
    assert measures.find_outlier_approaches(df).isEmpty()


def test_diameter_imputation_requires_multiple_distinct_magnitudes(spark):
    df = create_approaches_df(
        spark,
        ["magnitude", "diameter_km"],
        *(("20.1", n) for n in range(1, 30)),
        ("21",),
    )
    missing_df = measures.fill_diameters(df).where("object_id = '29'")
    assert to_tuples(missing_df.select("filled_diameter_km", "origin")) == [
        (None, "unknown")
    ]


def test_hazard_scores_beat_baselines_on_holdout_rows(sample):
    stored_pdf = as_pandas(sample.stored(APPROACHES))
    is_holdout = stored_pdf.reference_date >= estimates.HAZARDS_SCORED_FROM
    scored_pdf = as_pandas(
        estimates.hazard_classifier(sample.spark, sample.folder)
    ).merge(stored_pdf)
    assert len(scored_pdf) == is_holdout.sum()
    assert scored_pdf.hazard_probability.between(0, 1).all()
    scored_pdf = scored_pdf.dropna(subset="is_hazardous")
    labels = scored_pdf.is_hazardous == 1
    probabilities = scored_pdf.hazard_probability
    brightness = -scored_pdf.magnitude.fillna(np.inf)
    assert area_under_curve(probabilities, labels) > area_under_curve(
        brightness, labels
    )
    baseline_brier = (
        (stored_pdf.is_hazardous[~is_holdout].mean() - labels) ** 2
    ).mean()
    assert ((probabilities - labels) ** 2).mean() < 0.8 * baseline_brier


def test_hazard_model_learns_synthetic_rule_and_is_uncertain_for_missing_features(
    spark,
):
    rows = [
        {"reference_date": day, "magnitude": Decimal(m), "is_hazardous": int(m < 20)}
        for day in (date(2025, 1, 1), date(2026, 1, 1))
        for m in list(range(15, 25)) * 30
    ]
    rows += [{"reference_date": date(2026, 1, 1), "distance_km": Decimal(-5)}]
    rows_with_ids = [
        {"object_id": f"{index:03}", **row} for index, row in enumerate(rows)
    ]
    stored_df = create_df(spark, rows_with_ids, APPROACHES.stored_schema)
    *with_features, without_features = sorted(
        to_tuples(risk.predict_hazard_probabilities(stored_df, date(2026, 1, 1)))
    )
    labels = [row["is_hazardous"] for row in rows[300:600]]
    assert [row[2] for row in with_features] == pytest.approx(labels, abs=0.15)
    assert 0.3 < without_features[2] < 0.7


def test_holdout_labels_do_not_leak_into_hazard_scores(odd):
    stored_df = odd.stored(APPROACHES)
    cutoff_date = date(2026, 6, 1)
    masked_df = stored_df.withColumn(
        "is_hazardous",
        F.when(F.col("reference_date") < cutoff_date, F.col("is_hazardous")),
    )
    predictions = sorted(
        to_tuples(risk.predict_hazard_probabilities(stored_df, cutoff_date))
    )
    assert predictions == sorted(
        to_tuples(
            risk.predict_hazard_probabilities(masked_df.repartition(5), cutoff_date)
        )
    )
    assert all(0 <= row[2] <= 1 for row in predictions)


def test_revision_scores_beat_base_rate_on_holdout_keys(sample):
    forecasts_pdf = as_pandas(filter_valid_forecasts(sample.staged(APPROACHES)))[
        [*KEY_COLUMNS, "distance_km", "velocity_kms"]
    ]
    labels_pdf = (
        (forecasts_pdf.drop_duplicates().groupby(KEY_COLUMNS).size() > 1)
        .rename("revised")
        .reset_index()
    )
    is_holdout = labels_pdf.reference_date >= estimates.REVISIONS_SCORED_FROM
    scored_pdf = as_pandas(
        estimates.revision_predictor(sample.spark, sample.folder)
    ).merge(labels_pdf)
    assert len(scored_pdf) == is_holdout.sum()
    baseline_brier = (
        (labels_pdf.revised[~is_holdout].mean() - scored_pdf.revised) ** 2
    ).mean()
    assert (
        (scored_pdf.revision_probability - scored_pdf.revised) ** 2
    ).mean() < 0.92 * baseline_brier


def test_revision_model_learns_synthetic_lead_time_effect(spark):
    rows = [
        {
            "object_id": str(object_id),
            "reference_date": date(2026, month, 8),
            "ingestion_ts": f"2026-{month:02}-0{8 - lead_days}T00:00:00",
            "distance_km": float(observation if lead_days >= 4 else 0),
            "magnitude": [None, np.nan, np.inf, 1e300, 20.0][object_id % 5],
        }
        for month in (6, 7)
        for object_id, lead_days in enumerate(list(range(8)) * 50)
        for observation in (1, 2)
    ]
    predictions = to_tuples(
        risk.predict_revision_probabilities(
            staged_approaches(spark, *rows), date(2026, 7, 1)
        )
    )
    assert len(predictions) == 400
    assert all(
        abs(probability - (int(object_id) % 8 >= 4)) < 0.2
        for object_id, _, probability in predictions
    )


def test_revision_scores_use_only_first_observation(odd):
    staged_df = odd.staged(APPROACHES)
    cutoff_date = date(2026, 6, 1)
    is_holdout = F.col("reference_date") >= cutoff_date
    first_observations_df = keep_first(
        filter_valid_forecasts(staged_df).where(is_holdout), KEY_COLUMNS, STAGED_ORDER
    )
    predictions = sorted(
        to_tuples(risk.predict_revision_probabilities(staged_df, cutoff_date))
    )
    assert predictions == sorted(
        to_tuples(
            risk.predict_revision_probabilities(
                staged_df.where(~is_holdout).union(first_observations_df), cutoff_date
            )
        )
    )
    assert all(0 <= row[2] <= 1 for row in predictions)


@pytest.mark.parametrize(("tables", "tolerance"), [("sample", 0.005), ("odd", 180)])
def test_orbit_fits_report_correct_median_error(request, tables, tolerance):
    snapshot = request.getfixturevalue(tables)
    readings_pdf = as_pandas(snapshot.stored(POSITIONS).where("abs(latitude) <= 90"))
    readings_by_day = readings_pdf.groupby(
        pd.to_datetime(readings_pdf.timestamp_unix, unit="s").dt.date
    )
    fits = track.orbit_fit(snapshot.spark, snapshot.folder).collect()
    daily_counts = readings_by_day.size()
    assert {fit.track_date: fit.readings for fit in fits} == daily_counts[
        daily_counts >= 60
    ].to_dict()
    assert fits
    for fit in fits:
        day_pdf = readings_by_day.get_group(fit.track_date)
        sin_phase = np.sin(
            2
            * np.pi
            * (day_pdf.timestamp_unix % SECONDS_PER_DAY - fit.node_s)
            / fit.period_s
        )
        fitted_latitudes = np.degrees(
            np.arcsin(np.sin(np.radians(fit.inclination_deg)) * sin_phase)
        )
        assert fit.median_error_deg == pytest.approx(
            (fitted_latitudes - day_pdf.latitude).abs().median(), abs=1e-6
        )
        assert fit.median_error_deg <= tolerance
        assert 0 <= fit.node_s < fit.period_s and 5400 <= fit.period_s <= 5800
        assert 0 <= fit.inclination_deg <= 90


@pytest.mark.parametrize(
    ("step_s", "count"),
    [(1, 60), (30, 100), (1, SECONDS_PER_DAY), (1400, 61), (600, 144)],
)
def test_orbit_fit_is_robust_to_spikes_in_a_third_of_readings(spark, step_s, count):
    seconds = np.arange(count) * step_s
    positions_df = create_synthetic_track_df(
        spark, seconds, (seconds - 321) / 5432.1, spikes=0.33
    )
    (fit,) = orbit.fit_orbits(positions_df).collect()
    assert fit.median_error_deg < 0.005
    if seconds[-1] > SECONDS_PER_DAY / 2:
        assert (fit.period_s, fit.inclination_deg, fit.node_s) == pytest.approx(
            (5432.1, 51.6, 321), abs=0.05
        )


def test_orbit_fit_is_robust_to_periodic_spikes_at_any_offset(spark):
    seconds = np.arange(0, 14 * SECONDS_PER_DAY, 60)
    minute = (F.col("timestamp_unix") - JUNE_FIRST_UNIX) / 60
    is_spike = minute % 1440 % 14 == F.floor(minute / 1440)
    positions_df = create_synthetic_track_df(
        spark, seconds, (seconds % SECONDS_PER_DAY - 1000) / 5570
    )
    spiked_df = positions_df.withColumn(
        "latitude", F.when(is_spike, 0.0).otherwise(positions_df.latitude)
    )
    fits_pdf = as_pandas(orbit.fit_orbits(spiked_df))
    assert len(fits_pdf) == 14 and fits_pdf.median_error_deg.max() < 0.005
    parameters_pdf = fits_pdf[["period_s", "inclination_deg", "node_s"]]
    assert np.allclose(parameters_pdf, (5570, 51.6, 1000), atol=0.05)


def test_orbit_fit_handles_bursty_readings_and_boundary_periods(spark):
    rng = np.random.default_rng(1)
    bursts = [
        day * SECONDS_PER_DAY
        + rng.integers(SECONDS_PER_DAY - 20_000)
        + np.arange(60) * step_s
        for day in range(150)
        for step_s in rng.choice([1, 5, 300], 3)
    ]
    seconds = np.unique(np.concatenate(bursts))
    periods = np.array([5400, 5580, 5800])[seconds // SECONDS_PER_DAY % 3]
    fits_pdf = as_pandas(
        orbit.fit_orbits(
            create_synthetic_track_df(spark, seconds, seconds / periods, 0.35)
        )
    )
    assert len(fits_pdf) == 150
    assert fits_pdf.median_error_deg.max() <= 0.005


def test_find_manoeuvres_estimates_burn_times_despite_outage_and_ignores_transient(
    spark,
):
    seconds = np.arange(0, 60 * SECONDS_PER_DAY, 600)
    burn_times = (20.3 * SECONDS_PER_DAY, 41.5 * SECONDS_PER_DAY)
    periods = (
        5578
        - 0.15 * seconds / SECONDS_PER_DAY
        + sum(4 * (seconds > burn_time) for burn_time in burn_times)
    )
    periods[seconds // SECONDS_PER_DAY == 10] += 5
    revolutions = np.cumsum(600 / periods)
    is_observed = (seconds < 40 * SECONDS_PER_DAY) | (seconds > 50 * SECONDS_PER_DAY)
    positions_df = create_synthetic_track_df(
        spark, seconds[is_observed], revolutions[is_observed], spikes=0.02
    )
    manoeuvres = sorted(orbit.find_manoeuvres(positions_df).collect())
    assert len(manoeuvres) == len(burn_times)
    for manoeuvre, burn_time in zip(manoeuvres, burn_times):
        assert (
            manoeuvre.earliest_unix
            <= JUNE_FIRST_UNIX + burn_time
            <= manoeuvre.latest_unix
        )
        assert manoeuvre.manoeuvre_unix == pytest.approx(
            JUNE_FIRST_UNIX + burn_time, abs=3600
        )
        assert manoeuvre.period_gain_s == pytest.approx(4, abs=0.3)


def test_position_forecasts_are_accurate_given_ten_readings_in_lookback_window(sample):
    readings_pdf = as_pandas(
        sample.stored(POSITIONS).where("abs(latitude) <= 90 AND abs(longitude) <= 180")
    )
    seconds = np.sort(readings_pdf.timestamp_unix)
    recent_seconds = seconds[seconds >= track.FORECASTS_FROM.timestamp()]
    expected_seconds = [
        s
        for s in recent_seconds
        if ((seconds >= s - 7200) & (seconds <= s - 3600)).sum() >= 10
    ]
    forecasts_pdf = as_pandas(
        track.next_position_forecast(sample.spark, sample.folder)
    ).merge(readings_pdf)
    assert sorted(forecasts_pdf.timestamp_unix) == expected_seconds
    errors = separation_deg(
        forecasts_pdf.latitude,
        forecasts_pdf.longitude,
        forecasts_pdf.predicted_latitude,
        forecasts_pdf.predicted_longitude,
    )
    assert np.quantile(errors, 0.9) < 1


@pytest.mark.parametrize(("step_s", "spike_every"), [(7, 47), (360, 47), (40, 10)])
def test_synthetic_orbit_forecast_is_robust_to_spikes(spark, step_s, spike_every):
    """In the last case, ten evenly spaced readings in a window can all be spikes."""
    seconds = np.arange(SECONDS_PER_DAY - 20_000, SECONDS_PER_DAY + 20_000, step_s)
    phase = 2 * np.pi * seconds / 5500
    inclination = np.radians(51.6)
    longitude_rad = (
        np.arctan2(np.cos(inclination) * np.sin(phase), np.cos(phase))
        - 2 * np.pi * seconds / 86164.1
    )
    ground_truth_pdf = pd.DataFrame(
        {
            "timestamp_unix": seconds,
            "latitude": np.degrees(np.arcsin(np.sin(inclination) * np.sin(phase))),
            "longitude": (np.degrees(longitude_rad) + 180) % 360 - 180,
        }
    )
    observed_pdf = ground_truth_pdf.copy()
    observed_pdf.loc[::spike_every, "latitude"] = 80.0
    forecasts_pdf = as_pandas(
        forecast_positions(spark.createDataFrame(observed_pdf), 0)
    ).merge(ground_truth_pdf)
    errors = separation_deg(
        forecasts_pdf.latitude,
        forecasts_pdf.longitude,
        forecasts_pdf.predicted_latitude,
        forecasts_pdf.predicted_longitude,
    )
    assert np.quantile(errors, 0.98) < 0.001


def test_position_forecasts_ignore_readings_from_last_hour(odd):
    positions_df = odd.stored(POSITIONS)
    forecasts_df = forecast_positions(positions_df, 0)
    rows = sorted(to_tuples(forecasts_df))
    assert all(
        abs(latitude) <= 90 and abs(longitude) <= 180 for _, latitude, longitude in rows
    )
    target_unix = rows[len(rows) // 2][0]
    is_recent = F.col("timestamp_unix") > target_unix - 3600
    is_target = F.col("timestamp_unix") == target_unix
    mirrored_df = positions_df.withColumn(
        "latitude",
        F.when(is_recent, -positions_df.latitude).otherwise(positions_df.latitude),
    )
    assert_same_rows(
        forecast_positions(mirrored_df, 0).where(is_target),
        forecasts_df.where(is_target),
    )
