"""Test sketches against exact counts, and models against holdout years and known results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product
from random import Random
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import bround, expr

from gridledger.estimates.energy import feeder_energy_forecast, history_gap_fill
from gridledger.estimates.incidents import (
    asset_failure_forecast,
    incident_cause_model,
    outage_duration_model,
)
from gridledger.estimates.load_shapes import feeder_load_clusters
from gridledger.estimates.outlook import project_year_end, year_end_target_outlook
from gridledger.estimates.sketches import (
    READING_QUANTILES,
    approx_assets_affected,
    approx_fault_hotspots,
    approx_reading_quantiles,
)
from gridledger.quality.sampling import incident_audit_sample
from gridledger.settings import Settings
from gridledger.sources.schemas import SCHEMAS
from gridledger.sources.tables import read_table, override_inputs
from gridledger.statements import expand_references
from tests.support import (
    assert_rows_equal,
    run_sql,
    sample_folder,
    to_sorted_tuples,
    write_inputs,
)


@pytest.fixture(scope="module")
def sample():
    return sample_folder("sf0.01")


def exact(input_dir, sql):
    return to_sorted_tuples(run_sql(input_dir, expand_references(sql)))


def generate_input(spark, table_name, count, **column_exprs):
    """Generate ``count`` rows of an input table from SQL expressions over the row ``id``."""
    select_exprs = (
        f"{column_exprs.get(column, 'NULL')} AS {column}"
        for column in SCHEMAS[table_name].names
    )
    return spark.range(0, count, 1, 12).selectExpr(*select_exprs)


def month(offset):
    return date(2020 + offset // 12, offset % 12 + 1, 1)


def make_history_rows(energy):
    return [
        {"depart": feeder, "date_mois": month(month_idx), "energie": kwh}
        for (feeder, month_idx), kwh in energy.items()
    ]


def test_approx_asset_count_deduplicates_across_months(spark, tmp_path):
    incidents_df = generate_input(
        spark,
        "incidents",
        150_000,
        nom_abrege_d="'D'",
        nom_expl="id % 70000",
        date_heure_debut="add_months(DATE '2025-01-01', int(id / 50000))",
    )
    source = override_inputs(write_inputs(tmp_path), {"incidents": incidents_df})
    counts = dict(
        to_sorted_tuples(
            approx_assets_affected(spark, source), "period_label", "assets"
        )
    )
    expected_monthly = dict.fromkeys(["2025-01", "2025-02", "2025-03"], 50_000)
    assert counts == pytest.approx(
        expected_monthly | {"2025": 70_000, "all": 70_000}, rel=0.03
    )


def test_reading_quantiles_are_within_rank_error_bound(spark, awkward):
    for input_dir in (awkward, sample_folder("sf0.1")):
        groups = exact(
            input_dir,
            """SELECT dr, date_trunc('month', date)::DATE,
                      list(energie_livree ORDER BY energie_livree)
               FROM $reading_extract WHERE energie_livree IS NOT NULL GROUP BY ALL""",
        )
        rows = to_sorted_tuples(approx_reading_quantiles(spark, input_dir))
        for row, (*key, values) in zip(rows, groups, strict=True):
            assert row[:3] == (*key, len(values))
            for quantile, estimate in zip(READING_QUANTILES.values(), row[3:]):
                lower_rank = bisect_left(values, estimate)
                upper_rank = bisect_right(values, estimate)
                assert lower_rank < upper_rank
                assert lower_rank <= (quantile + 0.002) * len(values) + 1
                assert upper_rank >= (quantile - 0.002) * len(values) - 1


def test_fault_hotspots_are_detected_in_long_tailed_data(spark):
    location_expr = """CASE WHEN id % 3 = 0 THEN ' hot\t' WHEN id % 600 IN (1, 2, 4) THEN 'warm'
                       WHEN id % 600 = 5 THEN 'rare' WHEN id % 600 = 7 THEN ' '
                       WHEN id % 600 <> 8 THEN string(id) END"""
    incidents_df = generate_input(
        spark, "incidents", 300_000, lieu_defaut_hta=location_expr
    )
    hotspots = to_sorted_tuples(
        approx_fault_hotspots(spark, {"incidents": incidents_df})
    )
    assert [(name, total) for name, _, total in hotspots] == [
        ("hot", 299_000),
        ("warm", 299_000),
    ]
    assert [frequency for _, frequency, _ in hotspots] == pytest.approx(
        [100_000, 1500], abs=299
    )


def test_audit_sample_is_unbiased_weighted_and_deterministic(spark, sample):
    population = exact(
        sample,
        """SELECT *, (row_number() OVER (s ORDER BY starts, nom_expl) - 0.5) / count(*) OVER s
           FROM (SELECT DISTINCT nom_abrege_d, nom_expl, date_heure_debut AS starts FROM incidents
                 WHERE year(starts) >= 2020 AND nom_abrege_d || nom_expl IS NOT NULL)
           WINDOW s AS (PARTITION BY nom_abrege_d, year(starts))""",
    )
    percentile_ranks = {row[:3]: row[3] for row in population}
    stratum_sizes = Counter(
        (directorate, start.year) for directorate, _, start in percentile_ranks
    )
    sampled_rows = to_sorted_tuples(incident_audit_sample(spark, sample))

    assert len(set(sampled_rows)) == len(sampled_rows)
    assert Counter((row[0], row[3]) for row in sampled_rows) == {
        k: min(n, 25) for k, n in stratum_sizes.items()
    }
    assert all(
        row[4:] == (n := stratum_sizes[row[0], row[3]], n / min(n, 25))
        for row in sampled_rows
    )
    assert (
        abs(np.mean([percentile_ranks[row[:3]] for row in sampled_rows]) - 0.5)
        < 1.5 / len(sampled_rows) ** 0.5
    )

    incidents_df = read_table(spark, sample, "incidents")
    shuffled_source = {"incidents": incidents_df.union(incidents_df).repartition(5)}
    assert (
        to_sorted_tuples(incident_audit_sample(spark, shuffled_source)) == sampled_rows
    )
    assert (
        to_sorted_tuples(incident_audit_sample(spark, sample, seed=2)) != sampled_rows
    )


def test_gap_fill_matches_iterative_proportional_fitting(spark, tmp_path):
    rng = Random(8)
    values = [rng.lognormvariate(5, 1) * (rng.random() < 0.6) for _ in range(15 * 9)]
    matrix = np.reshape(values, (15, 9))
    matrix[:, 4] = 0
    observed, factors = matrix > 0, np.ones(9)
    for _ in range(2000):
        levels = matrix.sum(axis=1) / (observed @ factors)
        factors = matrix.sum(axis=0) / np.maximum(levels @ observed, 1e-300)
    expected = [
        (str(feeder), month(month_idx), float(levels[feeder] * factors[month_idx]))
        for feeder, month_idx in np.argwhere(~observed).tolist()
        if month_idx != 4
        and observed[feeder, :month_idx].any()
        and observed[feeder, month_idx:].any()
    ]
    history = make_history_rows(
        {
            (str(feeder), month_idx): kwh
            for (feeder, month_idx), kwh in np.ndenumerate(matrix)
        }
    )
    filled_df = history_gap_fill(
        spark, write_inputs(tmp_path, energy_history=history * 2)
    )
    assert_rows_equal(to_sorted_tuples(filled_df), expected)


def test_gap_fill_handles_sparse_chains_and_skips_disconnected_months(spark, tmp_path):
    def true_kwh(level, month_idx):
        return level * 1.3**month_idx

    chain = {
        (f"link {month_idx}", month_idx + step): true_kwh(
            100.0 ** (month_idx % 4), month_idx + step
        )
        for month_idx in range(20)
        for step in (0, 1)
    }
    sparse_energy = {("far", 0): true_kwh(7, 0), ("far", 22): 1.0, ("island", 21): 5.0}
    source = write_inputs(
        tmp_path, energy_history=make_history_rows(chain | sparse_energy)
    )
    expected = [
        ("far", month(month_idx), true_kwh(7, month_idx)) for month_idx in range(1, 21)
    ]
    assert_rows_equal(
        to_sorted_tuples(history_gap_fill(spark, source)), expected, rel=1e-8
    )


def test_gap_fill_connects_dense_blocks_through_one_low_energy_feeder(spark, tmp_path):
    rng = Random(3)
    seasonal_factors = [rng.uniform(1, 3) for _ in range(16)]
    levels = {
        (feeder, block_start): rng.uniform(1e5, 1e6)
        for feeder in range(9)
        for block_start in (0, 8)
    }
    energy = {
        (f"{feeder} {block_start}", month_idx): level
        * seasonal_factors[month_idx]
        * (1 + block_start)
        for (feeder, block_start), level in levels.items()
        for month_idx in range(block_start, block_start + 8)
    }
    energy |= {
        ("light", month_idx): seasonal_factors[month_idx] for month_idx in (0, 15)
    }
    filled_df = history_gap_fill(
        spark, write_inputs(tmp_path, energy_history=make_history_rows(energy))
    )
    assert_rows_equal(
        to_sorted_tuples(filled_df),
        [
            ("light", month(month_idx), seasonal_factors[month_idx])
            for month_idx in range(1, 15)
        ],
        rel=1e-7,
    )


def test_gap_fill_scales_to_thousands_of_months_and_ignores_isolated_feeders(
    spark, tmp_path
):
    def seasonal_factor(month_idx):
        return 2.0 + month_idx % 12

    chain = {
        (f"link {month_idx}", month_idx + step): (1 + month_idx % 7)
        * seasonal_factor(month_idx + step)
        for month_idx in range(3500)
        for step in (0, 1)
    }
    isolated = {
        (f"stray {month_idx}", month_idx): 1.0 for month_idx in range(4000, 7000)
    }
    endpoints = {
        ("long", month_idx): 5 * seasonal_factor(month_idx) for month_idx in (0, 3500)
    }
    source = write_inputs(
        tmp_path, energy_history=make_history_rows(chain | isolated | endpoints)
    )
    expected = [
        ("long", month(month_idx), 5 * seasonal_factor(month_idx))
        for month_idx in range(1, 3500)
    ]
    assert_rows_equal(
        to_sorted_tuples(history_gap_fill(spark, source)), expected, rel=1e-8
    )


def test_energy_forecast_beats_forward_fill_baseline(spark, sample):
    forecast_pdf = feeder_energy_forecast(spark, sample).toPandas()
    assert (forecast_pdf.groupby("depart").size() == 12).all()
    assert (
        np.isfinite(forecast_pdf.forecast_kwh).all()
        and (forecast_pdf.forecast_kwh >= 0).all()
    )
    errors = (
        forecast_pdf[["forecast_kwh", "carried_kwh"]]
        .sub(forecast_pdf.actual_kwh, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_kwh < 0.5 * errors.carried_kwh


def test_energy_forecast_learns_seasonality_and_trend_from_past_data_only(
    spark, tmp_path
):
    def true_kwh(month_idx):
        return (100 + month_idx % 12) * 1.1 ** (month_idx // 12)

    energy = {("a", month_idx): true_kwh(month_idx) for month_idx in range(48)}
    energy |= {("a", 5): 1e6, ("a", 47): -1.0, ("a", 48): 1e9}
    energy |= {("too short", month_idx): 1.0 for month_idx in range(25, 60)}
    source = write_inputs(tmp_path, energy_history=make_history_rows(energy))
    expected = [
        (
            "a",
            month(month_idx),
            energy.get(("a", month_idx)),
            true_kwh(46),
            true_kwh(month_idx),
        )
        for month_idx in range(48, 60)
    ]
    assert_rows_equal(to_sorted_tuples(feeder_energy_forecast(spark, source)), expected)


def test_load_clusters_explain_most_of_the_variance(spark, sample):
    rows = feeder_load_clusters(spark, sample).collect()
    profiles = np.array([r.profile for r in rows])
    cluster_ids = np.array([r.cluster_id for r in rows])

    def sum_squared_deviations(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(cluster_ids) == {0, 1, 2, 3}
    assert sum(
        sum_squared_deviations(profiles[cluster_ids == cluster_id])
        for cluster_id in range(4)
    ) < 0.4 * sum_squared_deviations(profiles)


def test_load_profile_is_scale_invariant_and_requires_all_twelve_months(
    spark, tmp_path
):
    energy = {
        (str(scale), month_idx): scale * (month_idx + 1.0)
        for scale in (1, 1024)
        for month_idx in range(12)
    }
    energy |= {("incomplete", month_idx): float(month_idx) for month_idx in range(12)}
    source = write_inputs(tmp_path, energy_history=make_history_rows(energy))
    small, large = feeder_load_clusters(spark, source).collect()
    assert (
        small.profile
        == large.profile
        == pytest.approx([month_number / 6.5 for month_number in range(1, 13)])
    )
    assert small.cluster_id == large.cluster_id


def test_load_clusters_recover_synthetic_seasonal_profiles(spark, tmp_path):
    rng = Random(9)
    energy = {
        (f"{peak_quarter} {scale}", month_idx): scale
        * (1 + (month_idx % 12 // 3 == peak_quarter))
        * rng.uniform(0.95, 1.05)
        for peak_quarter in range(4)
        for scale in (1, 30, 900, 27_000)
        for month_idx in range(24)
    }
    invalid_rows = [
        {},
        {"depart": "0 1"},
        {"depart": "0 1", "date_mois": month(30), "energie": -5},
    ]
    source = write_inputs(
        tmp_path, energy_history=make_history_rows(energy) * 2 + invalid_rows
    )
    assignments = to_sorted_tuples(
        feeder_load_clusters(spark, source), "depart", "cluster_id"
    )
    assert sorted(
        cluster
        for _, cluster in {
            (feeder[0], cluster_id) for feeder, cluster_id in assignments
        }
    ) == [0, 1, 2, 3]


def test_models_recover_synthetic_causes_and_durations(spark, tmp_path):
    def true_minutes(directorate, mode):
        return {"remote": 2, "on site": 60, None: 15}[mode] * (
            3 if directorate == "far" else 1
        )

    cause_by_signal = {1: 101, 2: 102, None: 103}
    incidents = [
        {
            "date_heure_debut": (start := datetime(year, 1, day)),
            "date_heure_fin": start
            + timedelta(minutes=true_minutes(directorate, mode) * (day > 1)),
            "nom_abrege_d": directorate,
            "reen_mode": mode,
            "signalisation": signal,
            "cause": cause_by_signal[signal] if day > 3 else 999,
        }
        for year, day, signal in product((2024, 2025), range(1, 6), cause_by_signal)
        for directorate, mode in product(("far", None), ("remote", "on site", None))
    ]
    codes = [{"code_cause": code} for code in (101, 101, 102, 103, None)]
    source = write_inputs(
        tmp_path, incidents=[*incidents, *incidents, {}], cause_codes=codes
    )
    predicted_causes = to_sorted_tuples(
        incident_cause_model(spark, source), "signalisation", "predicted_cause"
    )
    assert set(predicted_causes) == set(cause_by_signal.items())
    for row in outage_duration_model(spark, source).collect():
        expected = true_minutes(row.nom_abrege_d, row.reen_mode)
        assert row.predicted_minutes == pytest.approx(expected, rel=0.01)


def test_models_learn_high_cardinality_features(spark, tmp_path):
    def true_minutes(mode):
        return 2 ** (mode % 11)

    incidents = [
        {
            "date_heure_debut": (start := datetime(year, 1, 1)),
            "date_heure_fin": start + timedelta(minutes=true_minutes(mode)),
            "reen_mode": str(mode),
            "cause": mode % 7,
        }
        for year, mode in product((2024, 2025), range(5000))
    ]
    codes = [{"code_cause": code} for code in range(7)]
    source = write_inputs(tmp_path, incidents=incidents, cause_codes=codes)
    assert (
        incident_cause_model(spark, source).where("predicted_cause = cause").count()
        == 5000
    )
    within_tolerance = "predicted_minutes / actual_minutes BETWEEN 0.8 AND 1.25"
    assert outage_duration_model(spark, source).where(within_tolerance).count() == 5000


def test_failure_forecast_shrinks_toward_mean_in_proportion_to_noise(spark, tmp_path):
    incidents = [
        {"nom_expl": asset, "date_heure_debut": datetime(year, 1, day + 1)}
        for asset, failures_per_year in {"sound": 1, "frail": 5, None: 9}.items()
        for year, day in product(range(2020, 2025), range(failures_per_year))
    ]
    source = write_inputs(tmp_path, incidents=incidents * 2)
    # Five-year counts of 5 and 25 have mean 15 and variance 100, so Poisson noise explains 15%.
    expected = [("sound", 0.85 * 1 + 0.15 * 3), ("frail", 0.85 * 5 + 0.15 * 3)]
    forecast_df = asset_failure_forecast(spark, source)
    assert_rows_equal(
        to_sorted_tuples(forecast_df, "nom_expl", "expected_2025"), expected
    )


def test_cause_model_beats_majority_class_baseline(spark, sample):
    predictions_pdf = incident_cause_model(spark, sample).toPandas()
    labeled_pdf = predictions_pdf[predictions_pdf.labelled]
    assert predictions_pdf.confidence.between(0, 1).all()
    baseline_accuracy = labeled_pdf.cause.value_counts(normalize=True).max()
    assert (
        labeled_pdf.predicted_cause == labeled_pdf.cause
    ).mean() > baseline_accuracy + 0.3


def test_duration_model_halves_constant_baseline_error(spark, sample):
    predictions_pdf = outage_duration_model(spark, sample).toPandas()
    log_actual = np.log(predictions_pdf.actual_minutes)
    log_predicted = np.log(predictions_pdf.predicted_minutes)
    assert np.isfinite(log_predicted).all()
    assert (log_predicted - log_actual).abs().mean() < 0.5 * (
        log_actual - log_actual.mean()
    ).abs().mean()


def test_failure_forecast_beats_prior_year_and_mean_baselines(spark, sample):
    forecast_pdf = asset_failure_forecast(spark, sample).toPandas()

    def sum_squared_errors(prediction):
        return ((prediction - forecast_pdf.failures_2025) ** 2).sum()

    assert sum_squared_errors(forecast_pdf.expected_2025) < sum_squared_errors(
        forecast_pdf.failures_2024
    )
    assert sum_squared_errors(forecast_pdf.expected_2025) < 0.6 * sum_squared_errors(
        forecast_pdf.failures_2024.mean()
    )


@pytest.mark.parametrize(
    "model, sql",
    [
        (
            incident_cause_model,
            """SELECT DISTINCT nom_expl, date_heure_debut, signalisation, code_origine_bcc,
                      reen_mode, cause, (cause IN (SELECT code_cause FROM cause_codes)) IS TRUE
               FROM incidents WHERE year(date_heure_debut) >= 2025""",
        ),
        (
            outage_duration_model,
            """SELECT DISTINCT nom_expl, date_heure_debut AS a, date_heure_fin AS b, nom_abrege_d,
                      reen_mode, cause, IF(b > a, (epoch_us(b) - epoch_us(a)) / 6e7, NULL)
               FROM incidents WHERE year(date_heure_debut) >= 2025""",
        ),
        (
            asset_failure_forecast,
            """SELECT nom_expl, count(*) FILTER (year(a) < 2025) AS earlier,
                      count(*) FILTER (year(a) = 2024), count(*) FILTER (year(a) = 2025)
               FROM (SELECT DISTINCT nom_expl, date_heure_debut AS a FROM incidents)
               WHERE nom_expl IS NOT NULL GROUP BY ALL HAVING earlier > 0""",
        ),
    ],
    ids=["cause", "duration", "failures"],
)
def test_every_edge_case_gets_a_prediction(spark, awkward, model, sql):
    rows = to_sorted_tuples(model(spark, awkward))
    expected = exact(awkward, sql)
    num_observed_columns = len(expected[0])
    assert_rows_equal([row[:num_observed_columns] for row in rows], expected)
    assert all(
        0 < value < float("inf") for row in rows for value in row[num_observed_columns:]
    )


@pytest.mark.parametrize(
    "model, column, forged, prediction",
    [
        (incident_cause_model, "cause", "1", ["predicted_cause", "confidence"]),
        (outage_duration_model, "date_heure_fin", "NULL", ["predicted_minutes"]),
        (asset_failure_forecast, "nom_expl", "'F1'", ["expected_2025"]),
    ],
)
def test_holdout_years_do_not_leak_into_training(
    spark, awkward, model, column, forged, prediction
):
    def collect_predictions(source):
        predictions_df = model(spark, source).select(
            "nom_expl", *(bround(name, 6) for name in prediction)
        )
        return set(to_sorted_tuples(predictions_df))

    modified_df = read_table(spark, awkward, "incidents").withColumn(
        column, expr(f"IF(year(date_heure_debut) >= 2025, {forged}, {column})")
    )
    assert collect_predictions(
        override_inputs(awkward, {"incidents": modified_df})
    ) == collect_predictions(awkward)


@pytest.mark.parametrize(
    "earlier_cases, cause, minutes", [(0, None, None), (1, 7, 30.0)]
)
def test_models_handle_zero_or_one_training_rows(
    spark, tmp_path, earlier_cases, cause, minutes
):
    training_row = {
        "date_heure_debut": datetime(2024, 1, 1),
        "date_heure_fin": datetime(2024, 1, 1, 0, 30),
        "cause": 7,
    }
    incidents = [training_row] * earlier_cases + [
        {"date_heure_debut": "2025-01-01", "reen_mode": "x"}
    ]
    source = write_inputs(
        tmp_path, incidents=incidents, cause_codes=[{"code_cause": 7}]
    )
    assert to_sorted_tuples(incident_cause_model(spark, source), "predicted_cause") == [
        (cause,)
    ]
    assert_rows_equal(
        to_sorted_tuples(outage_duration_model(spark, source), "predicted_minutes"),
        [(minutes,)],
    )


def compute_april_outlook(spark, target_row_counts):
    """Return outlook rows keyed by ``as_of`` for a run in April 2022.

    Monthly TMC is 9 minutes in 2020, 11 in 2021 and 20 in 2022, multiplied by the month's number
    of target rows. ``target_row_counts`` maps month indices to that number, which defaults to 1.
    """
    target_months = [
        month_idx
        for month_idx in range(36)
        for _ in range(target_row_counts.get(month_idx, 1))
    ]
    series = [
        (
            month(month_idx),
            [9.0, 11.0, 20.0][month_idx // 12] * target_months.count(month_idx),
        )
        for month_idx in set(target_months)
    ]
    targets = [(month(month_idx), 12.25) for month_idx in target_months]
    outlook_df = project_year_end(
        spark.createDataFrame(series, "debut_mois date, tmc double"),
        spark.createDataFrame(targets, "debut_mois date, objectif_tmc double"),
        Settings(run_date=date(2022, 4, 10)),
        coverage=0.8,
        history_years=5,
    )
    return {row.as_of: row for row in outlook_df.collect()}


def test_outlook_weights_months_by_target_row_count(spark):
    rows = compute_april_outlook(spark, {5: 2, 18: 0, 30: 0, 31: 0, 32: 2})
    assert rows[max(rows)].forecast_tmc == 3 * 20 + 8 * 10


def test_outlook_matches_hand_computed_values(spark):
    rows = compute_april_outlook(spark, {})
    april = rows[max(rows)]
    year_end_dist = NormalDist(3 * 20 + 9 * 10, (9 * 2 * 1.5) ** 0.5)
    assert (april.as_of, april.tmc_so_far, april.actual_tmc) == (
        date(2022, 4, 1),
        60,
        None,
    )
    assert (
        april.forecast_low,
        april.forecast_tmc,
        april.forecast_high,
    ) == pytest.approx(
        [year_end_dist.inv_cdf(quantile) for quantile in (0.1, 0.5, 0.9)]
    )
    assert april.miss_probability == pytest.approx(1 - year_end_dist.cdf(147), abs=2e-4)
    assert (rows[month(5)].forecast_tmc, rows[month(5)].actual_tmc) == (None, 108)


def test_outlook_backtest_converges_to_year_end_actuals(spark, sample):
    outlook_pdf = year_end_target_outlook(spark, sample).toPandas().dropna()
    relative_error = (outlook_pdf.forecast_tmc / outlook_pdf.actual_tmc - 1).abs()
    is_second_half = outlook_pdf.as_of.map(lambda as_of: as_of.month > 6)
    assert (
        relative_error[is_second_half].mean() < relative_error[~is_second_half].mean()
    )
    assert (
        0.7
        < outlook_pdf.actual_tmc.between(
            outlook_pdf.forecast_low, outlook_pdf.forecast_high
        ).mean()
        < 0.95
    )
    assert outlook_pdf.miss_probability.between(0, 1).all()
