"""Test that sketches stay within their error bounds and models beat naive baselines on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from seatloom.operators import models
from seatloom.queries import dependencies, reports, travellers
from seatloom.schema import CHECKINS, PASSENGERS, SEAT_EXPORT
from seatloom.scratch import materialize_with_metrics
from seatloom.sources.datasets import load
from tests.made_up import CLASSES
from tests.support import booking, create_table_df, records, collect_tuples


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.fixture(params=["delivered", "awkward"])
def larger_dir(request, delivered, awkward_dir) -> str:
    return delivered(0.01) if request.param == "delivered" else awkward_dir


def test_approx_traveller_counts_are_within_tolerance(spark, larger_dir):
    travellers_by_group = defaultdict(list)
    for row in records(larger_dir, PASSENGERS):
        source, dest, *person = fields = [
            row[name] for name in ("source", "dest", "firstname", "lastname", "address")
        ]
        if None not in fields:
            for group in (
                ("route", source, dest),
                ("origin", source, None),
                ("total", None, None),
            ):
                travellers_by_group[group].append(tuple(person))
    estimates = collect_tuples(reports.approx_route_travellers(spark, larger_dir))
    assert {row[:3]: row[3] for row in estimates} == {
        group: len(people) for group, people in travellers_by_group.items()
    }
    assert all(
        is_close(row[4], len(set(travellers_by_group[row[:3]]))) for row in estimates
    )


def test_approx_booking_time_quantiles_are_within_rank_tolerance(spark, larger_dir):
    times_by_source = defaultdict(list)
    for row in records(larger_dir, PASSENGERS):
        if None not in (row["source"], row["booking_secs"]):
            times_by_source[row["source"]].append(row["booking_secs"])
    estimates = collect_tuples(reports.approx_booking_time_quantiles(spark, larger_dir))
    assert len(estimates) == 6 * len(times_by_source)
    for source, pct, n, estimate in estimates:
        times = sorted(times_by_source[source])
        tolerance = 0.01 * n + 1
        assert n == len(times) and estimate in times
        assert (
            bisect_left(times, estimate) + 1 - tolerance
            <= n * pct / 100
            <= bisect_right(times, estimate) + tolerance
        )


def test_approx_key_screen_estimates_cardinality_and_flags_likely_keys(
    spark, larger_dir
):
    rows = records(larger_dir, SEAT_EXPORT)
    candidates = collect_tuples(dependencies.approx_key_screen(spark, larger_dir))
    assert len({names for names, *_ in candidates}) == 153
    for names, n_rows, estimate, likely_key in candidates:
        columns = names.split(",")
        assert is_close(estimate, len({tuple(map(row.get, columns)) for row in rows}))
        assert estimate <= n_rows == len(rows) and likely_key == (
            10 * estimate >= 9 * n_rows
        )


def test_checkin_model_exceeds_auc_threshold_on_held_out_bookings(spark, delivered):
    predictions = models.predict_checkin(
        *(load(spark, delivered(0.01), spec) for spec in (PASSENGERS, CHECKINS))
    )
    scored = collect_tuples(
        predictions.rows.filter("held_out").select("label", "probability")
    )
    negatives = sorted(score for label, score in scored if not label)
    ranks = (
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for label, score in scored
        if label
    )
    auc = fmean(ranks) / len(negatives)
    assert auc > 0.65
    assert predictions.quality == {
        "n_held_out": len(scored),
        "area_under_roc": pytest.approx(auc),
    }


def test_class_model_beats_class_prior_baseline(spark, delivered):
    bookings = records(delivered(0.01), PASSENGERS)
    labels = {
        row["passenger_id"]: (row["requested_class"] or "").lower() for row in bookings
    }
    predictions = models.impute_class(load(spark, delivered(0.01), PASSENGERS))
    scored = predictions.rows.collect()
    train_counts = Counter(
        labels[row.passenger_id] for row in scored if row.role == "train"
    )
    test_rows = [row for row in scored if row.role == "test"]
    log_loss = fmean(
        -math.log(row[f"p_{labels[row.passenger_id]}"]) for row in test_rows
    )
    assert log_loss < 0.95 * fmean(
        -math.log(train_counts[labels[row.passenger_id]] / train_counts.total())
        for row in test_rows
    )
    assert predictions.quality["log_loss"] == pytest.approx(log_loss)


def test_forecast_beats_median_baseline(spark, delivered):
    predictions = models.forecast_demand(load(spark, delivered(0.1), PASSENGERS))
    flights = predictions.rows.collect()
    baseline = median(row.n_bookings for row in flights if not row.held_out)
    mae = fmean(abs(row.forecast - row.n_bookings) for row in flights if row.held_out)
    assert mae < 0.8 * fmean(
        abs(baseline - row.n_bookings) for row in flights if row.held_out
    )
    assert predictions.quality["mean_absolute_error"] == pytest.approx(mae)


def test_held_out_rows_do_not_leak_into_training(spark, awkward_dir):
    def predict_probabilities(df) -> dict:
        return dict(
            collect_tuples(
                models.impute_class(df).rows.select("passenger_id", "p_first")
            )
        )

    def predict_demand(df) -> dict:
        return {
            row[:3]: row.forecast for row in models.forecast_demand(df).rows.collect()
        }

    bookings_df = load(spark, awkward_dir, PASSENGERS)
    relabelled_df = bookings_df.withColumn(
        "requested_class", F.expr("IF(passenger_id % 5 = 0, 'first', requested_class)")
    )
    assert predict_probabilities(relabelled_df) == pytest.approx(
        predict_probabilities(bookings_df)
    )
    oversampled_df = bookings_df.union(
        bookings_df.filter("travel_date > DATE '2024-06-01'")
    )
    assert predict_demand(oversampled_df) == pytest.approx(predict_demand(bookings_df))


def test_models_score_edge_case_rows(spark, awkward_dir):
    assert all(
        0 < row.probability < 1
        for row in travellers.predict_checkin(spark, awkward_dir).collect()
    )
    assert all(
        0 < row.forecast < math.inf
        for row in travellers.forecast_flight_demand(spark, awkward_dir).collect()
    )
    imputed = collect_tuples(travellers.impute_requested_class(spark, awkward_dir))
    assert len(imputed) == len(records(awkward_dir, PASSENGERS))
    for _, _, *probabilities, predicted in imputed:
        assert (
            sum(probabilities) == pytest.approx(1)
            and predicted == CLASSES[probabilities.index(max(probabilities))]
        )


def test_models_handle_empty_training_set(spark):
    bookings_df = create_table_df(spark, PASSENGERS, [booking(5)])
    checkins_df = create_table_df(spark, CHECKINS, [(1, 5, 1, True, None)])
    assert collect_tuples(models.predict_checkin(bookings_df, checkins_df).rows) == [
        (5, True, True, pytest.approx(0.5))
    ]
    assert collect_tuples(
        models.impute_class(bookings_df).rows.select("role", "predicted_class")
    ) == [("test", "economy")]
    assert collect_tuples(
        models.forecast_demand(bookings_df).rows.select("held_out", "forecast")
    ) == [(True, 1.0)]


def test_checkin_model_works_after_write_with_observed_metrics(spark):
    bookings_df, _ = materialize_with_metrics(
        create_table_df(spark, PASSENGERS, map(booking, range(1, 11))), n=F.count("*")
    )
    checkins_df = create_table_df(
        spark,
        CHECKINS,
        [{"passenger_id": i, "check_in": i % 2 == 0} for i in range(1, 11)],
    )
    predictions = models.predict_checkin(bookings_df, checkins_df)
    assert predictions.quality == {"n_held_out": 2, "area_under_roc": 0.5}
    assert [row.probability for row in predictions.rows.collect()] == pytest.approx(
        [0.5] * 10, abs=0.01
    )
