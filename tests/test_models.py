"""Models beat naive baselines on held-out days, avoid data leakage, and recover simulated effects."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from kickstand.dataset import open_dataset
from kickstand.models import (
    churn,
    demand,
    logistic,
    payback,
    price_response,
    repair_risk,
)
from kickstand.models.elasticity import with_elasticity
from kickstand.operators import rebalancing
from kickstand.periods import Period
from kickstand.plans import forecasts
from kickstand.tables import ZONE_ACTIVITY
from tests.builders import at, day, market, repair, ride, snapshot, zone
from tests.compare import assert_matches_sql, assert_rows, column, values


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    result_df = forecasts.zone_demand(spark, sample_folder)
    pdf = result_df.toPandas()
    assert pdf.predicted_rides.between(0, 1e6).all()
    model_mae, naive_mae = (
        (pdf[name] - pdf.actual_rides).abs().mean()
        for name in ("predicted_rides", "naive_rides")
    )
    assert model_mae <= 0.9 * naive_mae
    assert_matches_sql(
        result_df.drop("predicted_rides"),
        sample_folder,
        """SELECT zone_id, forecast_date,
               count(*) FILTER (ride_date = forecast_date) AS actual_rides,
               count(*) FILTER (ride_date = forecast_date - 7) AS naive_rides
           FROM (SELECT zone_id, DATE '2025-03-10' + unnest(range(7))::INT AS forecast_date FROM dim_zone)
           LEFT JOIN rides ON start_zone_id = zone_id
           GROUP BY ALL""",
    )


def test_demand_forecast_learns_weekly_seasonality_despite_outage(frames):
    def get_typical_rides(date):
        return 4000 if date.weekday() < 5 else 1000

    history = [(10, day(n), get_typical_rides(day(n))) for n in range(-62, -6)]
    counts_df = frames.of("zone_id long, ride_date date, rides long", history)
    predictions = values(
        demand.forecast(
            counts_df, frames.zones([zone(10), zone(11, market_id=2)]), day()
        )
    )
    assert len(predictions) == 14
    for zone_id, date, predicted in predictions:
        assert predicted == pytest.approx(
            get_typical_rides(date) if zone_id == 10 else 0, rel=0.01
        )


@pytest.mark.parametrize("extract", ["sample_folder", "large_sample_folder"])
def test_churn_auc_beats_recency_baseline(spark, request, extract):
    folder = request.getfixturevalue(extract)
    result_df = forecasts.rider_churn(spark, folder)
    pdf = result_df.toPandas()
    assert pdf.churn_probability.between(0, 1).all()
    assert compute_roc_auc(pdf.churn_probability, pdf.churned) > compute_roc_auc(
        pdf.days_since_last_ride, pdf.churned
    )
    assert pdf.churn_probability.mean() == pytest.approx(pdf.churned.mean(), abs=0.05)
    assert_matches_sql(
        result_df.drop("churn_probability"),
        folder,
        """SELECT user_id, count(*) FILTER (age >= 0) AS recent_rides,
               min(age) FILTER (age >= 0) AS days_since_last_ride, min(age) >= 0 AS churned
           FROM (SELECT user_id, DATE '2025-03-02' - ride_date AS age FROM rides)
           WHERE user_id IS NOT NULL AND age BETWEEN -14 AND 27
           GROUP BY ALL HAVING recent_rides > 0""",
    )


def test_repair_risk_auc_beats_past_repairs_baseline(spark, large_sample_folder):
    result_df = forecasts.scooter_repair_risk(spark, large_sample_folder)
    pdf = result_df.toPandas()
    assert pdf.repair_probability.between(0, 1).all()
    assert compute_roc_auc(pdf.repair_probability, pdf.repaired) > compute_roc_auc(
        pdf.past_repairs, pdf.repaired
    )
    assert pdf.repair_probability.mean() == pytest.approx(pdf.repaired.mean(), abs=0.1)
    assert_matches_sql(
        result_df.drop("repair_probability"),
        large_sample_folder,
        """SELECT scooter_id, count(DISTINCT event_id) FILTER (event_date <= '2025-03-09') AS past_repairs,
               count(*) FILTER (event_date BETWEEN '2025-03-10' AND '2025-03-16') > 0 AS repaired
           FROM (SELECT DISTINCT scooter_id FROM scooter_status WHERE snapshot_date = '2025-03-09')
           LEFT JOIN maintenance USING (scooter_id)
           GROUP BY ALL""",
    )


def test_data_after_cutoff_does_not_leak_into_predictions(spark, awkward_folder):
    dataset = open_dataset(spark, awkward_folder)
    cutoff = day(-3)

    def collect_predictions(period):
        rides_df = dataset.rides(period)
        snapshots_df = dataset.snapshots(period)
        repairs_df = dataset.repairs(period)
        prediction_dfs = (
            demand.backtest(dataset.zone_kpi(period), dataset.zones(), cutoff).drop(
                "actual_rides"
            ),
            churn.predict(rides_df, cutoff).drop("churned"),
            repair_risk.predict(
                snapshots_df, repairs_df, dataset.scooters(), cutoff
            ).drop("repaired"),
        )
        return [sorted(values(df)) for df in prediction_dfs]

    expected = collect_predictions(Period(last=cutoff))
    assert all(expected)
    assert expected == collect_predictions(Period())


def test_probability_defaults_to_half_without_history(frames):
    assert column(
        churn.predict(frames.rides([ride()]), day()), "churn_probability"
    ) == [0.5]
    risk_df = repair_risk.predict(
        frames.snapshots([snapshot()]),
        frames.repairs([repair()]),
        frames.scooters([]),
        day(),
    )
    assert values(risk_df) == [("s1", 1, False, 0.5)]


def test_recovers_simulated_elasticity_and_uses_pooled_estimate_for_flat_price_market(
    frames,
):
    rng, rides = random.Random(1), []
    for offset in range(-56, 0):
        price = rng.choice([0.7, 0.85, 1.0])
        offpeak_ride = ride(
            started_at=at(offset, hours=3), fare_local=9.0 * price, fare_usd=price
        )
        rides += [offpeak_ride] * round(50 * price**-1.5) + [
            ride(started_at=at(offset, hours=8))
        ] * 100
        rides += [
            ride(market_id=2, started_at=at(offset, hours=hour)) for hour in (3, 8, 8)
        ]
    result_df = price_response.simulate_offpeak_discount(
        frames.rides(rides), frames.markets(map(market, (1, 2))), peak_hours=1
    )
    elastic, flat_price = result_df.orderBy("market_id").collect()

    assert elastic.elasticity == pytest.approx(-1.5, abs=0.03)
    assert elastic.extra_rides == pytest.approx(
        elastic.offpeak_rides * (0.85**-1.5 - 1), rel=0.03
    )
    assert (
        0
        < elastic.change_low_usd
        < elastic.revenue_change_usd
        < elastic.change_high_usd
    )
    assert (
        flat_price.measured_elasticity is None
        and flat_price.elasticity == elastic.elasticity
    )

    prior_only = price_response.simulate_offpeak_discount(
        frames.rides(rides), frames.markets([market(2)]), peak_hours=1
    ).first()
    assert (
        prior_only.measured_elasticity,
        prior_only.data_weight,
        prior_only.elasticity,
    ) == (None, 0, -0.4)
    assert prior_only.revenue_change_usd == pytest.approx(56 * 2.0 * (0.85**0.6 - 1))


def collect_estimates(frames, slopes, num_days, noise_fn):
    rng = random.Random(3)
    inputs = [
        (market_id, slope, 0.1 * (n % 2))
        for market_id, slope in enumerate(slopes)
        for n in range(num_days)
    ]
    rows = [
        (market_id, log_price, slope * log_price + noise_fn(rng), 0.0)
        for market_id, slope, log_price in inputs
    ]
    observations_df = frames.of(
        "market_id long, log_lever double, log_rides double, lever_variance double",
        rows,
    )
    estimates_df = with_elasticity(
        observations_df.select("market_id").distinct(),
        observations_df,
        [],
        price_response.FARE_ELASTICITY_PRIOR,
    )
    return estimates_df.orderBy("market_id").collect()


def test_shrinkage_removes_noise_but_preserves_real_market_differences(frames):
    noisy_estimates = collect_estimates(
        frames, [0] * 8, 60, lambda rng: rng.gauss(0, 0.5)
    )
    assert (
        max(row.measured_elasticity for row in noisy_estimates) > 1
        and len({row.elasticity for row in noisy_estimates}) == 1
    )
    precise_estimates = collect_estimates(
        frames, [-0.2, -2.0], 60, lambda rng: rng.gauss(0, 0.02)
    )
    assert [row.elasticity for row in precise_estimates] == pytest.approx(
        [-0.2, -2.0], abs=0.12
    )


def test_positive_price_elasticity_is_clamped_to_zero_before_shrinkage(frames):
    (estimate,) = collect_estimates(frames, [4], 60, lambda rng: rng.gauss(0, 0.3))
    assert estimate.measured_elasticity > 2
    assert estimate.elasticity == pytest.approx(-0.4 * (1 - estimate.data_weight))


def test_data_weight_increases_gradually_with_sample_size(frames):
    def compute_data_weight(num_days):
        errors = itertools.cycle([0.05, 0.05, -0.05, -0.05])
        return collect_estimates(frames, [-1], num_days, lambda _: next(errors))[
            0
        ].data_weight

    weights = [compute_data_weight(num_days) for num_days in (4, 8, 12, 16)]
    assert all(
        0 < current - previous < 0.25
        for previous, current in itertools.pairwise(weights)
    )


def test_models_train_on_full_history_unless_limited(frames):
    # Churned riders appear only in the oldest weeks.
    retained_user_rides = [ride(ride_date=day(-n)) for n in range(0, 140, 2)]
    rides_df = frames.rides(
        retained_user_rides
        + [ride(user_id=f"left{n}", ride_date=day(-110 - n)) for n in range(9)]
    )
    limited_history_prob, full_history_prob = (
        churn.predict(rides_df, day(), weeks).first().churn_probability
        for weeks in (3, None)
    )
    assert limited_history_prob == 1 / 5 and full_history_prob < 0.1
    assert logistic.get_origin_dates(day(), 7, day(-29), None) == [
        day(-n) for n in (0, 7, 14, 21, 28)
    ]


def test_random_coupons_and_billing_errors_are_not_treated_as_price_changes(frames):
    rng, rides = random.Random(2), []
    for offset in range(-140, 0):
        offpeak_time = at(offset, hours=3)
        rides += [
            ride(started_at=offpeak_time, fare_local=rng.choice([4.5, 9.0]))
            for _ in range(9 + offset % 3)
        ]
        rides += [ride(started_at=offpeak_time, duration_sec=rng.choice([600, 86_400]))]
        rides += [ride(started_at=at(offset, hours=8))] * 20
    estimate = price_response.simulate_offpeak_discount(
        frames.rides(rides), frames.markets(), peak_hours=1
    ).first()
    assert estimate.data_weight < 0.3
    assert estimate.unpriced_rides == sum(row["duration_sec"] > 600 for row in rides)


def test_payback_subtracts_lost_rides_and_rounds_up_crew_shifts(frames):
    targets_df = frames.of(
        "zone_id long, market_id long, supply long, demand long, target long",
        [(1, 1, 59, 10, 29), (2, 1, 29, 200, 59), (3, 2, 5, 0, 5)],
    )
    proportional_activity = [
        (day(-n), 1, 1, 99, 10 + n, 3 * (10 + n)) for n in range(30)
    ]
    result_df = payback.estimate_move_plan_payback(
        targets_df,
        frames.of(rebalancing.MOVES_SCHEMA, [(1, 1, 2, 30, 30.0)]),
        frames.of(ZONE_ACTIVITY.schema, proportional_activity),
        frames.of(
            "market_id long, revenue_usd double, ride_count long", [(1, 20.0, 10)]
        ),
        frames.markets(map(market, (1, 2))),
    )
    assert_rows(
        result_df.select(
            "market_id",
            "crew_shifts",
            "elasticity",
            "extra_rides",
            "net_gain_usd",
            "return_per_usd",
        ),
        [(1, 2, 1.0, 195.0, 150.0, 1.625), (2, 0, 1.0, 0.0, 0.0, None)],
    )


@pytest.mark.parametrize("extract", ["sample_folder", "awkward_folder"])
def test_what_if_estimates_are_non_null_and_finite(spark, request, extract):
    folder = request.getfixturevalue(extract)
    for query, estimate_col in (
        (forecasts.rebalancing_payback, "net_gain_usd"),
        (forecasts.offpeak_price_response, "revenue_change_usd"),
    ):
        is_finite = column(query(spark, folder), F.abs(estimate_col) < float("inf"))
        assert len(is_finite) >= 4 and all(is_finite)
