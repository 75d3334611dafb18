"""Validate model outputs and estimates against holdout months and brute-force references."""

import shutil
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from subtally.functions.periods import DayRange, first_of_month
from subtally.models.churn import predict_churn
from subtally.models.forecast import forecast_revenue
from subtally.models.recommendations import recommend_services
from subtally.models.segments import segment_subscribers
from subtally.plans import predictions, revenue, subscribers
from subtally.plans.common_sql import (
    CHARGES,
    IDENTIFIED_EVENTS,
    STATE_EVENTS,
    STATE_PERIODS,
)
from subtally.plans.revenue_sql import MONTHLY_SPEND
from subtally.schemas import SERVICES
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_event,
    make_event_log,
    make_df,
    collect_sorted,
    collect_tuples,
)

ACTIVE_SERVICES_SQL = "SELECT DISTINCT service_name FROM services WHERE status = 1"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_churn_scores_cover_active_subscriptions(spark, awkward_dir):
    scores = predictions.churn_scores(spark, awkward_dir)
    expected_sql = f"""
        SELECT subscriber_id, service_name,
               EXISTS (FROM subscription_events e
                       WHERE e.subscriber_id = p.subscriber_id AND e.service_name = p.service_name
                         AND e.action = 'cancel' AND strftime(e.ts, '%Y-%m') = '2024-10')
                   AS cancelled
        FROM {STATE_PERIODS} p
        WHERE action = 'register' AND ts < DATE '2024-10-01' AND until >= DATE '2024-10-01'
    """
    assert_matches_sql(scores.drop("churn_score"), expected_sql, awkward_dir)
    assert scores.toPandas().churn_score.between(0, 1).all()


def test_churn_scores_meet_auc_and_calibration_thresholds_on_holdout(spark, sample_dir):
    scores = predictions.churn_scores(spark, sample_dir).toPandas()
    n_churned = scores.cancelled.sum()
    n_retained = (~scores.cancelled).sum()
    u_statistic = (
        scores.churn_score.rank()[scores.cancelled].sum()
        - n_churned * (n_churned + 1) / 2
    )
    assert u_statistic / (n_churned * n_retained) >= 0.62
    assert abs(scores.churn_score.mean() - scores.cancelled.mean()) <= 0.07


def test_churn_scores_without_past_cancellations(spark):
    events = make_event_log(spark, make_event(1, "2024-05-01", "register"))
    [(_, _, cancelled, score)] = collect_tuples(
        predict_churn(events, date(2024, 10, 1))
    )
    assert not cancelled and 0 < score < 0.5


def test_forecast_covers_every_active_service_and_day(spark, awkward_dir):
    forecast = predictions.revenue_forecast(spark, awkward_dir)
    expected_sql = f"""
        SELECT g.service_name, day, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS actual
        FROM (SELECT *, DATE '2024-10-01' + unnest(range(31))::INT AS day
              FROM ({ACTIVE_SERVICES_SQL}) WHERE service_name IS NOT NULL) g
        LEFT JOIN {CHARGES} c ON c.service_name = g.service_name AND ts::DATE = day
        GROUP BY ALL
    """
    assert_matches_sql(forecast.drop("forecast"), expected_sql, awkward_dir)
    pdf = forecast.toPandas()
    assert np.isfinite(pdf.forecast).all() and (pdf.forecast >= 0).all()
    assert (pdf[pdf.service_name == "IDLE"].forecast == 0).all()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    last_week = connect_duckdb(sample_dir).sql(
        f"""SELECT service_name, isodow(ts), coalesce(sum(amount), 0) FROM {CHARGES}
            WHERE ts::DATE BETWEEN DATE '2024-09-24' AND DATE '2024-09-30' GROUP BY ALL"""
    )
    baseline = {
        (service, weekday): amount for service, weekday, amount in last_week.fetchall()
    }
    rows = collect_tuples(predictions.revenue_forecast(spark, sample_dir))
    model_sse = sum((float(actual) - forecast) ** 2 for _, _, actual, forecast in rows)
    baseline_sse = sum(
        (actual - baseline.get((service, day.isoweekday()), 0)) ** 2
        for service, day, actual, _ in rows
    )
    assert model_sse <= 0.9 * float(baseline_sse)


def test_forecast_extrapolates_trend_and_weekly_seasonality(spark):
    def daily_amount(day_index: int, day: date) -> int:
        return (1000 + 2 * day_index) * (2 if day.weekday() == 5 else 1)

    days = DayRange.of("2024-01-02", "2024-10-14")
    charges = [
        make_event(n, str(day), "charge", amount=daily_amount(n, day))
        for n, day in enumerate(days)
    ]
    forecast = forecast_revenue(
        make_event_log(spark, *charges),
        make_df(spark, [("A", 1)], SERVICES),
        DayRange.of("2024-10-01", "2024-10-14"),
    )
    for _, _, actual, predicted in collect_tuples(forecast):
        assert predicted == pytest.approx(float(actual), rel=0.02)


def test_forecast_trains_on_full_history(spark):
    days = DayRange.of("2023-01-01", "2023-01-07")
    charges = [
        make_event(n, str(day), "charge", amount=1) for n, day in enumerate(days)
    ]
    recent = make_event(9, "2024-09-30", "charge", amount=1)
    services = make_df(spark, [("A", 1)], SERVICES)
    forecast = forecast_revenue(
        make_event_log(spark, *charges, recent), services, DayRange.of("2024-10-01")
    )
    assert (
        forecast.first().forecast > 0
    ), "only the old week shows that Tuesdays earn anything"


def test_recommendations_support_large_service_catalog(spark):
    services = spark.range(20_000).selectExpr(
        "string(id) AS service_name", "1 AS status"
    )
    signups = [(1, "A"), (2, "A"), (2, "77"), (3, "5")]
    events = [
        make_event(n, "2024-01-01", "register", sub_id, name)
        for n, (sub_id, name) in enumerate(signups)
    ]
    offers = recommend_services(
        make_event_log(spark, *events), services, date(2024, 2, 1)
    )
    assert collect_sorted(offers.where("subscriber_id = 1")) == [
        (1, 1, "77"),
        (1, 2, "5"),
        (1, 3, "0"),
    ]


def test_segment_features_match_sql_for_each_payer(spark, awkward_dir):
    expected_sql = f"""
        SELECT subscriber_id, count(*) AS charge_count,
               count(DISTINCT service_name) AS service_count, sum(amount)::DECIMAL(28, 2) AS spend,
               (DATE '2024-11-06' - max(ts)::DATE)::INT AS idle_days
        FROM {CHARGES} WHERE amount > 0 AND subscriber_id IS NOT NULL AND ts < DATE '2024-11-07'
        GROUP BY subscriber_id
    """
    segments = predictions.subscriber_segments(spark, awkward_dir)
    assert_matches_sql(segments.drop("segment"), expected_sql, awkward_dir)


def test_segments_explain_most_feature_variance(spark, sample_dir):
    pdf = predictions.subscriber_segments(spark, sample_dir).toPandas()
    log_features = np.log1p(
        pdf[["charge_count", "service_count", "spend", "idle_days"]].astype(float)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    squared_residuals = (scaled - scaled.groupby(pdf.segment).transform("mean")) ** 2
    assert set(pdf.segment) == set(range(5))
    assert squared_residuals.to_numpy().sum() <= 0.45 * (scaled**2).to_numpy().sum()


def test_identical_profiles_share_a_segment(spark):
    payments = [
        make_event(n, "2024-01-01", "charge", subscriber=n, amount=5) for n in range(3)
    ]
    segments = segment_subscribers(make_event_log(spark, *payments), date(2024, 2, 1))
    assert segments.select("segment").distinct().count() == 1


def _load_registrations(
    folder: str,
) -> tuple[dict[int, set[str]], set[tuple[int, str]]]:
    """Return each subscriber's services before August 2024 and the holdout registrations since."""
    history, holdout = defaultdict(set), set()
    rows = connect_duckdb(folder).sql(
        f"SELECT subscriber_id, service_name, ts FROM {IDENTIFIED_EVENTS} WHERE action = 'register'"
    )
    for subscriber, service, ts in rows.fetchall():
        if ts < datetime(2024, 8, 1):
            history[subscriber].add(service)
        else:
            holdout.add((subscriber, service))
    return history, holdout


def _load_active_services(folder: str) -> set[str]:
    return {
        name for (name,) in connect_duckdb(folder).sql(ACTIVE_SERVICES_SQL).fetchall()
    } - {None}


def test_recommendations_are_distinct_new_and_active(spark, folder):
    history, _ = _load_registrations(folder)
    active = _load_active_services(folder)
    offers = defaultdict(list)
    for subscriber, *offer in collect_sorted(
        predictions.service_recommendations(spark, folder)
    ):
        offers[subscriber].append(offer)
    assert set(offers) <= set(history)
    for subscriber, services in history.items():
        expected_count = min(3, len(active - services))
        assert [rank for rank, _ in offers[subscriber]] == [1, 2, 3][:expected_count]
        assert (
            len({name for _, name in offers[subscriber]} & (active - services))
            == expected_count
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    history, holdout = _load_registrations(sample_dir)
    subscriber_counts = Counter(
        service for services in history.values() for service in services
    )
    popular = sorted(
        _load_active_services(sample_dir),
        key=lambda name: (-subscriber_counts[name], name),
    )
    baseline = {
        (sub_id, name)
        for sub_id in history
        for name in [n for n in popular if n not in history[sub_id]][:3]
    }
    recommended = collect_tuples(
        predictions.service_recommendations(spark, sample_dir).drop("offer_no")
    )
    assert len(holdout & set(recommended)) >= 1.25 * len(holdout & baseline)


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (predictions.churn_scores, "2024-10-01", "cancelled"),
        (predictions.revenue_forecast, "2024-10-01", "actual"),
        (predictions.service_recommendations, "2024-08-01", ""),
    ],
)
def test_future_events_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, cutoff, outcome
):
    shutil.copy(f"{awkward_dir}/services.parquet", tmp_path)
    past_events = connect_duckdb(awkward_dir).sql(
        f"FROM subscription_events WHERE ts < DATE '{cutoff}'"
    )
    past_events.write_parquet(str(tmp_path / "subscription_events.parquet"))
    with_future, without_future = (
        pd.DataFrame(collect_sorted(query(spark, str(data_dir)).drop(outcome)))
        for data_dir in (awkward_dir, tmp_path)
    )
    pd.testing.assert_frame_equal(with_future, without_future, rtol=1e-9)


@pytest.mark.parametrize(
    "query",
    [
        predictions.churn_scores,
        predictions.revenue_forecast,
        predictions.subscriber_segments,
        predictions.service_recommendations,
        subscribers.service_switch_rank,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_tuples(query(spark, empty_dir)) == []


def test_projection_matches_brute_force_markov_chain(spark, folder):
    events = (
        connect_duckdb(folder)
        .sql(
            f"SELECT ts::DATE, subscriber_id, service_name, action FROM {STATE_EVENTS} "
            "ORDER BY ts, event_id"
        )
        .fetchall()
    )

    def get_states_before(day: date) -> dict[int, int]:
        actions = defaultdict(dict)
        for event_date, subscriber, service, action in events:
            if event_date < day:
                actions[subscriber][service] = action
        return {
            sub_id: min(3, [*latest.values()].count("register"))
            for sub_id, latest in actions.items()
        }

    snapshots = [
        get_states_before(first_of_month(date(2023, 11, 1), n)) for n in range(13)
    ]
    transitions = np.zeros((4, 4))
    for before, after in pairwise(snapshots):
        for subscriber, state in before.items():
            transitions[state, after[subscriber]] += 1
    transition_probs = np.array(
        [
            row / row.sum() if row.any() else np.eye(4)[n]
            for n, row in enumerate(transitions)
        ]
    )
    expected = [np.bincount(list(snapshots[-1].values()), minlength=4)]
    for _ in range(12):
        expected.append(expected[-1] @ transition_probs)

    rows = collect_sorted(predictions.subscriber_base_projection(spark, folder))
    assert [row[:2] for row in rows] == [
        (n, label) for n in range(13) for label in ("0", "1", "2", "3+")
    ]
    assert [row[2] for row in rows] == pytest.approx(np.concatenate(expected), rel=1e-9)


def test_switch_rank_matches_exact_pagerank(spark, folder):
    sequences = (
        connect_duckdb(folder)
        .sql(
            f"""SELECT list(service_name ORDER BY ts, event_id) FROM {IDENTIFIED_EVENTS}
            WHERE action = 'register' GROUP BY subscriber_id"""
        )
        .fetchall()
    )
    names = sorted({name for (sequence,) in sequences for name in sequence})
    n_nodes = len(names)
    transitions = np.zeros((n_nodes, n_nodes))
    for (sequence,) in sequences:
        for source, target in pairwise(sequence):
            transitions[names.index(source), names.index(target)] += source != target
    transition_probs = np.array(
        [row / row.sum() if row.any() else row + 1 / n_nodes for row in transitions]
    )
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_probs.T, np.full(n_nodes, 0.15 / n_nodes)
    )

    rows = collect_sorted(subscribers.service_switch_rank(spark, folder))
    assert [row[:3] for row in rows] == list(
        zip(names, transitions.sum(0), transitions.sum(1), strict=True)
    )
    assert [row[3] for row in rows] == pytest.approx(expected, rel=1e-10)


def test_approx_period_payers_are_close_to_exact_counts(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT service_name, level, date_trunc(level, ts)::DATE,
                   count(DISTINCT ts::DATE), count(DISTINCT subscriber_id)
            FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS level FROM {IDENTIFIED_EVENTS})
            WHERE action = 'charge' GROUP BY ALL"""
    )
    estimated = collect_sorted(revenue.approx_period_payers(spark, folder))
    for actual, expected in zip(estimated, sorted(exact.fetchall()), strict=True):
        assert actual[:4] == expected[:4]
        assert abs(actual[4] - expected[4]) <= max(2, 0.05 * expected[4])


def test_approx_spend_quantiles_are_observed_values_within_rank_error(spark, folder):
    months = connect_duckdb(folder).sql(
        f"SELECT month_start, list(spend) FROM ({MONTHLY_SPEND}) GROUP BY 1"
    )
    estimated = collect_sorted(revenue.approx_spend_quantiles(spark, folder))
    for row, (month, spends) in zip(estimated, sorted(months.fetchall()), strict=True):
        assert row[:2] == (month, len(spends))
        assert list(row[2:]) == sorted(row[2:])
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            assert value in spends
            assert sum(spend < value for spend in spends) <= (quantile + 0.005) * len(
                spends
            )
            assert sum(spend <= value for spend in spends) >= (quantile - 0.005) * len(
                spends
            )
