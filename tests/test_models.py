"""Evaluate predictive models on held-out weeks and compare exact fits with brute-force reference implementations."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slotwise import Events
from slotwise.dataset import PERIODS, PIVOT, Dataset
from slotwise.features import plain_sql as sql
from slotwise.models import logistic, next_carousel, queries, segments
from slotwise.models.backtest import backtest
from slotwise.models.evaluation import input_importance
from slotwise.models.head_to_head import rate_offers
from slotwise.models.next_carousel import choose_carousel, recommend_untapped
from slotwise.models.odds import odds_ratios
from slotwise.models.payments import forecast_spend, predict_payers
from slotwise.models.position_bias import fit_position_bias
from slotwise.models.tap_model import (
    fit_tap_model,
    load_tap_model,
    score_taps,
    store_tap_model,
)
from slotwise.payments.uplift import payment_uplift
from slotwise.plans.scoring import score_week, train_for_pivot
from slotwise.schemas import (
    HISTORY_COLUMNS,
    IMPRESSION_KEYS,
    LABEL_COLUMN,
    USER_OFFER_KEYS,
    PIVOT_TRAINING_SCHEMA,
)
from slotwise.streaming.queries import stream_score_impressions
from tests.builders import make_event, make_events, make_df, nov, make_payment
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)

TAPPED_PREDICATE = f"EXISTS (FROM {sql.TAPS} t WHERE {sql.build_join_condition('t', 'p', 'position', 'day')})"
NON_NULL_KEYS_PREDICATE = "user_id IS NOT NULL AND value_prop IS NOT NULL"
NEXT_WEEK_PREDICATE = "day BETWEEN DATE '2020-12-01' AND DATE '2020-12-07'"


def run_sql(folder: str, statement: str) -> pd.DataFrame:
    result = connect_duckdb(folder).execute(statement)
    columns = [column[0] for column in result.description]
    return pd.DataFrame(result.fetchall(), columns=columns)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def with_leakage_guard(events: Events, cutoff_date) -> Events:
    """Return events that raise an error when a job uses a row dated on or after ``cutoff_date``."""
    guarded_user_id = F.when(
        F.col("day") >= cutoff_date, F.raise_error("a model saw the future")
    ).otherwise(F.col("user_id"))
    return events.map(lambda df: df.withColumn("user_id", guarded_user_id))


@pytest.fixture
def events(spark, medium_folder) -> Events:
    return Dataset(spark, medium_folder).events()


def test_tap_model_beats_base_rate_on_holdout_week(lake, events, medium_folder):
    train_for_pivot(lake, PIVOT, with_leakage_guard(events, PERIODS.label_start))
    scored_df = score_week(lake, PIVOT, events)
    assert_matches_sql(
        scored_df.drop("tap_probability"), sql.TRAINING_TABLE, medium_folder
    )
    pdf = scored_df.toPandas()
    base_rate = run_sql(medium_folder, sql.build_training_table_sql("2020-11-24"))[
        LABEL_COLUMN
    ].mean()
    assert auc(pdf[LABEL_COLUMN], pdf.tap_probability) >= 0.68
    assert log_loss(pdf[LABEL_COLUMN], pdf.tap_probability) < log_loss(
        pdf[LABEL_COLUMN], base_rate
    )
    assert (
        pdf.groupby(["value_prop", "position", *HISTORY_COLUMNS], dropna=False)
        .tap_probability.nunique()
        .max()
        == 1
    )


def test_stored_model_is_replaced_only_after_save_completes(spark, lake, monkeypatch):
    def fit_model(label):
        return fit_tap_model(
            make_df(
                spark,
                [(1, "A", 0, nov(1), label, 1, 0, 0, 0)],
                PIVOT_TRAINING_SCHEMA[1:],
            )
        )

    def interrupt():
        raise InterruptedError

    with pytest.raises(FileNotFoundError):
        load_tap_model(lake)
    old_model, new_model = fit_model(0), fit_model(1)
    store_tap_model(lake, old_model)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("slotwise.storage.files.FileSystem.move", lambda *_: interrupt())
        store_tap_model(lake, new_model)
    assert load_tap_model(lake).uid == old_model.uid
    store_tap_model(lake, new_model)
    assert load_tap_model(lake).uid == new_model.uid


@pytest.mark.parametrize(
    "labels", [[], [0, 0], [1]], ids=["no rows", "no taps", "only taps"]
)
def test_degenerate_training_data_yields_valid_probabilities(spark, labels):
    training_df = make_df(
        spark,
        [(1, "A", 0, nov(1), label, 1, 0, 0, 0) for label in labels],
        PIVOT_TRAINING_SCHEMA[1:],
    )
    edge_cases = [
        (None, None, None, nov(8), 0, 0, 0, 0, Decimal(-5)),
        (2, "unseen", 99, nov(8), 0, *[10**15] * 4),
    ]
    scored_df = score_taps(
        fit_tap_model(training_df),
        make_df(spark, edge_cases, PIVOT_TRAINING_SCHEMA[1:]),
    )
    assert [0 < row.tap_probability < 1 for row in scored_df.collect()] == [True, True]
    assert odds_ratios(training_df).count() == 0


def test_logistic_fits_one_weight_per_feature_and_level_and_raises_on_non_convergence(
    spark, monkeypatch
):
    df = spark.range(600).selectExpr(
        "id", "id % 300 AS offer", "bigint(id % 7 = 0) AS y", "1L AS n_copies"
    )
    feature_spec = logistic.FeatureSpec(
        {"size": logistic.log1p_sql("id")}, {"offer": "nullif(offer, 0)"}
    )
    assert logistic.fit_logistic(df, "y", feature_spec).stages[-1].numFeatures == 301
    monkeypatch.setattr(logistic, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="no convergence"):
        logistic.fit_logistic(df, "y", feature_spec)


def test_streaming_scores(spark, medium_folder):
    scored_df = stream_score_impressions(spark, medium_folder)
    assert_matches_sql(
        scored_df.drop("tap_probability"), sql.PRINTS_WITH_HISTORY, medium_folder
    )
    tap_keys = set(
        connect_duckdb(medium_folder)
        .execute(f"SELECT {', '.join(IMPRESSION_KEYS)} FROM {sql.TAPS}")
        .fetchall()
    )
    rows = collect_rows(scored_df)
    labels = pd.Series([None not in row[:4] and row[:4] in tap_keys for row in rows])
    assert auc(labels, pd.Series([row[-1] for row in rows])) >= 0.66


def test_calibration(spark, medium_folder):
    bins = (
        queries.tap_model_calibration(spark, medium_folder)
        .toPandas()
        .sort_values("band", ascending=False)
    )
    labels = run_sql(medium_folder, sql.TRAINING_TABLE)[LABEL_COLUMN]
    assert (bins.n_rows.sum(), bins.n_tapped.sum()) == (len(labels), labels.sum())
    assert len(bins) >= 3 and (np.floor(20 * bins.mean_probability) == bins.band).all()
    assert (
        np.average(abs(bins.mean_probability - bins.tap_rate), weights=bins.n_rows)
        <= 0.04
    )
    assert np.allclose(bins.tap_capture, bins.n_tapped.cumsum() / labels.sum())


def test_backtest_metrics_match_stored_predictions(lake, events, medium_folder):
    folds = backtest(
        lake, events, [PERIODS.previous().previous(), PERIODS.previous(), PERIODS]
    ).collect()
    for fold, train_pivot in zip(
        folds, ("2020-11-10", "2020-11-17", "2020-11-24"), strict=True
    ):
        prediction_counts = (
            lake.audit("backtest_predictions").read([fold.pivot_date]).toPandas()
        )
        pdf = prediction_counts.loc[
            prediction_counts.index.repeat(prediction_counts.n_copies)
        ].reset_index()
        train_labels = run_sql(
            medium_folder, sql.build_training_table_sql(train_pivot)
        )[LABEL_COLUMN]
        assert (fold.n_train, fold.n_test, fold.n_tapped) == (
            len(train_labels),
            len(pdf),
            pdf[LABEL_COLUMN].sum(),
        )
        assert fold.baseline_log_loss == pytest.approx(
            log_loss(pdf[LABEL_COLUMN], train_labels.mean())
        )
        assert fold.log_loss == pytest.approx(
            log_loss(pdf[LABEL_COLUMN], pdf.tap_probability)
        )
        assert fold.auc == pytest.approx(auc(pdf[LABEL_COLUMN], pdf.tap_probability))
        assert fold.auc >= 0.68 and fold.log_loss < fold.baseline_log_loss
    candidates = lake.audit("backtest_candidates").read().toPandas()
    assert len(candidates) == 9
    min_loss = candidates.groupby("pivot_date").log_loss.transform("min")
    assert (candidates.is_chosen == (candidates.log_loss == min_loss)).all()


def test_feature_importance_ranks_predictive_features_first(spark):
    def generate_week(seed: int):
        feature_exprs = [
            f"bigint(pmod(hash(id, {seed}, '{name}'), 4)) AS {name}"
            for name in ("position", *HISTORY_COLUMNS)
        ]
        df = spark.range(20_000).selectExpr(
            "id", *feature_exprs, f"string(pmod(hash(id, {seed}), 3)) AS value_prop"
        )
        tap_percent_expr = "5 + 20 * q_taps_past + if(position = 0, 15, 0)"
        return df.selectExpr(
            "*",
            f"bigint(pmod(xxhash64(id, {seed}), 100) < {tap_percent_expr}) AS {LABEL_COLUMN}",
        )

    ranking = (
        input_importance(generate_week(1), generate_week(2))
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.feature for row in ranking[:2]] == ["q_taps_past", "position"]
    assert ranking[0].auc_drop > 0.1 and all(
        abs(row.log_loss_increase) < 0.002 for row in ranking[2:]
    )


@pytest.mark.parametrize("folder", ["medium_folder", "awkward_folder"])
def test_odds_ratios_match_newton_method_fit(spark, request, folder):
    folder = request.getfixturevalue(folder)
    pdf = run_sql(folder, sql.TRAINING_TABLE)
    features = np.log1p(pdf[HISTORY_COLUMNS].astype(float).clip(lower=0))
    features = features.assign(
        **{f"position_{position}": pdf.position == position for position in (1, 2, 3)},
        intercept=1,
    )
    x = features.to_numpy(float)
    ridge = np.diag([0.001] * 7 + [0])
    weights = np.zeros(8)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - pdf[LABEL_COLUMN].to_numpy()) / len(x) + ridge @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + ridge, gradient)
    expected = dict(zip(features.columns, np.exp(weights)))
    assert dict(collect_rows(queries.tap_model_odds(spark, folder))) == pytest.approx(
        expected, rel=1e-7
    )


def assert_margins_match(fit: pd.DataFrame) -> None:
    for key in ("value_prop", "position"):
        assert (fit.n_prints * fit.fitted_rate - fit.n_tapped).groupby(
            fit[key]
        ).sum().abs().max() < 1e-6


def test_position_bias_matches_iterative_proportional_fitting(spark, small_folder):
    fit = queries.position_bias_fit(spark, small_folder).toPandas()
    counts_sql = f"""
        SELECT value_prop, position, count(*), count(*) FILTER ({TAPPED_PREDICATE}) FROM {sql.PRINTS} p
        WHERE {NON_NULL_KEYS_PREDICATE} AND day IS NOT NULL AND position BETWEEN 0 AND 3 GROUP BY value_prop, position"""
    assert_same_rows(
        fit.iloc[:, :4].values.tolist(),
        connect_duckdb(small_folder).execute(counts_sql).fetchall(),
    )
    attention = pd.Series(1.0, fit.index)
    for _ in range(300):
        appeal = fit.groupby("value_prop").n_tapped.transform("sum")
        appeal /= (fit.n_prints * attention).groupby(fit.value_prop).transform("sum")
        attention = fit.groupby("position").n_tapped.transform("sum")
        attention /= (fit.n_prints * appeal).groupby(fit.position).transform("sum")
    assert np.allclose(fit.fitted_rate, appeal * attention, rtol=1e-9, atol=0)
    assert set(fit.attention[fit.position == 0]) == {1.0}
    assert_margins_match(fit)


@pytest.mark.parametrize(
    "cells",
    [
        [
            ("A", 0, 5, 0),
            ("A", 1, 5, 2),
            ("B", 0, 3, 0),
            ("C", 2, 4, 1),
            ("C", 3, 4, 3),
        ],
        [("A", 0, 5, 2), ("A", 1, 5, 0), ("B", 1, 5, 3)],
        [("A", 0, 5, 0)],
    ],
    ids=[
        "untapped first slot and unconnected slots",
        "solution at the boundary",
        "no taps",
    ],
)
def test_position_bias_matches_margins_without_unique_solution(spark, cells):
    prints = [
        make_event(user, offer, position, nov(1))
        for offer, position, n_prints, _ in cells
        for user in range(n_prints)
    ]
    taps = [
        make_event(user, offer, position, nov(1))
        for offer, position, _, n_taps in cells
        for user in range(n_taps)
    ]
    assert_margins_match(fit_position_bias(make_events(spark, prints, taps)).toPandas())


def test_offer_ratings_match_brute_force_bradley_terry_fit(spark, awkward_folder):
    comparisons_sql = f"""
        WITH shown AS (
            SELECT DISTINCT user_id, day, value_prop,
                EXISTS (FROM {sql.TAPS} t WHERE {sql.build_join_condition("t", "p", "day")}) AS tapped
            FROM {sql.PRINTS} p WHERE {NON_NULL_KEYS_PREDICATE})
        SELECT a.value_prop, b.value_prop
        FROM shown a JOIN shown b USING (user_id, day) WHERE a.tapped AND NOT b.tapped"""
    win_counts = Counter(
        connect_duckdb(awkward_folder).execute(comparisons_sql).fetchall()
    )
    ratings = rate_offers(Dataset(spark, awkward_folder).events()).toPandas()
    assert set(ratings.value_prop) == {offer for pair in win_counts for offer in pair}
    win_matrix = np.array(
        [[win_counts[a, b] for b in ratings.value_prop] for a in ratings.value_prop]
    )
    assert (list(ratings.n_wins), list(ratings.n_losses)) == (
        list(win_matrix.sum(axis=1)),
        list(win_matrix.sum(axis=0)),
    )
    win_matrix, strength = win_matrix + 1 - np.eye(len(win_matrix)), np.ones(
        len(win_matrix)
    )
    for _ in range(5_000):
        strength = win_matrix.sum(axis=1) / (
            (win_matrix + win_matrix.T) / np.add.outer(strength, strength)
        ).sum(axis=1)
    assert np.allclose(ratings.strength, strength / strength.sum(), rtol=1e-7, atol=0)


def check_segments(taps_df, n_segments: int) -> tuple[float, float]:
    """Validate tap counts, centroids and distances.

    Return the fraction of users assigned to their nearest centroid and the fraction of variance unexplained.
    """
    segmentation = segments.segment_users(taps_df)
    pairs = taps_df.select(*USER_OFFER_KEYS).dropna().toPandas()
    counts = pd.crosstab(pairs.user_id, pairs.value_prop)
    profiles = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    members = segmentation.members.toPandas().set_index("user_id").sort_index()
    assert members.n_taps.to_dict() == counts.sum(axis=1).to_dict()
    assert set(members.segment) == set(range(n_segments))
    centroids = profiles.groupby(members.segment).mean()
    actual_centroids = (
        segmentation.centres.toPandas()
        .pivot(index="segment", columns="value_prop", values="weight")
        .fillna(0)
    )
    assert np.allclose(actual_centroids[centroids.columns], centroids)
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(members)), members.segment]
    assert np.allclose(members.distance, assigned_distances, atol=1e-6)
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).sum().sum()
    return (
        np.mean(assigned_distances <= distances.min(axis=1) + 1e-9),
        (assigned_distances**2).sum() / total_sum_of_squares,
    )


def test_feature_vectors_preserve_all_weights_for_large_catalogue(spark):
    weights_df = spark.range(40_000).selectExpr(
        "1L AS user_id", "string(id) AS value_prop", "1D + id AS weight"
    )
    assert sorted(
        segments._build_feature_vectors(weights_df).first().features.values
    ) == list(range(1, 40_001))


def test_segments(events):
    nearest_fraction, unexplained_variance = check_segments(events.taps, 5)
    assert nearest_fraction >= 0.98 and unexplained_variance <= 0.9


@pytest.mark.parametrize("n_profiles", [2, 5])
def test_few_distinct_profiles_yield_one_segment_each(spark, n_profiles):
    proportional_taps = [
        make_event(user, offer, 0, None)
        for user in range(1, 30)
        for offer in "xyy" * user
    ]
    singleton_taps = [
        make_event(-user, f"offer {user}", 0, nov(1)) for user in range(1, n_profiles)
    ]
    assert check_segments(
        make_events(spark, taps=proportional_taps + singleton_taps).taps, n_profiles
    ) == pytest.approx((1, 0))


def test_first_carousel_offer_has_higher_tap_rate_than_last(events, medium_folder):
    carousel = choose_carousel(with_leakage_guard(events, PIVOT), PERIODS).toPandas()
    candidates = run_sql(
        medium_folder,
        f"SELECT DISTINCT user_id, value_prop FROM ({sql.LOOKBACK_PRINTS}) WHERE {NON_NULL_KEYS_PREDICATE}",
    )
    assert (
        len(carousel.merge(candidates)) == len(carousel)
        and carousel.score.between(0, 1).all()
    )
    assert (
        carousel.groupby("user_id")
        .size()
        .equals(candidates.groupby("user_id").size().clip(upper=4))
    )
    ranked = carousel.sort_values(["score", "value_prop"], ascending=[False, True])
    assert (ranked.groupby("user_id").cumcount() == ranked.position).all()
    next_prints_sql = (
        f"FROM {sql.PRINTS} p WHERE {NEXT_WEEK_PREDICATE} AND {NON_NULL_KEYS_PREDICATE}"
    )
    impressions = run_sql(
        medium_folder,
        f"SELECT user_id, value_prop, {TAPPED_PREDICATE} AS tapped {next_prints_sql}",
    )
    tap_rates = carousel.merge(impressions).groupby("position").tapped.mean()
    assert tap_rates[0] >= 1.25 * tap_rates[3]


def test_recommendations_predict_first_taps(spark, medium_folder):
    recommendations = queries.recommend_new_offers(spark, medium_folder).toPandas()
    first_taps_sql = f"SELECT user_id, value_prop, min(day) AS day FROM {sql.TAPS} WHERE {NON_NULL_KEYS_PREDICATE} GROUP BY ALL"
    first_taps = run_sql(medium_folder, first_taps_sql).dropna()
    history = first_taps[first_taps.day < PIVOT]
    has_known_keys = first_taps.user_id.isin(
        history.user_id
    ) & first_taps.value_prop.isin(history.value_prop)
    holdout = first_taps[first_taps.day.between(PIVOT, nov(37)) & has_known_keys]
    assert (
        len(recommendations) == 4 * history.user_id.nunique()
        and recommendations.merge(history).empty
    )
    assert len(holdout) >= 150 and len(recommendations.merge(holdout)) >= 0.15 * len(
        holdout
    )


@pytest.mark.parametrize("cells_per_tile", [100, 36], ids=["one tile", "three tiles"])
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, cells_per_tile):
    monkeypatch.setattr(next_carousel, "CELLS_PER_TILE", cells_per_tile)
    offers_by_user = dict(
        enumerate(map(set, ["abcdef", "ab", "a", "bc", "g", "h", "hi", "abcdefgh"]))
    )
    users_by_offer = {
        offer: {user for user in offers_by_user if offer in offers_by_user[user]}
        for offer in "abcdefghi"
    }

    def score_offer(tapped_offers: set, offer: str) -> float:
        affinities = [
            len(users_by_offer[tapped] & users_by_offer[offer])
            / (len(users_by_offer[tapped]) + 20)
            for tapped in sorted(tapped_offers)
        ]
        return sum(affinities) / len(tapped_offers) + 0.1 * len(
            users_by_offer[offer]
        ) / len(offers_by_user)

    expected = [
        (user, rank, score)
        for user, tapped_offers in offers_by_user.items()
        for rank, score in enumerate(
            sorted(
                (
                    score_offer(tapped_offers, offer)
                    for offer in set(users_by_offer) - tapped_offers
                ),
                reverse=True,
            )[:4],
            1,
        )
    ]
    taps_df = make_events(
        spark,
        taps=[
            make_event(user, offer, 0, nov(1))
            for user in offers_by_user
            for offer in offers_by_user[user]
        ],
    ).taps
    assert_same_rows(recommend_untapped(taps_df).drop("value_prop"), expected)


def test_payment_propensity(events, medium_folder):
    predictions_df = predict_payers(with_leakage_guard(events, PIVOT), PIVOT)
    count_exprs = ", ".join(
        f"count(*) FILTER (source = '{name}') AS n_{name}"
        for name in ("prints", "taps", "pays")
    )
    lookback_predicate = (
        f"{NON_NULL_KEYS_PREDICATE} AND DATE '2020-12-01' - day BETWEEN 1 AND 21"
    )
    expected_sql = f"SELECT user_id, value_prop, {count_exprs} FROM {sql.EVENT_LOG} WHERE {lookback_predicate} GROUP BY ALL"
    assert_matches_sql(
        predictions_df.drop("pay_probability"), expected_sql, medium_folder
    )
    next_pays_sql = (
        f"FROM {sql.PAYS} WHERE {NEXT_WEEK_PREDICATE} AND {NON_NULL_KEYS_PREDICATE}"
    )
    payers = run_sql(
        medium_folder, f"SELECT DISTINCT user_id, value_prop, 1 AS paid {next_pays_sql}"
    )
    pdf = predictions_df.toPandas().merge(payers, how="left").fillna(0)
    assert auc(pdf.paid, pdf.pay_probability) >= 0.70
    assert pdf.pay_probability.mean() == pytest.approx(pdf.paid.mean(), abs=0.05)


def test_spend_forecast(events, medium_folder):
    def build_spend_sql(date_predicate: str, alias: str) -> str:
        return f"""
            SELECT user_id, coalesce(sum(total), 0) AS {alias}
            FROM {sql.EVENT_LOG} WHERE {date_predicate} AND user_id IS NOT NULL GROUP BY ALL"""

    forecast_df = forecast_spend(with_leakage_guard(events, PIVOT), PIVOT)
    assert_matches_sql(
        forecast_df.drop("expected_spend"),
        build_spend_sql(sql.IN_LOOKBACK, "past_spend"),
        medium_folder,
    )
    pdf = forecast_df.toPandas().merge(
        run_sql(medium_folder, build_spend_sql(NEXT_WEEK_PREDICATE, "spent")),
        how="left",
    )
    actual_spend = pdf.spent.astype(float).fillna(0)
    assert np.isfinite(pdf.expected_spend).all() and (pdf.expected_spend >= 0).all()
    assert pdf.expected_spend.rank().corr(actual_spend.rank()) >= 0.40
    assert pdf.expected_spend.sum() == pytest.approx(actual_spend.sum(), rel=0.40)


def test_spend_forecast_ignores_single_day_spike(spark):
    baseline_pays = [
        make_payment(user, "A", "10.00", nov(day))
        for day in range(-20, 31)
        for user in range(40)
        if (user + day) % 4 == 0
    ]
    spike_pays = [make_payment(user, "A", "10.00", nov(27)) for user in range(40)] * 3
    forecast_df = forecast_spend(
        make_events(spark, pays=baseline_pays + spike_pays), PIVOT
    )
    assert forecast_df.agg(F.sum("expected_spend")).first()[0] == pytest.approx(
        7 * 10 * 10.0
    )


def test_uplift_recovers_true_effect_despite_confounding(spark):
    rng, prints, pays, outcomes = random.Random(2), [], [], {True: [], False: []}
    for user in range(6_000):
        is_engaged = user % 2
        prints += [make_event(user, "other", 0, nov(10))] * (16 if is_engaged else 1)
        is_treated = rng.random() < (0.8 if is_engaged else 0.2)
        outcomes[is_treated].append(
            rng.random() < 0.05 + 0.5 * is_engaged + 0.2 * is_treated
        )
        prints += [
            make_event(user, offer, 0, nov(25))
            for offer in ("works", "idle")
            if is_treated
        ]
        pays += [make_payment(user, "works", "1.00", nov(26))] * outcomes[is_treated][
            -1
        ]
        pays += [make_payment(user, "idle", "1.00", nov(26))] * (
            rng.random() < 0.05 + 0.5 * is_engaged
        )
    prints += [
        make_event(None, "works", 0, nov(25)),
        make_event(1, None, None, nov(25)),
        make_event(2, "works", 0, None),
    ]
    uplift_by_offer = {
        row.value_prop: row
        for row in payment_uplift(
            make_events(spark, prints, [], pays), PERIODS
        ).collect()
    }
    assert np.mean(outcomes[True]) - np.mean(outcomes[False]) > 0.45
    assert uplift_by_offer["works"].n_matched == len(outcomes[True])
    assert uplift_by_offer["works"].uplift_per_user == pytest.approx(0.2, abs=0.04)
    assert (
        uplift_by_offer["idle"].extra_pays_low
        < 0
        < uplift_by_offer["idle"].extra_pays_high
        < uplift_by_offer["works"].extra_pays_low
    )
