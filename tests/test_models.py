"""Test the models against held-out data or NumPy reference implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from eventmere.plans.models.forecast import forecast_next_week
from eventmere.plans.models.propensity import score_propensity
from eventmere.plans.models.recommendations import CLUSTER_WEIGHT, recommend_items
from eventmere.plans.models.segments import segment_buyers
from eventmere.plans.users.linked_accounts import group_accounts
from eventmere.sources.locations import read_dataset
from tests.support import at, collect_multiset, create_df, collect_tuples, write_rows

CUTOFF_DAY = 42
CUTOFF = at(days=CUTOFF_DAY)


def test_forecast_matches_least_squares(spark):
    rng = random.Random(13)
    sales = [
        (1, rng.randrange(-3, 60), Decimal(rng.randint(-900, 9_000)))
        for _ in range(300)
    ]
    sales += [
        (2, 55, Decimal(10)),
        (3, 5, None),
        (4, 5, Decimal(1)),
        (None, 5, Decimal(1)),
    ]
    purchases = [
        (0, user, None, amount, at(days=day, hours=23)) for user, day, amount in sales
    ]
    forecast_df = forecast_next_week(
        create_df(spark, "purchases", [*purchases, (0, 1, None, Decimal(5), None)]),
        create_df(spark, "signups", [(1, "AR"), (2, "UY"), (3, "CL"), (4, "")]),
        at().date(),
        weeks=8,
    )

    days, expected = np.arange(63), []
    design_matrix = np.column_stack([np.eye(7)[days % 7], days])
    for buyer, country in ((1, "AR"), (2, "UY")):
        daily_totals = [
            float(sum(a for user, d, a in sales if (user, d) == (buyer, day)))
            for day in range(56)
        ]
        coeffs = np.linalg.lstsq(design_matrix[:56], daily_totals)[0]
        expected += [
            (
                country,
                at(days=day).date(),
                pytest.approx(design_matrix[day] @ coeffs),
                pytest.approx(coeffs[-1]),
            )
            for day in range(56, 63)
        ]
    assert sorted(collect_tuples(forecast_df)) == expected


def compute_roc_auc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_propensity_meets_recent_activity_baseline_without_data_leakage(
    spark, tmp_path
):
    rng = random.Random(14)
    events = [{"user_id": None, "ts": at()}, {"user_id": -1, "ts": None}]
    for user in range(1_200):
        purchase_prob = rng.random() * 0.5
        for _ in range(int(rng.expovariate(1 / 25))):
            event = (
                "purchase"
                if rng.random() < purchase_prob
                else rng.choice(["login", None])
            )
            events.append(
                {"user_id": user, "event": event, "ts": at(days=rng.randrange(60))}
            )
    valid_events = [
        event for event in events if None not in (event["user_id"], event["ts"])
    ]
    past_events = [event for event in valid_events if event["ts"] < CUTOFF]

    def run_scoring(name, rows):
        source = write_rows(tmp_path / name, "event_log", rows)
        return score_propensity(spark, source, str(tmp_path / f"{name}-model"), CUTOFF)

    result = run_scoring("all", events)
    users, scores, labels = zip(*collect_tuples(result.rows))
    buyers = {
        event["user_id"]
        for event in valid_events
        if event["event"] == "purchase"
        and CUTOFF <= event["ts"] < at(days=CUTOFF_DAY + 14)
    }
    assert sorted(users) == sorted({event["user_id"] for event in past_events})
    assert labels == tuple(user in buyers for user in users)

    recent_counts = Counter(
        event["user_id"]
        for event in past_events
        if event["ts"] >= at(days=CUTOFF_DAY - 14)
    )
    baseline_auc = compute_roc_auc([recent_counts[user] for user in users], labels)
    assert compute_roc_auc(scores, labels) >= baseline_auc
    assert result.report["baseline_auc"] == pytest.approx(baseline_auc)
    assert result.report["auc"] == pytest.approx(
        compute_roc_auc(scores, labels), abs=1e-3
    )
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.1)
    assert collect_multiset(
        run_scoring("past", past_events).rows.drop("bought")
    ) == collect_multiset(zip(users, scores))


def compute_best_kmeans_cost(points) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(200):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == k].mean(axis=0) for k in np.unique(assignments)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_segmentation_converges_near_reference_kmeans_cost(spark, tmp_path):
    rng = random.Random(15)
    purchases = [
        (
            0,
            user,
            None,
            rng.choice([None, Decimal(int(rng.lognormvariate(4, 2)) - 9)]),
            at(days=day),
        )
        for user in [None, *range(900)]
        for day in [rng.uniform(0, 45) for _ in range(1 + int(rng.expovariate(0.2)))]
    ]
    result = segment_buyers(
        spark,
        write_rows(tmp_path / "in", "purchases", purchases),
        str(tmp_path),
        CUTOFF,
    )
    rows = sorted(collect_tuples(result.rows))

    histories = defaultdict(list)
    for _, user, _, amount, ts in purchases:
        if user is not None and ts < CUTOFF:
            histories[user].append(
                ((CUTOFF - ts).total_seconds() / 86_400, amount or 0)
            )
    assert [row[:4] for row in rows] == [
        (
            user,
            pytest.approx(min(history)[0]),
            len(history),
            sum(amount for _, amount in history),
        )
        for user, history in histories.items()
    ]

    log_features = np.log1p(np.maximum(0, [row[1:4] for row in rows]))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([r[4] for r in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances[
        np.arange(len(rows)), segments
    ].sum() <= 1.2 * compute_best_kmeans_cost(points)
    model_rows = collect_tuples(read_dataset(spark, f"{tmp_path}/model"))
    assert np.allclose(
        [row[1:3] for row in model_rows],
        np.array([log_features.mean(axis=0), log_features.std(axis=0)]).T,
    )
    assert np.allclose([row[3] for row in model_rows], centroids.T, atol=0.1)


def test_identical_buyers_share_one_segment(spark, tmp_path):
    source = write_rows(
        tmp_path / "in", "purchases", [(0, user, None, None, at()) for user in range(3)]
    )
    segments_df = segment_buyers(spark, source, str(tmp_path), CUTOFF).rows
    assert sorted(collect_tuples(segments_df)) == [
        (user, 42.0, 1, 0.0, 0) for user in range(3)
    ]


def test_recommendations_exclude_purchased_items_cover_all_buyers_and_beat_baseline(
    spark, tmp_path
):
    rng = random.Random(16)
    items = [f"i{index}" for index in range(90)]
    purchases = [(0, -1, item, None, at()) for item in items[2:]] + [
        (0, None, "x", None, at())
    ]
    for user in range(500):
        preferred_items = items[user % 6 :: 6]
        for item in rng.choices(
            preferred_items, [1 / rank for rank in range(1, 16)], k=7
        ):
            purchases.append((0, user, item, None, at(days=rng.randrange(56))))
    history = [row for row in purchases if row[4] < CUTOFF and row[1] is not None]

    def run_recommender(name, rows):
        source = write_rows(tmp_path / name, "purchases", rows)
        return recommend_items(spark, source, str(tmp_path / f"{name}-curated"), CUTOFF)

    result = run_recommender("all", purchases)
    purchased_items = defaultdict(set)
    recs_by_user = defaultdict(list)
    holdout_items = defaultdict(set)
    for _, user, item, *_ in history:
        purchased_items[user].add(item)
    for user, _, item, score in sorted(collect_tuples(result.rows)):
        recs_by_user[user].append((item, score))
    buyer_counts = Counter(
        item for basket in purchased_items.values() for item in basket
    )
    assert recs_by_user.keys() == purchased_items.keys()
    for user, recs in recs_by_user.items():
        candidates = buyer_counts.keys() - purchased_items[user]
        scores = [score for _, score in recs]
        assert (
            len(dict(recs).keys() & candidates) == len(recs) == min(5, len(candidates))
        )
        assert scores == sorted(scores, reverse=True)

    for _, user, item, _, ts in purchases:
        if (
            ts >= CUTOFF
            and user in recs_by_user
            and item in buyer_counts.keys() - purchased_items[user]
        ):
            holdout_items[user].add(item)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    hits = [
        bool(holdout_items[user] & dict(recs_by_user[user]).keys())
        for user in holdout_items
    ]
    baseline_hits = [
        bool(
            holdout_items[u]
            & set([i for i in best_sellers if i not in purchased_items[u]][:5])
        )
        for u in holdout_items
    ]
    assert result.report == {
        "taste_weight": CLUSTER_WEIGHT,
        "judged_buyers": len(holdout_items),
        "hit_rate": pytest.approx(np.mean(hits)),
        "baseline_hit_rate": pytest.approx(np.mean(baseline_hits)),
    }
    assert np.mean(hits) > 2 * np.mean(baseline_hits)
    assert collect_multiset(
        run_recommender("history", history).rows
    ) == collect_multiset(result.rows)


def test_recommends_remaining_items_when_buyer_owns_most_of_large_catalog(
    spark, tmp_path
):
    user_items = [(1, range(2_500)), (2, range(2_503))]
    purchases = [
        (0, user, f"i{item}", None, at())
        for user, items in user_items
        for item in items
    ]
    source = write_rows(tmp_path / "in", "purchases", purchases)
    recs_df = recommend_items(spark, source, str(tmp_path), CUTOFF).rows.drop("score")
    assert sorted(collect_tuples(recs_df)) == [
        (1, 1, "i2500"),
        (1, 2, "i2501"),
        (1, 3, "i2502"),
    ]


def test_recommendations_fall_back_to_best_sellers_without_preference_signal(
    spark, tmp_path
):
    rng = random.Random(17)
    items = rng.choices(range(90), [1 / rank for rank in range(1, 91)], k=3_500)
    purchases = [
        (0, n % 500, f"i{item}", None, at(days=n % 56)) for n, item in enumerate(items)
    ]
    source = write_rows(tmp_path / "in", "purchases", purchases)
    report = recommend_items(spark, source, str(tmp_path), CUTOFF).report
    assert report["taste_weight"] == 0
    assert report["hit_rate"] == report["baseline_hit_rate"] > 0


def test_accounts_are_linked_transitively_by_email(spark):
    # The email addresses are synthetic.
    signups = [
        *(
            (5, " Ñ@shop.test "),
            (9, "ñ@shop.test"),
            (9, "b@shop.test"),
            (2, "B@shop.test"),
        ),
        *(
            (3, " "),
            (4, ""),
            (6, None),
            (7, "\tb@shop.test"),
            (7, "c@shop.test"),
            (None, "c@shop.test"),
        ),
        *((user, "desk@shop.test") for user in range(100, 160)),
    ]
    events = [
        {"seq": seq, "event": "signup", "user_id": user, "email": email}
        for seq, (user, email) in enumerate(signups * 2)
    ]
    events.append({"seq": -1, "event": "login", "user_id": 1, "email": "b@shop.test"})
    assert sorted(
        collect_tuples(group_accounts(create_df(spark, "event_log", events)))
    ) == [
        *((2, 2, 3), (3, 3, 1), (4, 4, 1), (5, 2, 3), (6, 6, 1), (7, 7, 1), (9, 2, 3)),
        *((user, 100, 60) for user in range(100, 160)),
    ]
