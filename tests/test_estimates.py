"""Test sketch estimates against exact results, on inputs large enough to fill the sketches."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

from eventmere.plans.messaging.queues import LATENCY_QUANTILES, estimate_latency
from eventmere.plans.sales.summaries import AMOUNT_QUANTILES, estimate_amount_quantiles
from eventmere.plans.users.summary import estimate_unique_users
from eventmere.plans.users.traffic import find_heavy_hitters
from tests.support import at, create_df, collect_tuples, write_rows


def assert_near_quantiles(estimates, probabilities, values):
    sorted_values = sorted(values)
    rank_tolerance = 0.002 * len(values) + 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank, "the estimate is not one of the values"
        assert (
            min_rank - rank_tolerance
            <= probability * len(values)
            <= max_rank + rank_tolerance
        )


def test_amount_quantiles(spark):
    rng = random.Random(9)
    max_amount = Decimal("9999999999999999.99")
    amounts = {
        "AR": [Decimal(rng.randint(-500, 10**7)) / 100 for _ in range(100_000)],
        "UY": [max_amount, max_amount - Decimal("0.01"), -max_amount],
        None: [Decimal(0), Decimal(0), Decimal(3)],
    }
    buyers = {"AR": [1], "UY": [2], None: [3, 4, None]}
    purchases = [(1, None), (5, None)] + [
        (rng.choice(buyers[country]), amount)
        for country in amounts
        for amount in amounts[country]
    ]
    quantiles_df = estimate_amount_quantiles(
        create_df(
            spark,
            "purchases",
            [(n, user, None, amount) for n, (user, amount) in enumerate(purchases)],
        ),
        create_df(spark, "signups", [(1, "AR"), (2, "UY"), (3, ""), (5, "CL")]),
    )
    stats_by_country = {
        country: stats for country, *stats in collect_tuples(quantiles_df)
    }
    assert stats_by_country.keys() == amounts.keys()
    for country, (count, *estimates) in stats_by_country.items():
        assert count == len(amounts[country])
        assert_near_quantiles(estimates, AMOUNT_QUANTILES.values(), amounts[country])


def test_queue_latency(spark):
    rng = random.Random(10)
    latencies_by_day = {
        0: [rng.randint(-(10**6), 10**10) for _ in range(40_000)],
        1: [-1, -1_001],
    }
    messages = [("waiting", "", None, at(days=2))]
    receives = [(0, "unknown", "w", at(), at())]
    for day, latencies_us in latencies_by_day.items():
        for index, latency_us in enumerate(latencies_us):
            message_id = f"{day}/{index}"
            messages += [(message_id, "", None, at(days=day))] * rng.randint(1, 2)
            for deleted_at in (None, at(days=day, microseconds=latency_us), at(days=9)):
                receives.append((len(receives), message_id, "w", at(), deleted_at))
    latency_df = estimate_latency(
        create_df(spark, "queue_messages", messages),
        create_df(spark, "queue_receives", receives),
    )

    for day, (sent_date, count, *estimates, max_latency) in zip(
        latencies_by_day, sorted(collect_tuples(latency_df)), strict=True
    ):
        latencies_ms = [latency_us // 1_000 for latency_us in latencies_by_day[day]]
        assert (sent_date, count, max_latency) == (
            at(days=day).date(),
            len(latencies_ms),
            max(latencies_ms),
        )
        assert_near_quantiles(estimates, LATENCY_QUANTILES.values(), latencies_ms)


def test_unique_users(spark, tmp_path):
    rng = random.Random(11)
    events = [
        (
            rng.choice(["login"] * 200 + ["", None]),
            rng.randrange(60_000),
            at(hours=rng.randrange(240)),
        )
        for _ in range(120_000)
    ]
    users_by_group = defaultdict(list)
    for event, user, ts in events:
        day = ts.date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ):
            users_by_group[(*period, event)].append(user)

    incomplete_events = [("login", None, at()), ("login", 1, None)]
    rows = [
        dict(zip(("event", "user_id", "ts"), event))
        for event in events + incomplete_events
    ]
    source = write_rows(tmp_path / "feed", "event_log", rows)
    estimates = collect_tuples(
        estimate_unique_users(spark, source, str(tmp_path / "curated")).rows
    )
    assert len(estimates) == len(users_by_group)
    for *key, count, estimate in estimates:
        exact_count = len(set(users_by_group[tuple(key)]))
        assert count == len(users_by_group[tuple(key)])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_heavy_hitters(spark):
    rng = random.Random(12)
    users = [
        *[0] * 30_000,
        *[2**63 - 1] * 500,
        *[-1] * 249,
        *range(1, 69_252),
        *[None] * 9_000,
    ]
    rng.shuffle(users)
    events = [
        {"user_id": user, "item_id": rng.choice(["", "a", "A", None])} for user in users
    ]
    heavy_hitters = collect_tuples(
        find_heavy_hitters(create_df(spark, "event_log", events))
    )

    assert {row[:2] for row in heavy_hitters} == {
        *(("user_id", str(user)) for user in (0, 2**63 - 1)),
        *(("item_id", item) for item in ("", "a", "A")),
    }
    for dimension, value, estimate, total in heavy_hitters:
        exact_counts = Counter(
            str(event[dimension]) for event in events if event[dimension] is not None
        )
        assert total == exact_counts.total()
        assert abs(estimate - exact_counts[value]) <= 0.0025 * total
