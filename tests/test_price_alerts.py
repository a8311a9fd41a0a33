"""Price alerts on made-up ticks: equal to the plain rule wherever batches end, also when one is done again."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tickwright.plans.ingest_jobs import conform_ticks
from tickwright.schema import TICKS_SCHEMA
from tickwright.session import fresh_dir
from tickwright.streaming.price_alerts import ALERTS, alert_batch
from tickwright.streaming.sinks import read_back

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
TICKS = f"seq long, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in TICKS_SCHEMA)}"


def plain_alerts(rows, move, window, max_lag):
    """(seq, from_price) of every alert, comparing each tick with all earlier ones that count."""
    found, since = [], {}
    for seq, _, ticker, price, _, ts, at in sorted(rows, key=lambda r: (r[6], r[0])):
        if price <= 0 or at - ts > timedelta(seconds=max_lag):
            continue
        earlier = [p for p, t in since.setdefault(ticker, []) if at - t <= timedelta(seconds=window)]
        moved = [p for p in earlier if abs(price - p) * 100 >= move * p]
        if moved:
            found.append((seq, min(moved, key=lambda p: (-abs(price - p) / p, p))))
            since[ticker] = []
        since[ticker].append((price, at))
    return sorted(found)


@pytest.mark.parametrize("cuts", [[], [1, 60, 61, 150], [40, 80, 120, 160]])
def test_alerts_equal_the_plain_rule_wherever_batches_end(spark, cuts):
    rng = random.Random(4)
    rows, at = [], T0
    for seq in range(200):
        at += timedelta(seconds=rng.choice([0, 0, 1, 5, 20]))
        price = Decimal(rng.choice([0, 95, 98, 99, 100, 100, 100, 101, 102]))
        rows.append((seq, rng.choice("PQ"), rng.choice(["A-USD", "B-USD"]), price, Decimal(1), at - timedelta(seconds=rng.choice([-5, 0, 60, 61])), at))
    alerts, watched = fresh_dir(spark, "alerts"), fresh_dir(spark, "watched")
    for batch_id, (start, end) in enumerate(zip([0, *cuts], [*cuts, 200], strict=True)):
        for _ in range(2 if batch_id == 2 else 1):  # a retried batch
            alert_batch(spark, spark.createDataFrame(rows[start:end], TICKS), alerts, watched, batch_id, 2, 60, 60)
    got = sorted((r.seq, r.from_price) for r in read_back(spark, alerts, ALERTS).collect())
    assert got == plain_alerts(rows, 2, 60, 60)
    assert len(got) > 20
