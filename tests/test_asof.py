"""As-of joins and past screens against plain searches, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlens.operators import replay
from marketlens.operators.asof import latest_event


def test_latest_event_carries_over_empty_stretches(spark):
    rng = random.Random(5)
    events = [(rng.choice("ab"), rng.randrange(-500, 500), rng.randrange(3)) for _ in range(60)]
    asked = [(i, rng.choice(["a", "b", "c", None]), rng.choice([rng.randrange(-600, 600), None])) for i in range(200)]
    got = latest_event(spark.createDataFrame(asked, "id int, key string, at long"),
                       spark.createDataFrame(events + events[:9], "key string, at long, tie int"), "key", "at", span=20)
    found = {r["id"]: r["event"] and tuple(r["event"]) for r in got.collect()}
    assert found == {i: max(((t, tie) for k, t, tie in events if k == key and at is not None and t <= at), default=None)
                     for i, key, at in asked}


def test_no_screen_sees_a_later_load(spark):
    """Screens of a day are the same whether or not later loads have come in."""
    rng, day = random.Random(1), dt.date(2026, 1, 1)
    bars = []
    for symbol in ("A", "B", "C"):
        for d in range(40):
            for _ in range(1 + (rng.random() < 0.3)):
                loaded = dt.datetime(2026, 1, 1, 1) + dt.timedelta(d + rng.choice([0, 1, 1, 9]), minutes=rng.randrange(600))
                bars.append((symbol, day + dt.timedelta(d), rng.choice([None, 100.0, 900.0, 400.0]), loaded))
    landed = spark.createDataFrame(bars, "symbol string, date date, volume double, loaded_at timestamp")
    members = spark.createDataFrame([(1, dt.datetime(2026, 1, 5), "A"), (1, dt.datetime(2026, 1, 5), "B"),
                                     (2, dt.datetime(2026, 1, 20), "B"), (2, dt.datetime(2026, 1, 20), "C")],
                                    "page_id long, fetched_at timestamp, symbol string")
    whole = {tuple(r) for r in replay.replayed_screens(landed, members, 2).collect()}
    for cut in (12, 25):
        last = day + dt.timedelta(cut)
        known = landed.where(F.col("loaded_at") < dt.datetime.combine(last, dt.time()) + dt.timedelta(1))
        early = {tuple(r) for r in replay.replayed_screens(known, members, 2).collect()}
        assert early and early == {r for r in whole if r[0] <= last}
