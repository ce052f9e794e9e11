"""Models checked against their purpose: held-out accuracy for propensity, coverage for segments."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from eventflow.operators.features import canonical_events
from eventflow.plans import models
from eventflow.sources.tables import EVENT_COLUMNS, landed_events


def test_propensity_beats_chance_on_held_out_days(spark, tables_dir):
    scored = models.purchase_propensity(spark, tables_dir)
    row = scored.agg(F.first("holdout_auc"), F.min("score"), F.max("score"), F.count(F.lit(1))).first()
    assert row[0] > 0.6
    assert 0.0 <= row[1] <= row[2] <= 1.0
    users = canonical_events(landed_events(spark, tables_dir).select(*EVENT_COLUMNS)).select("user_id").distinct().count()
    assert row[3] == users


def test_every_user_gets_exactly_one_segment(spark, tables_dir):
    segments = models.user_behavior_clusters(spark, tables_dir).select("user_id", "segment").collect()
    per_user = Counter(r["user_id"] for r in segments)
    assert set(per_user.values()) == {1}
    users = canonical_events(landed_events(spark, tables_dir).select(*EVENT_COLUMNS)).select("user_id").distinct().count()
    assert len(per_user) == users
    assert {r["segment"] for r in segments} <= set(range(5)) and len({r["segment"] for r in segments}) > 1
