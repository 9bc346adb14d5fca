"""Coma scores over a stream of chart files, compared with the batch job over the same rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from icuflow.operators.gcs import gcs_score
from icuflow.sources.tables import SCHEMAS
from icuflow.streaming import gcs as stream
from icuflow.streaming.gcs import run_score_stream
from tests.support import multiset

T0 = dt.datetime(2150, 1, 1)
MOTOR, VERBAL, EYES = 223901, 223900, 220739


def _chart(spark, rows):
    """Made-up chart rows from (stay, hours after T0, item, value)."""
    full = [(i, 1, 1, stay, item, None if h is None else T0 + dt.timedelta(hours=h), T0, str(v), float(v), None, 0)
            for i, (stay, h, item, v) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["chartevents"])


def test_late_rows_change_their_own_score_and_the_next_one(spark, tmp_path):
    feed, out, checkpoint = (str(tmp_path / name) for name in ("feed", "out", "checkpoint"))
    deliveries = [
        [(7, 5.5, MOTOR, 4), (7, 11.4, EYES, 2), (7, 30, MOTOR, 6), (None, 1, EYES, 1), (8, None, MOTOR, 3)],
        [(7, 5.5, VERBAL, 2), (None, 2, MOTOR, 2), (8, None, MOTOR, 5), (9, 1, 211, 80)],
        [(7, 5.9, VERBAL, 0), (7, 24.5, EYES, 1), (7, 5.5, MOTOR, 4)],
        [(9, 1, 211, 80)],
    ]
    arrived, scores = [], None
    for rows in deliveries:
        _chart(spark, rows).coalesce(1).write.mode("append").parquet(feed)
        arrived += rows
        scores = run_score_stream(spark, feed, out, checkpoint)
        assert multiset(scores.collect()) == multiset(gcs_score(_chart(spark, arrived)).collect())
    assert multiset(run_score_stream(spark, feed, out, checkpoint).collect()) == multiset(scores.collect())


def test_a_delivery_rewrites_only_scores_it_can_change(spark, tmp_path):
    feed, out, checkpoint = (str(tmp_path / name) for name in ("feed", "out", "checkpoint"))
    _chart(spark, [(stay, h, MOTOR, 5) for stay in (1, 2) for h in range(0, 100, 4)]).coalesce(1).write.parquet(feed)
    run_score_stream(spark, feed, out, checkpoint)
    _chart(spark, [(1, 48, EYES, 3)]).coalesce(1).write.mode("append").parquet(feed)
    run_score_stream(spark, feed, out, checkpoint)
    rewritten = spark.read.parquet(f"{out}/scores/slot=1").collect()
    assert {(r["icustay_id"], (r["charttime"] - T0).total_seconds() / 3600) for r in rewritten} == {(1, 48), (1, 52), (1, 56)}


def test_many_deliveries_keep_few_folders_and_survive_stops(spark, tmp_path, monkeypatch):
    """Deliveries 2, 4 and 6 merge the folders; runs stop before, within and after the merging."""
    feed, out, checkpoint = (str(tmp_path / name) for name in ("feed", "out", "checkpoint"))
    arrived = []
    real = {name: getattr(stream, name) for name in ("merged_groups", "latest_scores", "changed_scores")}
    for number in range(8):
        rows = [(number % 3, 3 * number, MOTOR, 1 + number % 6), (1, 2, EYES, 1 + number % 4), (number, 1, VERBAL, number % 5)]
        _chart(spark, rows).coalesce(1).write.mode("append").parquet(feed)
        arrived += rows
        if number in (2, 4, 6):
            def stop(*_):
                raise RuntimeError("stopped")

            with monkeypatch.context() as patch:
                patch.setattr(stream, list(real)[number // 2 - 1], stop)
                with pytest.raises(Exception, match="stopped"):
                    run_score_stream(spark, feed, out, checkpoint, half_turn=2)
        scores = run_score_stream(spark, feed, out, checkpoint, half_turn=2)
        assert multiset(scores.collect()) == multiset(gcs_score(_chart(spark, arrived)).collect())
    for table in ("groups", "scores"):
        assert len(os.listdir(os.path.join(out, table))) == 6
