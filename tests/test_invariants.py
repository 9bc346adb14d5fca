"""Results do not depend on how the input happens to be partitioned."""

from __future__ import annotations

from icuflow.operators import cohort as coh
from icuflow.operators import gcs as gcs_ops
from icuflow.operators import signals as sig
from icuflow.operators import timeseries as ts
from icuflow.sources.tables import Tables
from tests.support import data_dir, multiset


def _grid(t: Tables, shuffle: int | None):
    def get(name):
        df = t.get(name)
        return df.repartition(shuffle) if shuffle else df

    chart = get("chartevents")
    numbers = sig.signal_numbers(sig.select_signals(chart, get("labevents"), get("outputevents")))
    gcs = gcs_ops.gcs_score(chart)
    cohort = coh.icu_cohort(get("icustays"), get("patients"))
    slots = ts.event_hour_slots(ts.events_in_window(numbers, gcs, cohort))
    return gcs, ts.hourly_grid(slots, cohort)


def test_scores_and_grid_ignore_input_partitioning(spark):
    t = Tables(spark, data_dir("odd"))
    gcs_a, grid_a = _grid(t, None)
    gcs_b, grid_b = _grid(t, 7)
    assert multiset(gcs_a.collect()) == multiset(gcs_b.collect())
    assert multiset(grid_a.collect()) == multiset(grid_b.collect())
