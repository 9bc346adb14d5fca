"""The item profile against a plain count of the same rows."""

from __future__ import annotations

from icuflow.operators import signals as sig

EVENTS = "row_id long, itemid long, subject_id long, value string, valueuom string"


def test_profile_of_small_tables(spark):
    chart = [(1, 211, 1, "80", "bpm"), (1, 211, 1, "80", "bpm"), (2, 211, 1, "90", "BPM"), (3, 211, 2, "junk", " "), (4, 9, 2, None, None)]
    rows = sig.item_rows(spark.createDataFrame(chart, EVENTS), "chartevents")
    labels = spark.createDataFrame([(50983, "Sodium"), (211, "not a chart label")], "itemid long, label string")
    found = {(r["source"], r["itemid"]): tuple(r)[2:] for r in sig.item_profile(rows, labels).collect()}
    assert found["chartevents", 211] == ("hr", None, 3, 2, 2, 80.0, 80.0, 90.0, "BPM")
    assert found["chartevents", 9] == (None, None, 1, 1, 0, None, None, None, None)
    assert found["labevents", 50983] == ("sodium", "Sodium", 0, 0, 0, None, None, None, None)


def test_quantiles_are_near_their_rank(spark):
    values = [float((i * 7919) % 10007) for i in range(10007)]
    events = spark.createDataFrame([(i, 1, 1, str(v), None) for i, v in enumerate(values)], EVENTS)
    rows = sig.item_rows(events, "chartevents")
    row = sig.item_profile(rows, spark.createDataFrame([], "itemid long, label string")).where("itemid = 1").first()
    for name, share in (("p05", 0.05), ("median", 0.5), ("p95", 0.95)):
        assert abs(sum(v <= row[name] for v in values) - share * len(values)) <= 0.01 * len(values) + 1
