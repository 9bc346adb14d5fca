"""Signal extraction: irregular measurement series picked from the event tables by item id.

All twelve measured signals come out of one filtered pass per event table: the item-id list is
pushed into the Parquet scan and the feature name is attached by a literal CASE expression, so
there is no join and no shuffle. The per-signal series are projections of that long table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuflow.dictionaries import SIGNAL_ITEMS, signals_of_table
from icuflow.functions.scalar import extract_number, to_fahrenheit



def feature_of_item(itemid: Column, signals: dict[str, tuple[int, ...]]) -> Column:
    """CASE expression mapping an item id to its feature name (null for other items)."""
    expr = None
    for feature, ids in signals.items():
        cond = itemid.isin(list(ids))
        expr = F.when(cond, F.lit(feature)) if expr is None else expr.when(cond, F.lit(feature))
    return expr if expr is not None else F.lit(None).cast("string")


def signal_series(events: DataFrame, item_ids: tuple[int, ...], with_icustay: bool = True) -> DataFrame:
    """One measured signal: every event row with one of the item ids, raw value text kept.

    No filter on cohort, time, error flag or value and no de-duplication.
    """
    cols = ["subject_id", "hadm_id"] + (["icustay_id"] if with_icustay else []) + ["charttime", "value"]
    return events.where(F.col("itemid").isin(list(item_ids))).select(*cols)


def signals_from_table(events: DataFrame, table: str, items: dict | None = None) -> DataFrame:
    """The long signal rows of one event table, tagged with their feature name."""
    signals = signals_of_table(table, items)
    all_ids = sorted({i for ids in signals.values() for i in ids})
    icustay = F.col("icustay_id") if "icustay_id" in events.columns else F.lit(None).cast("long")
    return events.where(F.col("itemid").isin(all_ids)).select(
        feature_of_item(F.col("itemid"), signals).alias("feature"),
        "subject_id",
        "hadm_id",
        icustay.alias("icustay_id"),
        "itemid",
        "row_id",
        "charttime",
        "value",
    )


def select_signals(chartevents: DataFrame, labevents: DataFrame, outputevents: DataFrame,
                   items: dict | None = None) -> DataFrame:
    """All measured signals in one long table: a union of one filtered pass per event table."""
    parts = [
        signals_from_table(chartevents, "chartevents", items),
        signals_from_table(labevents, "labevents", items),
        signals_from_table(outputevents, "outputevents", items),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_event_values(signals: DataFrame) -> DataFrame:
    """Attach ``number``: the first number in each row's raw value text."""
    return signals.withColumn("number", extract_number(F.col("value")))


def temperature_fahrenheit(chartevents: DataFrame, items: tuple[int, ...] | None = None) -> DataFrame:
    """Body-temperature readings put on the Fahrenheit scale (readings below 50 are Celsius)."""
    ids = SIGNAL_ITEMS["body_temperature"][1] if items is None else items
    number = extract_number(F.col("value"))
    return (
        chartevents.where(F.col("itemid").isin(list(ids)))
        .select("subject_id", "icustay_id", "row_id", "itemid", "charttime", number.alias("number"))
        .withColumn("fahrenheit", to_fahrenheit(F.col("number")))
    )


def signal_numbers(signals: DataFrame, convert_temperature: bool = True) -> DataFrame:
    """Parsed numbers of the long signal table, temperatures in Fahrenheit when asked."""
    parsed = parse_event_values(signals)
    if convert_temperature:
        parsed = parsed.withColumn(
            "number",
            F.when(F.col("feature") == "body_temperature", to_fahrenheit(F.col("number"))).otherwise(F.col("number")),
        )
    return parsed


def restrict_to_cohort(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Events of cohort patients only (a semi-join on patient, so tied stays add no copies)."""
    return events.join(cohort.select("subject_id"), "subject_id", "left_semi").select(*events.columns)


def assign_events_to_stays(events: DataFrame, icustays: DataFrame) -> DataFrame:
    """Every signal event with the ICU stay it belongs to and how that was found (``assigned_by``).

    A recorded stay is kept as it is (``record``). Other events take the patient's stay that
    contains their time, both ends included (``time``); of several, the one with the latest
    ``intime``, then the greatest id. Events outside every stay have none (``none``).

    Stays are listed per patient and day, so that an event meets at most one row, whose list holds
    only the stays that touch this day. Events with a recorded stay take no part in the join.
    """
    columns = ["feature", "row_id", "subject_id", "charttime"]
    recorded = events.where(F.col("icustay_id").isNotNull()).select(
        *columns, "icustay_id", F.lit("record").alias("assigned_by")
    )
    days = F.explode(F.sequence(F.to_date("intime"), F.to_date("outtime"))).alias("_day")
    listed = (
        icustays.where(F.col("intime") <= F.col("outtime"))
        .select("subject_id", days, F.struct("intime", "icustay_id", "outtime").alias("_stay"))
        .groupBy("subject_id", "_day")
        .agg(F.sort_array(F.collect_set("_stay"), asc=False).alias("_stays"))
    )
    time = F.col("charttime")
    around = F.filter("_stays", lambda s: (s["intime"] <= time) & (time <= s["outtime"]))
    found = (
        events.where(F.col("icustay_id").isNull()).select(*columns, F.to_date("charttime").alias("_day"))
        .join(listed, ["subject_id", "_day"], "left")
        .select(*columns, F.get(around, F.lit(0))["icustay_id"].alias("icustay_id"))
    )
    by = F.when(F.col("icustay_id").isNotNull(), F.lit("time")).otherwise(F.lit("none"))
    return recorded.unionByName(found.withColumn("assigned_by", by))


def item_rows(events: DataFrame, source: str) -> DataFrame:
    """One event table's rows for :func:`item_profile`: parsed number and unit, copies taken once."""
    unit = F.when(F.trim("valueuom") != "", F.col("valueuom"))
    return events.select(
        F.lit(source).alias("source"), "itemid", "row_id", "subject_id", extract_number("value").alias("number"), unit.alias("unit")
    ).distinct()


def item_profile(rows: DataFrame, labels: DataFrame, items: dict | None = None) -> DataFrame:
    """Per event table and item: signal, label, rows, patients, numbers, quantiles and usual unit.

    ``rows`` holds :func:`item_rows` of all event tables, best stored before, as it is read three
    times. Items that a signal selects are listed even if no row has them. Quantiles are
    approximate (rank error 0.1 %); the unit is the most frequent one, ties in code-point order.
    """
    key = ["source", "itemid"]
    numbers = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("row_count"), F.count("number").alias("numeric_count"),
        F.percentile_approx("number", [0.05, 0.5, 0.95], 1000).alias("q"),
    )
    patients = rows.select(*key, "subject_id").distinct().groupBy(*key).agg(F.count("subject_id").alias("patients"))
    units = (
        rows.where(F.col("unit").isNotNull()).groupBy(*key, "unit").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*key).agg(F.min(F.struct(-F.col("n"), "unit"))["unit"].alias("unit"))
    )
    selected = {
        (table, item): feature
        for table in ("chartevents", "labevents", "outputevents")
        for feature, ids in reversed(signals_of_table(table, items).items()) for item in ids
    }
    wanted = rows.sparkSession.createDataFrame(
        [(*k, feature) for k, feature in selected.items()], "source string, itemid long, feature string"
    )
    named = labels.groupBy("itemid").agg(F.min("label").alias("label")).withColumn("source", F.lit("labevents"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "patients", "numeric_count")]
    return (
        numbers.join(wanted, key, "full").join(patients, key, "left").join(units, key, "left").join(named, key, "left")
        .select(*key, "feature", "label", *counts, *[F.col("q")[i].alias(n) for i, n in enumerate(("p05", "median", "p95"))], "unit")
    )
