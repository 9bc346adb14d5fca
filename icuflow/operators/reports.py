"""Cohort reports: mortality by admission class, comorbidity and single concept, baseline
characteristics, first-day coma scores, feature coverage and admission-to-admission diagnosis
similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icuflow.dictionaries import COMORBIDITIES, FEATURES
from icuflow.functions.scalar import cap_age, epoch_seconds
from icuflow.operators.admission import admission_classes
from icuflow.operators.ranking import exact_median


def _rates(grouped: DataFrame, total: str, deaths: str) -> DataFrame:
    return grouped.withColumn("death_rate", F.try_divide(F.col(deaths).cast("double"), F.col(total).cast("double")))


def cohort_mortality_by_admission_type(cohort: DataFrame, admissions: DataFrame, services: DataFrame,
                                       patients: DataFrame) -> DataFrame:
    """Stays, deaths and death rate of cohort stays per admission class (tied stays count apart)."""
    classes = admission_classes(admissions, services)
    labels = patients.select("subject_id", F.col("expire_flag").alias("label"))
    stays = (
        cohort.select("subject_id", "hadm_id")
        .join(classes, "hadm_id", "left")
        .join(labels, "subject_id", "left")
        .select(F.coalesce(F.col("admissiontype"), F.lit("Medical")).alias("admission_class"), "label")
    )
    grouped = stays.groupBy("admission_class").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(F.col("label") == 1).alias("deaths")
    )
    return _rates(grouped, "stays", "deaths")


def comorbidity_mortality(cohort: DataFrame, flags: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients, deaths and death rate of distinct cohort patients with and without each flag."""
    names = list(COMORBIDITIES)
    population = (
        cohort.select("subject_id").distinct()
        .join(flags, "subject_id", "left")
        .join(patients.select("subject_id", "expire_flag"), "subject_id", "left")
    )
    stacked = population.select(
        "expire_flag",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("comorbidity"), F.coalesce(F.col(n), F.lit(0)).cast("int").alias("flag"))
                      for n in names])
        ).alias("c"),
    ).select("c.comorbidity", "c.flag", "expire_flag")
    grouped = stacked.groupBy("comorbidity", "flag").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("expire_flag") == 1).alias("deaths")
    )
    return _rates(grouped, "patients", "deaths")


def gcs_first_day_min(cohort: DataFrame, gcs: DataFrame, hours: int = 24) -> DataFrame:
    """Lowest coma score and number of scored instants in each cohort stay's first day."""
    stays = cohort.select("icustay_id", "subject_id", "intime")
    scores = gcs.select("icustay_id", "charttime", "gcs").join(stays.select("icustay_id", "intime"), "icustay_id")
    first_day = scores.where(
        (F.col("charttime") >= F.col("intime"))
        & (F.col("charttime") < F.col("intime") + F.make_dt_interval(hours=F.lit(hours)))
    )
    agg = first_day.groupBy("icustay_id").agg(F.min("gcs").alias("min_gcs"), F.count(F.lit(1)).alias("n_assessments"))
    joined = stays.join(agg, "icustay_id", "left")
    return joined.select(
        "icustay_id",
        "subject_id",
        F.col("min_gcs").cast("double"),
        F.coalesce(F.col("n_assessments"), F.lit(0)).cast("long").alias("n_assessments"),
    )


def feature_coverage(events: DataFrame, cohort: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Per feature, cohort patients with a usable (non-null, non-zero) windowed measurement."""
    usable = events.where(F.col("number").isNotNull() & (F.col("number") != 0)).select("feature", "subject_id")
    counts = usable.distinct().groupBy("feature").agg(F.count(F.lit(1)).alias("patients"))
    n_patients = cohort.select("subject_id").distinct().count()
    spark = events.sparkSession
    names = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, ord int")
    joined = names.join(counts, "feature", "left").orderBy("ord")
    patients = F.coalesce(F.col("patients"), F.lit(0)).cast("long")
    fraction = F.lit(None).cast("double") if n_patients == 0 else patients.cast("double") / F.lit(float(n_patients))
    return joined.select("feature", patients.alias("patients"), fraction.alias("fraction"))


_NULL_DAY = -(2**62)


def previous_admissions(admissions: DataFrame) -> DataFrame:
    """Each admission paired with the patient's immediately preceding one (by admittime, then
    hadm_id, null times first); admissions without a predecessor are left out.

    The predecessor is the previous admission of the same day, or else the last admission of
    the patient's previous day with admissions. Windows therefore span one patient-day's
    admissions or one patient's days, never all of a patient's admissions at once.
    """
    day = F.coalesce(F.floor(epoch_seconds("admittime") / F.lit(86400)).cast("long"), F.lit(_NULL_DAY))
    adm = admissions.select("subject_id", "hadm_id", "admittime").withColumn("day", day)
    last_of_day = adm.groupBy("subject_id", "day").agg(F.max(F.struct("admittime", "hadm_id")).alias("last"))
    by_day = Window.partitionBy("subject_id").orderBy("day")
    carried = last_of_day.select("subject_id", "day", F.lag(F.col("last.hadm_id")).over(by_day).alias("prev_day_last"))
    in_day = Window.partitionBy("subject_id", "day").orderBy(F.col("admittime").asc_nulls_first(), "hadm_id")
    with_prev = adm.withColumn("in_day_prev", F.lag("hadm_id").over(in_day)).join(carried, ["subject_id", "day"])
    prev = F.coalesce(F.col("in_day_prev"), F.col("prev_day_last"))
    return with_prev.where(prev.isNotNull()).select("hadm_id", prev.alias("prev_hadm_id"), "subject_id")


def admission_jaccard(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Jaccard index of each admission's diagnosis-code set with the patient's previous admission.

    Set sizes and intersections are counted with joins on (admission, code), so no admission's
    codes are ever gathered into one array.
    """
    pairs = previous_admissions(admissions)
    codes = diagnoses.where(F.col("icd9_code").isNotNull()).select("hadm_id", "icd9_code").distinct()
    sizes = codes.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("n"))
    prev_codes = codes.select(F.col("hadm_id").alias("prev_hadm_id"), "icd9_code")
    shared = (
        pairs.select("hadm_id", "prev_hadm_id")
        .join(codes, "hadm_id")
        .join(prev_codes, ["prev_hadm_id", "icd9_code"])
        .groupBy("hadm_id")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    joined = (
        pairs.join(sizes, "hadm_id", "left")
        .join(sizes.select(F.col("hadm_id").alias("prev_hadm_id"), F.col("n").alias("n_prev")), "prev_hadm_id", "left")
        .join(shared, "hadm_id", "left")
    )
    inter = F.coalesce(F.col("inter"), F.lit(0)).cast("double")
    union = F.coalesce(F.col("n"), F.lit(0)) + F.coalesce(F.col("n_prev"), F.lit(0)) - inter
    return joined.select(
        "hadm_id",
        "prev_hadm_id",
        "subject_id",
        F.when(union == 0, F.lit(0.0)).otherwise(inter / union).alias("jaccard"),
    )


def vital_sign_summary(events: DataFrame) -> DataFrame:
    """Per cohort patient and feature, count, min, max, mean, first and last usable value in the
    first 48 hours (usable: a non-null, non-zero number; first and last by charttime, then
    row_id, then value)."""
    usable = events.where(F.col("number").isNotNull() & (F.col("number") != 0))
    order = F.struct("charttime", "row_id", "number")
    agg = usable.groupBy("subject_id", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
        F.avg("number").alias("mean"),
        F.min(order).alias("f"),
        F.max(order).alias("l"),
    )
    return agg.select("subject_id", "feature", "n", "min", "max", "mean",
                      F.col("f.number").alias("first"), F.col("l.number").alias("last"))


def charting_delay(chart_signals: DataFrame, output_signals: DataFrame) -> DataFrame:
    """Per signal, how late rows reach the system: rows, rows with a store time, mean and
    largest delay in minutes and rows stored more than an hour and more than a day late."""
    rows = chart_signals.unionByName(output_signals)
    delay = (F.timestamp_diff("SECOND", F.col("charttime"), F.col("storetime")).cast("double") / 60.0)
    return rows.groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("storetime").alias("timed_rows"),
        F.avg(delay).alias("mean_delay_minutes"),
        F.max(delay).alias("max_delay_minutes"),
        F.count_if(delay > 60).alias("late_1h"),
        F.count_if(delay > 24 * 60).alias("late_1d"),
    )


def mortality_by_concept(cohort: DataFrame, patients: DataFrame, diagnoses: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Mortality of cohort patients with and without each diagnosis code and each drug.

    Spellings that differ in case or in outer blanks are one concept. No concept is left out for
    being rare; the risk ratio is null where the patients without the concept had no death.
    """
    died = patients.select("subject_id", (F.col("expire_flag") == 1).alias("died"))
    population = cohort.select("subject_id").distinct().join(died, "subject_id", "left")
    everyone = population.agg(F.count(F.lit(1)).alias("patients"), F.count_if("died").alias("deaths")).first()
    records = [
        df.select("subject_id", F.lit(kind).alias("kind"), F.lower(F.trim(code)).alias("code"))
        for df, kind, code in ((diagnoses, "diagnosis", "icd9_code"), (prescriptions, "medication", "drug"))
    ]
    held = records[0].unionByName(records[1]).where(F.col("code") != "").distinct().join(population, "subject_id")
    counted = held.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("patients"), F.count_if("died").alias("deaths"))
    others = F.lit(everyone["patients"]) - F.col("patients")
    return _rates(counted, "patients", "deaths").withColumn(
        "other_death_rate", F.try_divide((F.lit(everyone["deaths"]) - F.col("deaths")).cast("double"), others.cast("double"))
    ).withColumn("risk_ratio", F.try_divide("death_rate", "other_death_rate"))


ADMISSION_CLASSES = {
    "scheduled_surgical": "ScheduledSurgical", "unscheduled_surgical": "UnscheduledSurgical", "medical": "Medical",
}


def baseline_characteristics(cohort: DataFrame, patients: DataFrame, flags: DataFrame, classes: DataFrame,
                             events: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Survivors and deceased of the cohort compared: count, mean, spread and median of each
    characteristic over the stays that have it.

    ``flags`` are the patients' comorbidities, ``classes`` the admission classes and ``events`` the
    first-48-hour events. A feature's value is the mean of the patient's usable (non-null,
    non-zero) numbers. Every outcome and characteristic has a row, without values too.
    """
    usable = events.where(F.col("number") != 0)
    measured = usable.groupBy("subject_id").agg(
        *[F.avg(F.when(F.col("feature") == f, F.col("number"))).alias(f) for f in features]
    )
    people = patients.select("subject_id", F.col("expire_flag").alias("died"), (F.col("gender") == "F").alias("female"))
    stays = (
        cohort.select("subject_id", "hadm_id", cap_age("age").alias("age"), F.col("icu_length_of_stay").alias("los_days"))
        .join(people, "subject_id").join(flags, "subject_id", "left")
        .join(classes, "hadm_id", "left").join(measured, "subject_id", "left")
        .withColumns({name: F.col("admissiontype") == value for name, value in ADMISSION_CLASSES.items()})
    )
    names = ["age", "los_days", "female", *COMORBIDITIES, *ADMISSION_CLASSES, *features]
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("characteristic"), F.col(n).cast("double").alias("value")) for n in names]))
    long = stays.select("died", values.alias("c")).select("died", "c.*")
    key = ["died", "characteristic"]
    summary = long.groupBy(*key).agg(F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    every = cohort.sparkSession.createDataFrame([(d, n) for d in (0, 1) for n in names], "died int, characteristic string")
    return every.join(summary, key, "left").join(exact_median(long, key, "value"), key, "left").select(
        *key, F.coalesce("n", F.lit(0)).alias("n"), "mean", "sd", "median"
    )
