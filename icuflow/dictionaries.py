"""Clinical dictionaries: item ids per signal, coma-score items and diagnosis code ranges.

These are data, not logic. Each job takes them as parameters with these values as defaults, so a
site with other item ids passes its own mapping.
"""

from __future__ import annotations

# The thirteen features of the hourly matrix, in matrix column order.
FEATURES: tuple[str, ...] = (
    "bicarbonate",
    "bilirubin",
    "sodium",
    "body_temperature",
    "blood_pressure",
    "fio2",
    "pao2",
    "hr",
    "nitrogen",
    "potassium",
    "urine",
    "white_blood",
    "gcs",
)

# Measured signals: feature name -> (source event table, item ids). Sodium keeps the id 950824
# exactly as the extraction rules list it, even though no lab item carries it.
SIGNAL_ITEMS: dict[str, tuple[str, tuple[int, ...]]] = {
    "hr": ("chartevents", (211, 220045)),
    "blood_pressure": ("chartevents", (51, 442, 455, 6701, 220179, 220050)),
    "body_temperature": ("chartevents", (678, 223761, 676, 223762)),
    "pao2": ("labevents", (50821, 50816)),
    "fio2": ("chartevents", (223835, 3420, 3422, 190)),
    "urine": (
        "outputevents",
        (
            40055, 43175, 40069, 40094, 40715, 40473, 40085, 40057, 40056, 40405, 40428, 40086,
            40096, 40651, 226559, 226560, 226561, 226584, 226563, 226564, 226565, 226567, 226557,
            226558, 227488, 227489,
        ),
    ),
    "nitrogen": ("labevents", (51006,)),
    "white_blood": ("labevents", (51300, 51301)),
    "bicarbonate": ("labevents", (50882,)),
    "sodium": ("labevents", (950824, 50983)),
    "potassium": ("labevents", (50822, 50971)),
    "bilirubin": ("labevents", (50885,)),
}

# Signal series that carry the ICU stay id (bedside chart and output items; fio2 and the labs
# are exported without it).
SIGNALS_WITH_STAY: tuple[str, ...] = ("hr", "blood_pressure", "body_temperature", "urine")

# The twelve measured features (every feature but the coma score).
MEASURED_FEATURES: tuple[str, ...] = tuple(f for f in FEATURES if f != "gcs")

# Coma-score components: chartevents item ids of the older and newer item families.
GCS_MOTOR_ITEMS: tuple[int, ...] = (454, 223901)
GCS_VERBAL_ITEMS: tuple[int, ...] = (723, 223900)
GCS_EYES_ITEMS: tuple[int, ...] = (184, 220739)

# Verbal descriptors that mean "intubated": (item id, exact value text).
GCS_INTUBATED_TEXTS: tuple[tuple[int, str], ...] = (
    (723, "1.0 ET/Trach"),
    (223900, "No Response-ETT"),
)

# Default component values used when a component is missing: motor, verbal, eyes.
GCS_DEFAULTS: tuple[float, float, float] = (6.0, 5.0, 4.0)

# ICD-9 comorbidity code blocks: inclusive (low, high) ranges and single codes, compared as
# text after right-padding both sides with blanks to five characters.
AIDS_CODES: dict[str, tuple] = {
    "ranges": (("042", "0449"),),
    "equals": (),
}
HEM_CODES: dict[str, tuple] = {
    "ranges": (
        ("20000", "20238"),
        ("20240", "20248"),
        ("20250", "20302"),
        ("20310", "20312"),
        ("20302", "20382"),
        ("20400", "20522"),
        ("20580", "20702"),
        ("20720", "20892"),
    ),
    "equals": ("2386", "2733"),
}
METS_CODES: dict[str, tuple] = {
    "ranges": (("1960", "1991"), ("20970", "20975")),
    "equals": ("20979", "78951"),
}

COMORBIDITIES: dict[str, dict[str, tuple]] = {
    "aids": AIDS_CODES,
    "hem": HEM_CODES,
    "mets": METS_CODES,
}

# Admission classes derived from the admission type and the first hospital service.
ADMISSION_CLASSES: tuple[str, ...] = ("Medical", "UnscheduledSurgical", "ScheduledSurgical")


def signal_items(feature: str) -> tuple[int, ...]:
    """Item ids of one measured signal."""
    return SIGNAL_ITEMS[feature][1]


def signals_of_table(table: str, items: dict | None = None) -> dict[str, tuple[int, ...]]:
    """The signals (feature -> item ids) that come from one event table."""
    items = SIGNAL_ITEMS if items is None else items
    return {f: ids for f, (t, ids) in items.items() if t == table}
