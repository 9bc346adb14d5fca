"""Reference SQL (DuckDB dialect) stating what the relational jobs return.

Each ``sql/<name>.sql`` file computes one job's result directly over the raw tables, registered
as views under their table names. Files refer to other results by ``{name}`` placeholders, and
item lists, code conditions and per-feature column lists are filled in from
:mod:`icuflow.dictionaries`, so the SQL and the DataFrame jobs share one set of rules. The
test-suite runs both and compares the rows.
"""

from __future__ import annotations

import functools
import os
import string

from icuflow.dictionaries import COMORBIDITIES, FEATURES, SIGNAL_ITEMS, SIGNALS_WITH_STAY, signals_of_table

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return "\n".join(line for line in fh.read().splitlines() if not line.startswith("--"))


def _case(table: str) -> tuple[str, str]:
    signals = signals_of_table(table)
    case = " ".join(f"WHEN itemid IN ({', '.join(map(str, ids))}) THEN '{f}'" for f, ids in signals.items())
    items = ", ".join(str(i) for i in sorted({i for ids in signals.values() for i in ids}))
    return case, items


def _padded(pad: bool) -> str:
    if pad:
        return "(CASE WHEN length(icd9_code) < 5 THEN rpad(icd9_code, 5, ' ') ELSE icd9_code END)"
    return "icd9_code"


def code_condition(name: str, pad: bool = True) -> str:
    """SQL test of ``icd9_code`` against one comorbidity block."""
    spec, code = COMORBIDITIES[name], _padded(pad)
    tests = [f"{code} BETWEEN '{lo.ljust(5)}' AND '{hi.ljust(5)}'" for lo, hi in spec["ranges"]]
    tests += [f"{code} = '{e.ljust(5)}'" for e in spec["equals"]]
    return "coalesce(" + " OR ".join(tests) + ", false)"


def _feature_rows() -> str:
    return ", ".join(f"('{f}', {i})" for i, f in enumerate(FEATURES))


def _params() -> dict[str, str]:
    p: dict[str, str] = {"feature_rows": _feature_rows()}
    for table, prefix in (("chartevents", "chart"), ("labevents", "lab"), ("outputevents", "output")):
        p[f"{prefix}_case"], p[f"{prefix}_items"] = _case(table)
    for n in COMORBIDITIES:
        p[n] = code_condition(n)
    p["patient_mean_columns"] = ", ".join(f"avg(number) FILTER (WHERE feature = '{f}') AS {f}" for f in FEATURES)
    p["feature_names"] = ", ".join(FEATURES)
    p["pivot_columns"] = ", ".join(f"max(CASE WHEN v.feature = '{f}' THEN v.value END) AS {f}" for f in FEATURES)
    p["seed_columns"] = ", ".join(
        f"CASE WHEN hour = 0 AND coalesce(sum({f}) OVER (PARTITION BY subject_id) = 0, true) "
        f"THEN (SELECT mean FROM m WHERE feature = '{f}') ELSE {f} END AS {f}"
        for f in FEATURES
    )
    p["ffill_columns"] = ", ".join(f"last_value({f} IGNORE NULLS) OVER w AS {f}" for f in FEATURES)
    p["bfill_columns"] = ", ".join(f"coalesce({f}, first_value({f} IGNORE NULLS) OVER w) AS {f}" for f in FEATURES)
    return p


def _signal_sql(feature: str) -> str:
    table, ids = SIGNAL_ITEMS[feature]
    cols = ["subject_id", "hadm_id"] + (["icustay_id"] if feature in SIGNALS_WITH_STAY else []) + ["charttime", "value"]
    return _read("signal_series").format(columns=", ".join(cols), table=table, items=", ".join(map(str, ids)))


def _comorbidity_sql(name: str, pad: bool = True) -> str:
    return _read("comorbidity_patients").format(condition=code_condition(name, pad))


@functools.lru_cache(maxsize=None)
def render(name: str) -> str:
    """The complete SQL of result ``name`` with every placeholder expanded."""
    if name.startswith("signal_") and name != "signal_numbers":
        return _signal_sql(name[len("signal_"):])
    if name.startswith("comorbidity_") and name[len("comorbidity_"):] in COMORBIDITIES:
        return _comorbidity_sql(name[len("comorbidity_"):])
    if name == "comorbidity_flags_unpadded":
        params = {n: code_condition(n, pad=False) for n in COMORBIDITIES}
        return _read("comorbidity_flags").format(**params)
    text = _read(name)
    params = _params()
    fields = {f for _, f, _, _ in string.Formatter().parse(text) if f}
    values = {f: params[f] if f in params else render(f) for f in fields}
    return text.format(**values)


ORACLE_NAMES: tuple[str, ...] = (
    *[f"signal_{f}" for f in SIGNAL_ITEMS],
)


def oracle_queries() -> dict[str, str]:
    """SQL per job name for every job that SQL can state."""
    return {n: render(n) for n in ORACLE_NAMES}
