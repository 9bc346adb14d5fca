"""Column expressions used across the jobs. All are built-in Spark expressions (codegen, no UDF)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# First number in free text: a signed decimal with a point, or else an unsigned run of digits.
NUMBER_PATTERN = r"[-+]?[0-9]*\.[0-9]+|[0-9]+"

SECONDS_PER_DAY = 86400.0
DAYS_PER_YEAR = 365.242
_MICROS = 1_000_000
_EPOCH_TEXT = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970 of a zone-less timestamp, rounding down (sub-seconds dropped)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), _col(ts))
    return ((micros - F.pmod(micros, F.lit(_MICROS))) / F.lit(_MICROS)).cast("long")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """``seconds(end) - seconds(start)`` in whole epoch seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


def length_of_stay(intime: str | Column, outtime: str | Column) -> Column:
    """Stay length in days from whole-second times; null when either time is null."""
    return elapsed_seconds(intime, outtime).cast("double") / F.lit(SECONDS_PER_DAY)


def age_years(dob: str | Column, at: str | Column) -> Column:
    """Age in years at ``at``: seconds / 86400 / 365.242, uncapped."""
    return elapsed_seconds(dob, at).cast("double") / F.lit(SECONDS_PER_DAY) / F.lit(DAYS_PER_YEAR)


def cap_age(age: str | Column, limit: float = 300.0, capped: float = 90.0) -> Column:
    """Ages of ``limit`` or more (date-shifted elderly patients) become ``capped``."""
    a = _col(age)
    return F.when(a >= F.lit(limit), F.lit(capped)).otherwise(a)


def extract_number(text: str | Column) -> Column:
    """The first number in ``text`` as a double; null when there is none.

    ``-5`` gives 5 (a sign binds only to numbers with a point), ``-5.5`` gives -5.5, ``<0.1``
    gives 0.1, ``1,200`` gives 1 and ``120/80`` gives 120.
    """
    match = F.regexp_extract(_col(text), NUMBER_PATTERN, 0)
    return F.when(match != F.lit(""), match.try_cast("double"))


def to_fahrenheit(value: str | Column, threshold: float = 50.0) -> Column:
    """Readings below ``threshold`` are taken as Celsius and converted; others are kept."""
    v = _col(value)
    return F.when(v >= F.lit(threshold), v).otherwise(v * F.lit(1.8) + F.lit(32.0))


def hour_slot(elapsed: str | Column, hours: int = 48, shift: int = 1) -> Column:
    """Hourly slot of an event ``elapsed`` seconds after the anchor.

    ``min(hours - 1, max(0, floor(elapsed / 3600) - shift))``: with the default shift of one
    hour, slot 0 covers [0 h, 2 h) and the last slot holds only the instant ``hours``.
    """
    h = F.floor(_col(elapsed) / F.lit(3600)).cast("int")
    return F.least(F.lit(hours - 1), F.greatest(F.lit(0), h - F.lit(shift))).cast("int")


def is_surgical(service: str | Column) -> Column:
    """1 when the lower-cased service name contains ``surg``, otherwise 0 (null included)."""
    s = _col(service)
    return F.when(F.lower(s).contains("surg"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def one_hot(c: str | Column, category: str) -> Column:
    """1 when the column equals ``category`` (null-safe), else 0."""
    return _col(c).eqNullSafe(F.lit(category)).cast("int")


def pad_code(code: str | Column, width: int = 5) -> Column:
    """Right-pad a code with blanks to ``width`` characters, as a fixed-width CHAR column would."""
    c = _col(code)
    return F.when(F.length(c) < F.lit(width), F.rpad(c, width, " ")).otherwise(c)


def code_in_ranges(code: str | Column, ranges: Iterable[tuple[str, str]], equals: Iterable[str] = (),
                   pad: bool = True, width: int = 5) -> Column:
    """Whether a diagnosis code lies in any inclusive text range or equals any listed code.

    Bounds are always right-padded to ``width``; the stored code is padded too unless
    ``pad`` is false, which reproduces a literal comparison of unpadded codes. Comparison is in
    code-point order; a null code never matches.
    """
    c = pad_code(code, width) if pad else _col(code)
    tests = [c.between(F.lit(lo.ljust(width)), F.lit(hi.ljust(width))) for lo, hi in ranges]
    tests += [c == F.lit(e.ljust(width)) for e in equals]
    out = F.lit(False)
    for t in tests:
        out = out | t
    return F.coalesce(out, F.lit(False))


def jaccard(a: str | Column, b: str | Column) -> Column:
    """Jaccard index of two arrays taken as sets; 0 when both are empty."""
    x, y = F.array_distinct(_col(a)), F.array_distinct(_col(b))
    union = F.size(F.array_union(x, y))
    inter = F.size(F.array_intersect(x, y))
    return F.when(union == 0, F.lit(0.0)).otherwise(inter.cast("double") / union.cast("double"))
