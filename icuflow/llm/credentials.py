"""Credentials in running text, also those that only show when their parts stand together.

Long keys and assigned secrets are told by their form. A short password, a bare key or a user name
means little alone, so these weak candidates are reported only where a part that completes them
stands nearby: an interval join links access identifiers, secrets and endpoints in the same scope.
A scope ends at a blank line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icuflow.sources.sinks import materialize

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNED}([A-Za-z0-9+/_.=-]+)"
ASSIGN_CHARS = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOLD = rf"{ASSIGN[:-2]}{{{ASSIGN_CHARS},}})|(?-i:{ACCESS}|{HEX})"

# Parts of a credential, the first that fits at a place. An address with a user name and a password is whole.
LOGIN_URL = r"[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s:/@]+:[^\s/@]+@[^\s\"'<>]+"
ENDPOINT = rf"[A-Za-z][A-Za-z0-9+.-]{{1,20}}://[^\s\"'<>]+|(?i:\b(?:host(?:_?name)?|server|endpoint){_ASSIGNED}[a-z0-9][a-z0-9.:-]{{3,}})"
IDENTIFIER = rf"{ACCESS}|(?i:\b(?:user(?:_?(?:name|id))?|login|account|client_?id|access_?key_?id){_ASSIGNED}[^\s\"',;]{{3,}})"
SECRET = rf"(?i:(?:password|passwd|pwd|passphrase|secret|token|credential|(?:api|access|private)_?key){_ASSIGNED}[^\s\"',;]{{4,}})"
BARE_KEY = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{32,}={0,2}"
SCOPE_END = r"\n[\x20\t\r]*\n"

KINDS = ["assign", "access", "hex", "login_url", "identifier", "secret", "key"]
# What completes a weak candidate of each kind.
COMPLETED_BY = {"identifier": ["secret", "key"], "secret": ["identifier", "endpoint"], "key": ["identifier"]}

Test = Callable[[Column], Column]


def places(text: Column, pattern: str, search: int, kind: Test | None = None, weak: Test | None = None) -> Column:
    """All matches of ``pattern``, each with the size of the gap before it; ``kind`` and ``weak`` judge the matched text.

    Splitting the text at the matches gives the gaps between them, so that adding up gaps and sizes
    gives positions.
    """
    found = F.filter(F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), lambda x: x["1"].isNotNull())
    return F.transform(found, lambda x, n: F.struct(
        F.lit(search).alias("search"), n.alias("nth"), F.length(x["0"]).alias("gap"), F.length(x["1"]).alias("size"),
        (F.regexp_count(x["0"], F.lit(SCOPE_END)) if kind else F.lit(0)).alias("scopes"),
        (kind(x["1"]) if kind else F.lit(KINDS[search])).alias("kind"), (weak(x["1"]) if weak else F.lit(False)).alias("weak"),
    ))


def part_kind(hit: Column) -> Column:
    """The kind of a part, by the pattern that fits from its start."""
    kinds = {"login_url": LOGIN_URL, "endpoint": ENDPOINT, "identifier": IDENTIFIER, "secret": SECRET}
    out = F.lit("key")
    for kind, pattern in reversed(kinds.items()):
        out = F.when(hit.rlike(f"^(?:{pattern})"), kind).otherwise(out)
    return out


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """The credentials in every document.

    One row per input row: the id and ``spans``, an array of (start, rank, kind, end) in order, in
    characters from 0, end exclusive. Of kind ``assign``, ``access`` and ``hex`` are all places of that
    form. ``login_url`` is an address that holds a password. ``identifier``, ``secret`` and ``key`` are
    weaker forms, given only within ``reach`` characters of a part that completes them (COMPLETED_BY)
    and not where a place of the first kinds says the same. Null and empty texts have no spans;
    repeated rows are each searched.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = places(text, ASSIGN, 0, weak=lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) < ASSIGN_CHARS)
    parts = places(text, "|".join([LOGIN_URL, ENDPOINT, IDENTIFIER, SECRET, BARE_KEY]), 3, part_kind, lambda hit: ~hit.rlike(TOLD))
    found = F.concat(assigned, places(text, ACCESS, 1), places(text, HEX, 2), parts)
    # Rows get a number of their own, as ids may repeat; stored, so that it stays the same.
    rows = materialize(docs.select(F.col(id_col).alias("_id"), found.alias("_found")).withColumn("_row", F.monotonically_increasing_id()), "credential-parts")
    so_far = Window.partitionBy("_row", "search").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    marks = rows.select("_row", F.inline("_found")).select(
        "_row", "search", "kind", "weak", "size", F.sum(F.col("gap") + F.col("size")).over(so_far).alias("end"), F.sum("scopes").over(so_far).alias("scope")
    ).withColumn("start", F.col("end") - F.col("size"))
    marks = materialize(marks, "credential-places")
    spans = marks.where("search < 3 AND NOT weak OR kind = 'login_url'").unionByName(completed(marks.where("search = 3"), reach))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    spans = spans.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans"))
    out = rows.select("_id", "_row").join(spans, "_row", "left")
    return out.select(F.col("_id").alias(id_col), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def completed(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that begin within ``reach`` characters of one that completes them, in their scope.

    Each part's neighbourhood is filed under the cells of ``reach`` characters that it touches and a
    candidate under the cell of its start. Parts don't overlap, so a cell holds few of them however
    long the text is, and the semi-join gives each candidate once.
    """
    pairs = F.create_map(*[x for k, v in COMPLETED_BY.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    cells = F.sequence(F.floor((F.col("start") - reach) / reach), F.floor((F.col("end") + reach) / reach))
    beside = parts.select(
        F.col("_row").alias("_r"), F.col("scope").alias("_s"), F.col("kind").alias("_other"),
        (F.col("start") - reach).alias("_from"), (F.col("end") + reach).alias("_to"), F.explode(cells).alias("_cell"),
    )
    weak = parts.where("weak AND kind IN ('identifier', 'secret', 'key')")
    near = (
        (F.col("_row") == F.col("_r")) & (F.col("scope") == F.col("_s")) & (F.floor(F.col("start") / reach) == F.col("_cell"))
        & F.col("start").between(F.col("_from"), F.col("_to")) & F.array_contains(F.element_at(pairs, F.col("kind")), F.col("_other"))
    )
    return weak.join(beside, near, "left_semi")
