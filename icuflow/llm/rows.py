"""Helpers shared by the text operators: row-wise functions over Arrow batches, and id selection.

Executors receive texts in Arrow batches that Spark bounds in bytes, so a task holds one batch
at a time whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from icuflow.session import ship_code

ASCII_SPACE = r"[\x20\x09-\x0D]+"
_NOT_WORD = {*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)}
# Lower-cases A-Z and turns every other ASCII byte outside 0-9 and a-z into a blank.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else 32 if c in _NOT_WORD else c for c in range(256))


def plain_words(data: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return data.translate(_WORD_BYTES).split()


def map_rows(df: DataFrame, function: Callable[..., Iterable[tuple]], schema: T.StructType) -> DataFrame:
    """Apply ``function`` to the values of every row; each tuple it yields becomes an output row."""
    ship_code()
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [row for values in zip(*(c.to_pylist() for c in batch.columns)) for row in function(*values)]
            columns = zip(*out) if out else [()] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def id_and_bytes(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and the text as UTF-8 bytes (null: empty); every other column is left unread."""
    return df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"))


def fields(df: DataFrame, id_col: str, *more: tuple[str, str]) -> T.StructType:
    """Output schema: the id column as it is typed in ``df``, then ``more`` as (name, type) pairs."""
    rest = T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in more))
    return T.StructType([T.StructField(id_col, df.schema[id_col].dataType), *rest.fields])


def keep_ids(df: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``df`` whose id, null included, is in the first column of ``ids``."""
    wanted = ids.select(F.col(ids.columns[0]).alias("_wanted_id"))
    return df.join(wanted, df[id_col].eqNullSafe(wanted["_wanted_id"]), "left_semi")


def with_row_key(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """``df`` with one more column, a key that differs for every row, and the name of that column.

    Of rows with the same id and text, one is left. The key is the id if none repeats, otherwise the id
    with a digest of the text. Keys are in the order of ids, and those without an id come last.
    """
    name = "row_key"
    while name in df.columns:
        name = f"_{name}"
    if df.groupBy(id_col).count().where("count > 1").isEmpty():
        return df.withColumn(name, F.col(id_col)), name
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), digest.alias("digest"))
    first = F.min_by(F.struct(*[F.col(c) for c in df.columns]), F.xxhash64(*df.columns))
    return df.groupBy(key.alias(name)).agg(first.alias("_row")).select("_row.*", name), name
