"""Running a function over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raretrace.session import saved


def map_batches(df: DataFrame, rows: Callable[[dict[str, list]], dict[str, object]], schema: str) -> DataFrame:
    """Apply ``rows`` to column lists and return the columns it gives, as ``schema`` names and types them.

    ``rows`` maps ``{column: values}`` of a batch to ``{column: values or Arrow array}``.  A batch holds a
    bounded number of rows, and nothing is kept between batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(rows({k: batch.column(k).to_pylist() for k in batch.schema.names}))

    return df.mapInArrow(run, schema)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """A written copy of ``docs`` with a number for every row, and the name of that column.

    Steps that pick single rows go by it, as ids may be null or repeated.
    """
    name = "_row" + "_" * max(map(len, docs.columns))  # longer than any other
    return saved(docs.withColumn(name, F.monotonically_increasing_id())), name


def packed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_row, _id, size, packed``: a written copy of the texts as compressed UTF-8, for jobs that shuffle them.

    ``_row`` numbers the rows, so that rows with the same or no id stay apart.
    """
    def pack(cols):
        texts = [(t or "").encode("utf-8", "replace") for t in cols["t"]]
        return {"_row": pa.array(cols["_row"], pa.int64()), "_id": pa.array(cols["_id"], pa.int64()),
                "size": pa.array([len(t) for t in texts], pa.int64()),
                "packed": pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())}

    slim = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).cast("long").alias("_id"),
                       F.col(text_col).alias("t"))
    return saved(map_batches(slim, pack, "_row long, _id long, size long, packed binary"))


def unpack(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True) if size else b""
