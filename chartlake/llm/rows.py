"""Row-wise Arrow passes that keep the input's own columns apart from what they add."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Texts of a batch that are Python strings at the same time. Spark's batches hold thousands.
TEXTS_AT_ONCE = 500


def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``TEXTS_AT_ONCE``; so neither strings nor results pile up in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def map_texts(docs: DataFrame, function: Callable[[Sequence[str | None]], Sequence[Sequence]], fields: str,
              keep: Sequence[str]) -> DataFrame:
    """Add what ``function`` finds in each text.

    Returns ``row``, a struct of the columns ``keep``, beside the new ``fields`` (a schema string);
    so no input column can clash with a new one. ``function`` takes texts and returns a tuple of
    values for each. A text that is kept is sent to Python once."""
    kept = list(keep).index("text") if "text" in keep else None
    source = docs.select(F.struct(*keep).alias("row"), *([F.col("text").alias("_text")] if kept is None else []))
    schema = source.select("row").schema.simpleString()[len("struct<"):-1].replace("row:", "row ", 1) + ", " + fields
    names = [f.split()[0] for f in fields.split(",")]
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    types = [kinds[f.split()[1]] for f in fields.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            texts = batch.column("_text") if kept is None else batch.column("row").field(kept)
            values = list(zip(*function(texts.to_pylist())))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(v, t) for v, t in zip(values, types))], ["row", *names])

    return source.mapInArrow(run, schema)


def wrapped(docs: DataFrame, **columns: Column | str) -> DataFrame:
    """``document``, a struct of all of the input's columns, beside the named ones; so their names can't clash with
    those of a join. ``select("document.*")`` gives the input back."""
    return docs.select(F.struct("*").alias("document"), *((F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()))
