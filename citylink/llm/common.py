"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylink.session import stored

__all__ = ["GROUP_CHARS", "fold_of", "hashed_share", "map_texts", "read", "stored"]

#: Texts of one Arrow batch are worked on in groups of about this many characters.
GROUP_CHARS = 1 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold_of(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key written as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(folds)


def hashed_share(df: DataFrame, key: str, rows: int, total: int) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, chosen by a hash of their key.

    The choice depends on the keys alone, so a rerun on any cluster takes the same rows.
    """
    if total <= rows:
        return df
    scale = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(scale)) < int(scale * rows / total))


def map_texts(df: DataFrame, id_col: str, text_col: str, schema: str,
              work: Callable[[], Callable[[list, list], dict]], keep: Sequence[str] = ()) -> DataFrame:
    """Run ``work`` over (ids, texts) of every row, in groups of bounded size.

    ``work()`` is called once per task and returns the function that turns a list of ids and a
    list of texts (null texts arrive as empty ones) into a dictionary of result columns. The columns
    in ``keep`` are passed on behind them. No other columns leave the JVM, whatever their names.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = work()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            start, size = 0, 0
            for row in range(batch.num_rows):
                size += len(texts[row].as_buffer() or b"") if texts[row].is_valid else 0
                if size >= GROUP_CHARS or row + 1 == batch.num_rows:
                    n = row + 1 - start
                    out = each(ids.slice(start, n).to_pylist(),
                               [t or "" for t in texts.slice(start, n).to_pylist()])
                    passed = [batch.column(2 + i).slice(start, n) for i in range(len(keep))]
                    yield pa.RecordBatch.from_arrays([*(_array(out[name]) for name in names), *passed], names=[*names, *keep])
                    start, size = row + 1, 0

    kept = "".join(f", `{field.name}` {field.dataType.simpleString()}" for field in df.select(*keep).schema) if keep else ""
    return df.select(F.col(id_col), F.col(text_col), *keep).mapInArrow(run, schema + kept)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
