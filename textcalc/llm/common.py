"""Helpers that the operators of this package share."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textcalc.sources.workspace import new_job_folder


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else; pure ASCII text takes a faster way."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def document_key(doc_id: Column, text: Column) -> Column:
    """A string key for a document; only rows equal in id and text share it."""
    return F.concat_ws("/", doc_id.cast("string"), F.hex(F.xxhash64(text)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared work area and read it back."""
    path = new_job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of ``column`` take ``most`` bytes, or its lists hold ``most`` items, or one row is left."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to
