"""Number of words of every text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.tables import map_batches
from plantlens.llm.text_arrays import find_words, runs


def with_word_counts(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns of ``docs`` and ``size``, the words of ``text`` between white space (null: 0)."""
    schema = docs.select(*columns).schema.add("size", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [find_words(texts).counts() for _, _, texts in runs(batch.column(batch.num_columns - 1))]
            if sizes:
                yield pa.record_batch([*batch.columns[:-1], pa.array(np.concatenate(sizes))], names=schema.names)

    return map_batches(docs.select(*columns, F.col("text").cast("string")), count, schema)
