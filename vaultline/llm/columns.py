"""Spark functions that work on Arrow columns in Python."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import functions as F

SLICE_ROWS = 256


def column_function(run: Callable[..., pa.Array], return_type: str):
    """A Spark function that gives ``run`` a few rows at a time, so that Python never holds a whole batch of texts."""
    def sliced(*columns: pa.Array) -> pa.Array:
        starts = range(0, max(1, len(columns[0])), SLICE_ROWS)
        return pa.concat_arrays([run(*(c.slice(at, SLICE_ROWS) for c in columns)) for at in starts])
    return F.arrow_udf(sliced, return_type)
