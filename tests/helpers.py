"""Small builders for hand-made test tables."""

from __future__ import annotations

import datetime as dt

from cohortlens.schemas import INPUTS

D = dt.date.fromisoformat


def table(spark, name, rows):
    """A DataFrame with the declared schema of input table ``name``."""
    return spark.createDataFrame(rows, INPUTS[name])


def rows_of(df, *cols):
    """Sorted tuples of the given columns (all columns if none)."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
