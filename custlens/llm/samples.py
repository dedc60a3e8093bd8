"""Bounded samples for fitting models on the driver."""

from __future__ import annotations

from math import sqrt

import pandas as pd
from pyspark.sql import DataFrame


def sample_rows(df: DataFrame, rows: int, seed: int = 1) -> pd.DataFrame:
    """At most ``rows`` rows of a table, all of a smaller one.

    Tasks draw their share, so the driver receives little more than it keeps, however many tasks there are.
    """
    total = df.count()
    if total <= rows:
        return df.toPandas()
    return df.sample(min(1.0, (rows + 5 * sqrt(rows)) / total), seed=seed).limit(rows).toPandas()


__all__ = ["sample_rows"]
