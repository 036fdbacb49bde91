"""Embedding vectors as matrices: which rows take part, and blocks of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """(vec_id, v): the rows whose vector can be computed with, ``v`` as doubles.

    Null vectors and vectors with null, NaN or infinite entries are left out. If
    lengths differ, rows of the most frequent length stay (the smallest of
    equally frequent ones). Other columns are not read.
    """
    finite = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"),
                     F.col(vector).cast("array<double>").alias("v")).where(F.col("v").isNotNull() & finite)
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").head(2)
    return rows.where(F.size("v") == lengths[0]["n"]) if len(lengths) > 1 else rows


def scaled(v: Column, factor: int, offset: int = 0) -> Column:
    """floor(factor * entry) + offset of each entry, as whole numbers."""
    return F.transform(v, lambda x: F.floor(x * float(factor)).cast("long") + F.lit(offset).cast("long"))


def matrix(column: pd.Series) -> np.ndarray:
    """The arrays of a pandas column, one per row, as one matrix."""
    return np.stack(column.to_list()) if len(column) else np.zeros((0, 0), np.int64)
