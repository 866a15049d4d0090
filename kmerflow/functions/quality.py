"""Base qualities summed inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIRST_QUALITY = 33


@F.pandas_udf(T.LongType())
def quality_sum(quality: pd.Series) -> pd.Series:
    """Sum of all base qualities of each string; null stays null and an empty string has 0."""
    texts = quality.fillna("")
    ends = np.append(0, np.cumsum(texts.str.len().to_numpy(np.int64)))
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64) - FIRST_QUALITY
    sums = np.append(0, np.cumsum(codes))
    return pd.Series(sums[ends[1:]] - sums[ends[:-1]]).where(quality.notna().to_numpy()).astype("Int64")
