"""Small numeric helpers that Spark SQL lacks.

Spark SQL has no complementary error function, so the normal tail
probability is a vectorised pandas UDF.  It is applied to result rows (one
per test), never to input rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


@F.pandas_udf(DoubleType())
def _upper_tail(z: pd.Series) -> pd.Series:
    return z.map(lambda v: float("nan") if pd.isna(v) else 0.5 * math.erfc(v / math.sqrt(2.0)))


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z; NULL for NULL z."""
    return F.when(z.isNotNull(), _upper_tail(z))
