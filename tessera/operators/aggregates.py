"""Aggregates beyond the built-ins, written as combinations of built-in aggregates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def geometric_mean(col: Column | str) -> Column:
    """n-th root of the product of the non-NULL values, computed in logs.

    NULL when there are no values, 0 when any value is 0, NaN when the product
    is negative and there is more than one value, else exp(mean(ln|x|)). Built
    from count, count_if and avg, so Spark aggregates it partially on the map
    side and a large group never has to be gathered in one place, and the
    plain product never overflows.
    """
    x = F.col(col) if isinstance(col, str) else col
    n = F.count(x)
    zeros = F.count_if(x == 0)
    negatives = F.count_if(x < 0)
    log_mean = F.avg(F.ln(F.abs(F.when(x != 0, x))))
    return (F.when(n == 0, F.lit(None).cast("double"))
            .when(zeros > 0, F.lit(0.0))
            .when((n > 1) & (F.pmod(negatives, F.lit(2)) == 1), F.lit(float("nan")))
            .otherwise(F.exp(log_mean)))


def _geo_mean_series(values: pd.Series) -> float:
    v = values.dropna().to_numpy(dtype="float64")
    if v.size == 0:
        return None
    if (v == 0).any():
        return 0.0
    if v.size > 1 and int((v < 0).sum()) % 2 == 1:
        return float("nan")
    return float(np.exp(np.mean(np.log(np.abs(v)))))


def register_geometric_mean(spark: SparkSession, name: str = "geo_mean") -> None:
    """Make ``name(x)`` callable as an aggregate from SQL.

    SQL-defined functions may not contain aggregates, so the SQL entry point is
    a vectorised (Arrow) grouped-aggregate UDF with the same rules as
    :func:`geometric_mean`. It sees each group's values at once; for very large
    groups use the DataFrame form, which aggregates partially.
    """
    udf = F.pandas_udf(_geo_mean_series, "double")
    spark.udf.register(name, udf)


def with_grand_total(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add ``count / sum(count)`` using a one-row total joined by broadcast."""
    total = counts.agg(F.sum(count_col).alias("_total")).withColumn("_one", F.lit(1))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .withColumn(share_col, F.col(count_col) / F.col("_total"))
            .drop("_total", "_one"))
