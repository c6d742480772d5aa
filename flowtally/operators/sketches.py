"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna style quantile summaries; both are mergeable, so each task
ships one small sketch per group and a group with most of the rows never
lands on one task.

Heavy hitters use Misra-Gries summaries, which are mergeable as well
(Agarwal et al., "Mergeable Summaries", PODS 2012). Each task folds its rows,
one Arrow batch at a time, into at most ``k`` counters; the per-task
summaries are then added per key. A key's summed counter under-counts it by
at most ``N / (k + 1)`` for ``N`` rows in total, and never over-counts.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.sources.storage import cut_lineage

# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Counters per task in the heavy-hitter summary.
HEAVY_HITTER_COUNTERS = 4_000


def approx_distinct(df: DataFrame, key: str, by: list[str], out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct ``key`` values per ``by`` group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(key, rsd=rsd).alias(out))


def approx_quantiles(
    df: DataFrame,
    col: str,
    by: list[str],
    quantiles: dict[str, float],
    accuracy: int = QUANTILE_ACCURACY,
    count_name: str | None = None,
) -> DataFrame:
    """Per group, one column per named quantile of ``col`` (a value of the
    column whose rank is within ``n / accuracy`` of the exact rank), plus an
    exact row count when ``count_name`` is given."""
    names = list(quantiles)
    probs = [float(quantiles[n]) for n in names]
    aggs = [F.percentile_approx(col, probs, accuracy).alias("_q")]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*by).agg(*aggs)
    return out.select(
        *by,
        *([count_name] if count_name else []),
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
    ).drop("_q")


def _misra_gries_fold(summary: pd.Series, counts: pd.Series, k: int) -> pd.Series:
    """Merge exact batch counts into a summary and keep at most ``k`` counters
    by subtracting the (k+1)-th largest counter from all of them."""
    merged = summary.add(counts, fill_value=0) if len(summary) else counts
    if len(merged) > k:
        cut = np.partition(merged.to_numpy(), len(merged) - k - 1)[len(merged) - k - 1]
        merged = merged - cut
        merged = merged[merged > 0]
    return merged


def _heavy_hitter_task(key: str, k: int):
    def run(batches):
        """Fold one task's rows into a summary; emit it plus the task's row count."""
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch.column(key).to_pandas()
            rows += len(values)
            summary = _misra_gries_fold(summary, values.value_counts(dropna=False), k)
        keys = [None if pd.isna(v) else v for v in summary.index]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*keys, None], type=pa.string()),
                pa.array([*summary.to_numpy(dtype=np.int64), rows], type=pa.int64()),
                pa.array([False] * len(keys) + [True], type=pa.bool_()),
            ],
            names=["key", "counter", "is_total"],
        )

    return run


def heavy_hitters(
    df: DataFrame,
    key: str,
    one_in: int = 100,
    counters: int = HEAVY_HITTER_COUNTERS,
    out_key: str | None = None,
    out_count: str = "est_rows",
) -> DataFrame:
    """Keys holding at least ``1/one_in`` of the rows, found in one pass with
    bounded memory per task.

    Guarantees for ``N`` rows and ``counters = k``: every key with at least
    ``N / one_in`` rows is reported; ``out_count`` is within ``N / (k + 1)``
    of the true count (an under-estimate); no key with fewer than
    ``N / one_in - N / (k + 1)`` rows is reported.
    """
    summaries = df.select(F.col(key).cast("string").alias(key)).mapInArrow(
        _heavy_hitter_task(key, counters), "key string, counter long, is_total boolean"
    )
    # the single pass over the rows: at most counters + 1 rows per task are kept
    summaries = cut_lineage(summaries)
    merged = summaries.groupBy("key", "is_total").agg(F.sum("counter").alias("counter"))
    total = summaries.where("is_total").agg(F.sum("counter")).scalar()
    slack = total / F.lit(counters + 1)
    reported = merged.where(
        ~F.col("is_total") & (F.col("counter") + slack >= total / F.lit(one_in))
    )
    return reported.select(
        F.col("key").alias(out_key or key), F.col("counter").alias(out_count)
    )


# Task-side functions in this module are shipped to executors by value, so the
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
