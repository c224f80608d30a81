"""Exact statistics per numeric test, without collecting all of a test's values in one task."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    expr,
    floor,
    greatest,
    log,
    log2,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from labscreen.functions.numbers import clamp
from labscreen.operators.groups import n_rows
from labscreen.operators.history import total, with_running_aggregates
from labscreen.operators.screening import (
    CATALOG_BROADCAST_BYTES,
    join_test_catalog,
    filter_measurements,
)
from labscreen.operators.skew import lookup_join
from labscreen.sources.scratch import materialize

# The central 95% of a normal distribution lies within this many standard deviations of the mean.
Z_SCORE_95 = 1.96

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_TRIMMED_BINS_SCHEMA = (
    "an_code string, cell long, n long, lowest double, highest double, mean double, spread double, "
    "too_coarse boolean, settled boolean, "
    "n_values long, n_kept long, rounds int, kept_mean double, std_dev double"
)
_TRIM_WIDTH, _SUBDIVISIONS = 1e-4, 1000
# Sums of values below this cannot overflow. Larger values are divided by it first, which is exact.
_LARGE_MAGNITUDE = 2.0**512


def compute_value_statistics(decoded: DataFrame) -> DataFrame:
    """Compute the count, range, mean, sample standard deviation and exact quartiles per test.

    Spark's exact percentile holds all of a test's values in one task. To avoid that, this counts
    each distinct value and uses cumulative counts to find the value at each rank.
    """
    counts = materialize(
        filter_measurements(decoded).groupBy("an_code", "val").agg(n_rows("n"))
    )
    value, n = col("val"), col("n")
    mean = when(F.max(F.abs(value)) < _LARGE_MAGNITUDE, F.sum(value * n) / F.sum(n))
    mean = mean.otherwise(
        F.sum(value / _LARGE_MAGNITUDE * n) / F.sum(n) * _LARGE_MAGNITUDE
    )
    test_stats = counts.groupBy("an_code").agg(
        F.sum(n).alias("n_values"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        clamp(mean, F.min(value), F.max(value)).alias("mean"),
    )
    cumulative_counts = with_running_aggregates(
        counts, ["an_code"], ["val"], {"n_below": total(n)}
    )
    scale = _scale_factor(greatest(F.abs("lowest"), F.abs("highest")))
    sum_of_squares = F.sum(n * (value / scale - col("mean") / scale) ** 2)
    return (
        join_test_catalog(cumulative_counts, materialize(test_stats))
        .groupBy(*test_stats.columns)
        .agg(
            (sqrt(try_divide(sum_of_squares, col("n_values") - 1)) * scale).alias(
                "std_dev"
            ),
            *(
                _quantile(probability).alias(name)
                for name, probability in _QUARTILES.items()
            ),
        )
    )


def bin_values(measurements: DataFrame, relative_width: float) -> DataFrame:
    """Bin each test's values and compute the count, min, max, mean and standard deviation per bin.

    Bins are logarithmic, so their number is bounded by the range of a double rather than the row
    count, and a value in the wrong unit does not force all other values into one bin.
    """
    return _binned(_with_bin_id(measurements, relative_width))


def compute_trimmed_reference_intervals(
    decoded: DataFrame, min_values: int = 30, max_deviations: float = 3.0
) -> DataFrame:
    """Estimate each test's reference interval from its values using iterative sigma clipping.

    ``rounds`` counts the iterations that removed outliers. Clipping runs on a test's bins and is
    exact as long as every cutoff falls between two bins. This always holds for values of up to four
    digits, so one scan is enough. Otherwise clipping runs to completion approximately, and another
    scan splits only the bins at or next to any cutoff into a thousand sub-bins each. The number of
    scans therefore depends on the precision of the values, not the number of rounds.
    """

    def trim_outliers(bins: pa.Table) -> pa.Table:
        return _trim_bins(bins, max_deviations)

    values = _with_bin_id(filter_measurements(decoded), _TRIM_WIDTH)
    bins, exact_results = _binned(values), []
    while True:
        trim_results = materialize(
            bins.groupBy("an_code").applyInArrow(trim_outliers, _TRIMMED_BINS_SCHEMA)
        )
        exact_results.append(trim_results.filter("settled"))
        coarse_bins = trim_results.filter("too_coarse").select(
            "an_code", "cell", "lowest", "highest"
        )
        if coarse_bins.isEmpty():
            break
        candidates = lookup_join(
            values, coarse_bins, ["an_code", "cell"], max_bytes=CATALOG_BROADCAST_BYTES
        )
        values_to_rebin = candidates.filter(
            col("val").between(col("lowest"), col("highest"))
        )
        bin_fraction = expr("(val - lowest) / (highest - lowest)")
        unchanged_bins = trim_results.filter("NOT settled AND NOT too_coarse").select(
            *bins.columns
        )
        bins = _binned(
            values_to_rebin, floor(bin_fraction * _SUBDIVISIONS)
        ).unionByName(unchanged_bins)

    mean = col("kept_mean")
    half_width = Z_SCORE_95 * col("std_dev")
    trimmed = reduce(DataFrame.unionByName, exact_results).filter(
        col("n_values") >= min_values
    )
    return trimmed.select(
        *("an_code", "n_values", "n_kept", "rounds", mean.alias("mean"), "std_dev"),
        (mean - half_width).alias("lower_bound"),
        (mean + half_width).alias("upper_bound"),
    )


def _scale_factor(magnitude: Column) -> Column:
    """Return a power of two near ``magnitude``, so scaled squares do not overflow or underflow."""
    return F.pow(2.0, clamp(zeroifnull(floor(log2(magnitude))), -1000, 1000))


def _with_bin_id(measurements: DataFrame, relative_width: float) -> DataFrame:
    log_index = zeroifnull(floor(log(F.abs("val")) / relative_width))
    bin_id = 3 * log_index + signum("val").cast("long")
    return measurements.select("an_code", "val", bin_id.alias("cell"))


def _binned(values: DataFrame, *finer: Column) -> DataFrame:
    scale = col("unit")
    scaled = col("val") / scale
    with_scale = values.withColumn("unit", _scale_factor(F.abs("val")))
    bins = with_scale.groupBy("an_code", "cell", scale, *finer).agg(
        n_rows("n"),
        F.min("val").alias("lowest"),
        F.max("val").alias("highest"),
        clamp(avg(scaled) * scale, F.min("val"), F.max("val")).alias("mean"),
        (stddev_pop(scaled) * scale).alias("spread"),
    )
    return bins.select("an_code", "cell", "n", "lowest", "highest", "mean", "spread")


def _quantile(probability: float) -> Column:
    position = probability * (col("n_values") - 1)
    lower, upper = (
        F.max(when(col("n_below") <= rank, col("val")))
        for rank in (floor(position), ceil(position))
    )
    return 2 * (lower / 2 + (position - floor(position)) * (upper / 2 - lower / 2))


def _trim_bins(bins: pa.Table, max_deviations: float) -> pa.Table:
    """Sigma-clip one test's bins. A bin spanning a cutoff is kept or dropped based on its mean.

    Return one summary row if no bin spanned a cutoff, otherwise all bins with ``too_coarse`` flags.
    """
    bins = bins.sort_by("lowest")
    n = bins["n"].to_numpy()
    bin_stats = np.array(
        [bins[name] for name in ("lowest", "highest", "mean", "spread")]
    )
    inliers = np.arange(len(bins))
    is_exact = True
    rounds = 0
    near_cutoff = np.zeros(len(bins), bool)
    while True:
        scale = 2.0 ** (math.frexp(np.abs(bin_stats[:2, inliers]).max())[1] - 1)
        bin_mins, bin_maxs, bin_means, bin_stds = bin_stats[:, inliers] / scale
        n_kept = int(n[inliers].sum())
        mean = min(
            max(np.average(bin_means, weights=n[inliers]), bin_mins[0]), bin_maxs[-1]
        )
        std_dev = math.sqrt(
            n[inliers] @ (bin_stds**2 + (bin_means - mean) ** 2) / max(n_kept - 1, 1)
        )
        lower = mean - max_deviations * std_dev
        upper = mean + max_deviations * std_dev
        has_outliers = (bin_mins < lower) | (bin_maxs > upper)
        is_exact &= not (has_outliers & (bin_maxs >= lower) & (bin_mins <= upper)).any()
        next_inliers = inliers[(bin_means >= lower) & (bin_means <= upper)]
        for boundary in (*next_inliers[:1], *next_inliers[-1:]):
            near_cutoff[max(0, boundary - 2) : boundary + 3] = True
        if len(next_inliers) in (0, len(inliers)):
            break
        inliers, rounds = next_inliers, rounds + 1

    too_coarse = near_cutoff & (bin_stats[0] < bin_stats[1]) & (not is_exact)
    bins = bins.append_column("too_coarse", pa.array(too_coarse))[
        : 1 if is_exact else None
    ]
    counts = {"n_values": int(n.sum()), "n_kept": n_kept, "rounds": np.int32(rounds)}
    moments = {"kept_mean": mean * scale, "std_dev": std_dev * scale}
    for name, value in {"settled": is_exact, **counts, **moments}.items():
        bins = bins.append_column(name, pa.repeat(value, len(bins)))
    return bins
