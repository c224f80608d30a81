"""Estimate each numeric test's healthy range from unlabelled results of healthy and ill patients.

Values are modelled as a mixture: a healthy majority, low and high pathological components, and a
small uniform background of data entry and unit errors. Spark aggregates each test to a histogram,
and the mixture is fitted to it by expectation maximisation. The fit ignores the catalog's bounds.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, sqrt, when

from labscreen.functions.numbers import without_nan
from labscreen.functions.verdicts import lacks_reference_range
from labscreen.operators.distributions import Z_SCORE_95, bin_values
from labscreen.operators.screening import filter_measurements

# Values within this many standard deviations of the healthy mean are indistinguishable from healthy.
_ILLNESS_GAP = 2.5
# Without a minimum weight, the fit would split a skewed healthy distribution and label half as ill.
_MIN_HEALTHY_SHARE = 2 / 3
_FIT_DDL = (
    "an_code string, n_values long, scale string, healthy_share double, "
    "lower_bound double, median double, upper_bound double, converged boolean"
)


class _Mixture(NamedTuple):
    healthy_share: float
    mean: float
    std_dev: float
    density: np.ndarray
    converged: bool


def fit_healthy_ranges(
    decoded_df: DataFrame,
    catalog_df: DataFrame,
    min_values: int = 30,
    tolerance: float = 0.25,
    max_steps: int = 500,
) -> DataFrame:
    """Estimate each numeric test's healthy median and central 95%, and check its reference range.

    ``scale`` says whether healthy values are normally distributed on the 'linear' or 'log' scale.
    ``norm_status`` is 'missing', 'inverted', 'doubtful' if a catalog bound is off by more than
    ``tolerance`` of the fitted range's width plus a sampling error margin, or else 'confirmed'.

    ``fit_status`` is 'no_values', 'few_values' below ``min_values``, 'not_converged' if the fit
    has not converged after ``max_steps``, or else 'ok'. Every test with values gets a range, but
    only an 'ok' fit is compared with the reference range, which is otherwise 'unchecked'.
    """

    def fit_group(bins: pa.Table) -> pa.Table:
        return _fit_lab_test(bins, max_steps)

    bins_df = bin_values(filter_measurements(decoded_df), relative_width=1e-3)
    fits_df = bins_df.groupBy("an_code").applyInArrow(fit_group, _FIT_DDL)
    lower = col("lower_bound")
    upper = col("upper_bound")
    ref_min = without_nan("min_value")
    ref_max = without_nan("max_value")
    error = greatest(F.abs(ref_min - lower), F.abs(ref_max - upper))
    allowed_error = (tolerance + 2 / sqrt("n_values")) * (upper - lower)
    fit_status = (
        when(col("n_values") == 0, "no_values")
        .when(col("n_values") < min_values, "few_values")
        .when(~col("converged"), "not_converged")
        .otherwise("ok")
    )
    norm_status = (
        when(lacks_reference_range(), "missing")
        .when(ref_min > ref_max, "inverted")
        .when(fit_status != "ok", "unchecked")
        .when(error > allowed_error, "doubtful")
        .otherwise("confirmed")
    )
    numeric_tests_df = catalog_df.filter(~col("is_qualitative"))
    joined_df = numeric_tests_df.join(fits_df, "an_code", "left").fillna(
        {"n_values": 0}
    )
    status_cols = norm_status.alias("norm_status"), fit_status.alias("fit_status")
    return joined_df.select(
        *fits_df.columns, "min_value", "max_value", *status_cols
    ).drop("converged")


def _fit_lab_test(bins: pa.Table, max_steps: int) -> pa.Table:
    """Fit one test on the linear and log scales, choosing by likelihood of its central values."""
    bins = bins.sort_by("mean")
    values = bins["mean"].to_numpy()
    counts = bins["n"].to_numpy()
    p02, p98 = _weighted_quantiles(values, counts, [0.02, 0.98])
    scale = "linear"
    inverse_transform = np.asarray
    mixture = _fit_mixture(values, counts, max_steps)
    if 0 < p02 < p98:
        is_positive = values > 0
        is_central = (values >= p02) & (values <= p98)
        log_mixture = _fit_mixture(
            np.log(values[is_positive]), counts[is_positive], max_steps
        )
        likelihood_ratio = (
            log_mixture.density[is_central[is_positive]]
            / values[is_central]
            / mixture.density[is_central]
        )
        if counts[is_central] @ np.log(likelihood_ratio) > 0:
            scale = "log"
            inverse_transform = np.exp
            mixture = log_mixture
    lower, median, upper = inverse_transform(
        mixture.mean + Z_SCORE_95 * mixture.std_dev * np.arange(-1, 2)
    )
    test_info = {
        "an_code": bins["an_code"][0].as_py(),
        "n_values": int(counts.sum()),
        "scale": scale,
    }
    bounds = {"lower_bound": lower, "median": median, "upper_bound": upper}
    diagnostics = {
        "healthy_share": mixture.healthy_share,
        "converged": mixture.converged,
    }
    return pa.Table.from_pylist([test_info | bounds | diagnostics])


def _weighted_quantiles(
    values: np.ndarray, counts: np.ndarray, levels: list[float]
) -> np.ndarray:
    return values[np.searchsorted(np.cumsum(counts), np.multiply(levels, counts.sum()))]


def _fit_mixture(values: np.ndarray, counts: np.ndarray, max_steps: int) -> _Mixture:
    """Fit low, healthy and high Gaussian components over a uniform background."""
    p02, p16, median, p84, p98 = _weighted_quantiles(
        values, counts, [0.02, 0.16, 0.5, 0.84, 0.98]
    )
    robust_std = (p84 - p16) / 2 or (p98 - p02) / 4
    if robust_std == 0:
        return _Mixture(
            counts[values == median].sum() / counts.sum(), median, 0.0, counts, True
        )
    scaled_values = np.clip((values - median) / robust_std, -50, 50)
    means = np.array([-3.0, 0.0, 3.0])
    std_devs = np.ones(3)
    mixing_weights = np.array([0.05, 0.89, 0.05])
    background_density = 1e-4
    converged = False
    for _ in range(max_steps):
        z_scores = (scaled_values - means[:, None]) / std_devs[:, None]
        weighted_pdfs = (
            (mixing_weights / std_devs)[:, None]
            * np.exp(-(z_scores**2) / 2)
            / np.sqrt(2 * np.pi)
        )
        density = weighted_pdfs.sum(axis=0) + background_density
        soft_counts = weighted_pdfs / density * counts
        component_sizes = soft_counts.sum(axis=1) + 1e-9
        previous_params = means[1], std_devs[1]
        mixing_weights = component_sizes / counts.sum()
        means = soft_counts @ scaled_values / component_sizes
        if mixing_weights[1] < _MIN_HEALTHY_SHARE:
            mixing_weights *= (1 - _MIN_HEALTHY_SHARE) / (1 - mixing_weights[1])
            mixing_weights[1] = _MIN_HEALTHY_SHARE
        means[0] = min(means[0], means[1] - _ILLNESS_GAP * std_devs[1])
        means[2] = max(means[2], means[1] + _ILLNESS_GAP * std_devs[1])
        std_devs = np.sqrt(
            (soft_counts * (scaled_values - means[:, None]) ** 2).sum(axis=1)
            / component_sizes
        )
        # Ill patients vary at least as much as healthy ones; the floor prevents variance collapse.
        std_devs = np.maximum(std_devs, max(std_devs[1], 0.1))
        if converged := np.allclose(
            previous_params, (means[1], std_devs[1]), rtol=0, atol=5e-4
        ):
            break
    mean = median + robust_std * means[1]
    std_dev = robust_std * std_devs[1]
    return _Mixture(mixing_weights[1], mean, std_dev, density / robust_std, converged)
