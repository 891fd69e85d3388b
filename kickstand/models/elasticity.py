"""Estimate the elasticity of ride demand to a business lever from all markets' history and a prior."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.sources.scratch import stored

_EPSILON = 1e-12

# Approximate significance threshold, in standard errors, for lever variation and between-market heterogeneity.
_NOISE_MULTIPLIER = 3.0


@dataclass(frozen=True)
class ElasticityPrior:
    """Prior mean, standard deviation and plausible range of an elasticity."""

    value: float
    spread: float
    lowest: float
    highest: float


def with_elasticity(
    markets: DataFrame,
    observations: DataFrame,
    fixed_effect_cols: Sequence[str],
    prior: ElasticityPrior,
) -> DataFrame:
    """Add the elasticity (percent change in rides per percent change in a lever) for each ``market_id``.

    ``observations`` contains ``log_lever``, ``log_rides`` and ``lever_variance``, the sampling variance
    of ``log_lever``. A fixed-effects regression within groups of ``fixed_effect_cols`` gives each
    market's ``measured_elasticity``, which is null only if the lever's variation does not exceed
    sampling noise.

    Every estimate is weighted by its precision, however low. Together they update the prior to a pooled
    mean, and each market's ``elasticity`` is shrunk towards it according to the between-market variance
    (random effects; DerSimonian and Laird, 1986). ``elasticity_error`` is its standard error, and
    ``data_weight`` is the fraction (0 to 1) attributable to the data rather than the prior. The data is
    observational, not experimental, so treat the result as an estimate.
    """
    measured = stored(
        _estimate_market_elasticities(observations, fixed_effect_cols), "elasticities"
    )
    elasticity = F.coalesce("measured_elasticity", F.lit(0.0))
    between_variance = _variance_between_markets(measured)
    precision = F.coalesce("precision", F.lit(0.0))
    weight = precision / (1 + precision * between_variance)
    stats = measured.agg(
        F.sum(weight), F.try_divide(F.sum(weight * elasticity), F.sum(weight))
    ).first()
    data_precision, mean = (stat or 0.0 for stat in stats)
    # Clamp the mean: a value outside the plausible range indicates confounding rather than a stronger effect.
    mean = min(max(mean, prior.lowest), prior.highest)
    pooled_precision = prior.spread**-2 + data_precision
    pooled_mean = (
        prior.spread**-2 * prior.value + data_precision * mean
    ) / pooled_precision

    shrinkage = 1 - weight * between_variance
    posterior_mean = shrinkage * pooled_mean + (1 - shrinkage) * elasticity
    estimates = {
        "data_weight": 1 - shrinkage * prior.spread**-2 / pooled_precision,
        "elasticity": F.least(
            F.greatest(posterior_mean, F.lit(prior.lowest)), F.lit(prior.highest)
        ),
        "elasticity_error": F.sqrt(
            shrinkage * between_variance + shrinkage * shrinkage / pooled_precision
        ),
    }
    return (
        markets.join(measured, "market_id", "left")
        .withColumns(estimates)
        .drop("precision")
    )


def _estimate_market_elasticities(
    observations: DataFrame, fixed_effect_cols: Sequence[str]
) -> DataFrame:
    """Estimate each market's ``measured_elasticity`` and ``precision``, which tends to 0 as evidence weakens."""
    regr_cols = ("log_rides", "log_lever")
    group_dof = F.greatest(F.regr_count(*regr_cols) - 1, F.lit(0))
    group_sums = observations.groupBy("market_id", *fixed_effect_cols).agg(
        F.regr_sxx(*regr_cols).alias("xx"),
        F.regr_sxy(*regr_cols).alias("xy"),
        F.regr_syy(*regr_cols).alias("yy"),
        (F.avg("lever_variance") * group_dof).alias("xx_by_chance"),
        group_dof.alias("freedom"),
    )
    market_sums = group_sums.groupBy("market_id").agg(
        *(F.sum(name).alias(name) for name in group_sums.columns[-5:])
    )
    sxx, sxy, syy, noise_sxx, dof = (F.col(name) for name in market_sums.columns[1:])
    signal_sxx = sxx - noise_sxx
    credibility = signal_sxx**2 / (
        signal_sxx**2 + (_NOISE_MULTIPLIER * noise_sxx) ** 2 * 2 / dof
    )
    residual_ss = F.greatest(syy - sxy * sxy / sxx, F.lit(_EPSILON))
    # The slope follows Student's t-distribution, whose variance diverges at low degrees of freedom.
    precision = (
        (credibility * signal_sxx) ** 2
        / sxx
        * F.greatest(dof - 3, F.lit(0))
        / residual_ss
    )
    return market_sums.filter(signal_sxx > _EPSILON).select(
        "market_id",
        (sxy / signal_sxx).alias("measured_elasticity"),
        precision.alias("precision"),
    )


def _variance_between_markets(measured: DataFrame) -> float:
    """Estimate the between-market variance in elasticity beyond what sampling error explains."""
    elasticity = F.col("measured_elasticity")
    precision = F.col("precision")
    sums = [
        F.sum(term)
        for term in (
            precision,
            precision**2,
            precision * elasticity,
            precision * elasticity**2,
        )
    ]
    count, sum_w, sum_w2, sum_wx, sum_wx2 = (
        measured.filter(precision > 0).agg(F.count("*"), *sums).first()
    )
    if count < 2:
        return 0.0
    excess_heterogeneity = (
        sum_wx2
        - sum_wx**2 / sum_w
        - (count - 1)
        - _NOISE_MULTIPLIER * math.sqrt(2 * (count - 1))
    )
    return max(excess_heterogeneity, 0.0) / max(sum_w - sum_w2 / sum_w, _EPSILON)
