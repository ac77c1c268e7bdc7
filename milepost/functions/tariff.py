"""Congestion toll expressions over a segment's ``nov`` (vehicle count) and ``lav`` (velocity)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.rules import STANDARD, Rules

VELOCITY_DECIMALS = 6
_FLOAT_NOISE_DECIMALS = 11


def round_velocity(mean_speed: Column | str) -> Column:
    """Round an average velocity for output and for comparison with the tariff's threshold.

    The low-order bits of a floating-point sum depend on partitioning. Rounding away that noise
    first makes half-way values round deterministically across runs.
    """
    return F.round(F.round(mean_speed, _FLOAT_NOISE_DECIMALS), VELOCITY_DECIMALS)


def is_slow(rules: Rules = STANDARD) -> Column:
    """Return whether the average velocity is below the tariff's threshold."""
    return F.col("lav") < rules.lav_limit


def is_congested(rules: Rules = STANDARD) -> Column:
    """Return whether the segment exceeds the vehicle count threshold and traffic is slow."""
    return (F.col("nov") > rules.nov_limit) & is_slow(rules)


def base_toll(rules: Rules = STANDARD) -> Column:
    """Return the toll before waivers: quadratic in the vehicle count above the threshold."""
    excess = F.col("nov").cast("long") - rules.nov_limit
    return F.when(is_congested(rules), rules.toll_factor * excess * excess).otherwise(0)


def toll(rules: Rules = STANDARD) -> Column:
    """Return the quoted toll, which is waived where ``in_zone`` marks an accident zone."""
    return F.when(F.col("in_zone"), 0).otherwise(base_toll(rules))
