"""Column expressions shared by the jobs. All are native Spark expressions (whole-stage codegen)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four advertising channels of the revenue model, in model order.
REVENUE_CHANNELS = ["search_engine", "social_media", "video", "email"]

# Campaign names that count as sports campaigns.
SPORTS_CAMPAIGNS = [
    "winter_sports", "sports_across_cultures", "world_series", "nba_finals", "uefa",
    "thanksgiving_football", "women_in_sports", "winter_olympics", "stanley_cup", "world_cup",
    "super_bowl", "summer_olympics",
]

# Lead channels that count as digital.
DIGITAL_CHANNELS = ["Digital Not Set", "Social", "Email"]

# The fourteen lead channels as stored.
LEAD_CHANNELS = [
    "Offline Marketing", "Direct/Organic", "Manually Entered", "3rd Party Listing", "Email",
    "(not set)", "Social", "OTT", "Digital Not Set", "Alloy", "Radio", "Spend Form", "Display", "SEM",
]

# Lead channels that never carry cost; they are not model inputs.
NO_COST_LEAD_CHANNELS = ["Direct/Organic", "Manually Entered", "(not set)", "Alloy"]

# The ten paid lead channels (stored name -> feature column), in model order.
PAID_LEAD_CHANNELS = {
    "Offline Marketing": "offline_marketing",
    "3rd Party Listing": "3rd_party_listing",
    "Email": "email",
    "Social": "social",
    "OTT": "ott",
    "Digital Not Set": "digital_not_set",
    "Radio": "radio",
    "Spend Form": "spend_form",
    "Display": "display",
    "SEM": "sem",
}

WINTER_MONTHS = [12, 1, 2]


def season(month: Column) -> Column:
    """12, 1, 2 winter; 3-5 spring; 6-8 summer; 9-11 fall; anything else NULL."""
    return (
        F.when(month.isin(*WINTER_MONTHS), F.lit("winter"))
        .when(month.between(3, 5), F.lit("spring"))
        .when(month.between(6, 8), F.lit("summer"))
        .when(month.between(9, 11), F.lit("fall"))
    )


def winter_adjusted(value: Column, month: Column) -> Column:
    """``value`` times 0.9 in winter months, else ``value``, as double.

    ``value * 9 / 10`` multiplies exactly in integers and rounds once, so the result is the
    double nearest to 0.9 times the value.
    """
    return F.when(month.isin(*WINTER_MONTHS), value * 9 / 10).otherwise(value.cast("double"))


def winter_adjusted_exact(value: Column, month: Column) -> Column:
    """``value`` times 0.9 in winter months as an exact decimal(38,1), for summing.

    Sums of these are exact and so do not depend on how rows are split over tasks; cast the
    sum to double once at the end.
    """
    tenths = value.cast("decimal(37,0)") * F.when(month.isin(*WINTER_MONTHS), F.lit(9)).otherwise(F.lit(10))
    return (tenths / F.lit(10)).cast("decimal(38,1)")


def exact_ratio(numerator: Column, denominator: Column, *, zero_when_divisor_zero: bool = False) -> Column:
    """``numerator / denominator`` as decimal(38,6), rounded half up.

    A zero divisor gives NULL, or 0 (when the numerator is known) with
    ``zero_when_divisor_zero``. NULL on either side gives NULL.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    quotient = (num / den).cast("decimal(38,6)")
    result = F.when(denominator != 0, quotient)
    if zero_when_divisor_zero:
        result = result.when(
            (denominator == 0) & numerator.isNotNull(), F.lit(0).cast("decimal(38,6)")
        )
    return result


def membership_flag(value: Column, members: Iterable[str]) -> Column:
    """1 when ``value`` equals one of ``members`` exactly, else 0 (NULL included)."""
    return F.when(value.isin(*list(members)), F.lit(1)).otherwise(F.lit(0))


def date_from_day_key(day_key: Column) -> Column:
    """Calendar date of a Julian day number (2440588 is 1970-01-01)."""
    return F.date_from_unix_date((day_key - F.lit(2440588)).cast("int"))


def hash32(key: Column) -> Column:
    """Integer in [0, 2^32) from the first 8 hex digits of md5 of ``key``."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")



def seeded_uniform_int(seed: int, purpose: str, low: Column, high: Column, *parts: Column) -> Column:
    """Seeded whole number in ``[low, high]`` (both included) for the row identified by ``parts``.

    The draw depends only on the seed, the purpose and the row key, never on partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *parts)
    width = (high - low + F.lit(1)).cast("bigint")
    return (low + F.pmod(h, width)).cast("int")


def seeded_unit(seed: int, purpose: str, *parts: Column) -> Column:
    """Seeded number in [0, 1) for the row identified by ``parts``."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *parts)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def lookup(value: Column, mapping: Mapping, default: Column | None = None) -> Column:
    """Map ``value`` through a small literal table; unlisted values give ``default``."""
    expr = None
    for key, out in mapping.items():
        lit_out = F.lit(out) if not isinstance(out, Column) else out
        expr = F.when(value == F.lit(key), lit_out) if expr is None else expr.when(value == F.lit(key), lit_out)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def percent_change(new: Column, old: Column) -> Column:
    """``100 * (new - old) / old``; NULL when ``old`` is NULL or 0."""
    return F.when(old != 0, F.lit(100.0) * (new - old) / old)
