"""Column expressions: movement labels, exact ratios, text normalisation, months."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue movement labels, in the order their conditions are tested.
NEW, CHURN, INACTIVE, EXPANSION, CONTRACTION, FLAT, OTHER = (
    "New", "Churn", "Inactive", "Expansion", "Contraction", "Flat", "Other")
MOVEMENT_TYPES = (NEW, CHURN, INACTIVE, EXPANSION, CONTRACTION, FLAT, OTHER)

# The five canonical acquisition channels; anything else maps to UNKNOWN_CHANNEL.
CANONICAL_CHANNELS = ("Paid Search", "Outbound", "Referral", "Content", "Partners")
UNKNOWN_CHANNEL = "Unknown"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def movement_type(prev_mrr: Column | str, mrr: Column | str) -> Column:
    """Seven-way revenue movement label; the first condition that holds wins."""
    p, m = col(prev_mrr), col(mrr)
    return (F.when((p == 0) & (m > 0), NEW)
            .when((p > 0) & (m == 0), CHURN)
            .when((p == 0) & (m == 0), INACTIVE)
            .when(m > p, EXPANSION)
            .when((m > 0) & (m < p), CONTRACTION)
            .when((m == p) & (m > 0), FLAT)
            .otherwise(OTHER))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded quotient as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """Exact ``numerator / denominator`` rounded once, half away from zero.

    Both inputs must be whole numbers (money in cents). The quotient is formed
    in 38-digit integer arithmetic, so no intermediate rounding happens:
    ``(2|n|10^k + |d|) div 2|d|`` units of ``10^-k``, signed. Returns
    ``decimal(38, scale)``, or NULL when the divisor is 0 or NULL.
    """
    n = col(numerator).cast("decimal(38,0)")
    d = col(denominator).cast("decimal(38,0)")
    twice_scaled = F.abs(n) * F.lit(2 * 10 ** scale).cast("decimal(38,0)") + F.abs(d)
    divisor = F.abs(d) * 2
    # Integer quotient: the remainder is subtracted first, so the decimal
    # division below is exact.
    units = ((twice_scaled - twice_scaled % divisor) / divisor).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = (signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal(38,{scale})")
    return F.when(d != 0, value)


def normalise_whitespace(text: Column | str) -> Column:
    """Trim Unicode white space and collapse inner runs to one space."""
    collapsed = F.regexp_replace(col(text), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def canonical_channel(raw: Column | str) -> Column:
    """One of the five canonical channel names, or ``Unknown``.

    A raw value matches a channel when, after trimming, collapsing white space
    and ignoring case, it equals the channel's name. Typos stay Unknown.
    """
    lookup = F.create_map(*[F.lit(x) for name in CANONICAL_CHANNELS
                            for x in (name.lower(), name)])
    key = F.lower(normalise_whitespace(raw))
    return F.coalesce(F.try_element_at(lookup, key), F.lit(UNKNOWN_CHANNEL))


def plan_name_key(name: Column | str) -> Column:
    """Plan name trimmed, inner white space collapsed and lower-cased."""
    return F.lower(normalise_whitespace(name))


def months_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both first-of-month)."""
    a, b = col(later), col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def add_months(month: Column | str, n: Column | int) -> Column:
    """Shift a first-of-month date by ``n`` months, staying on day 1."""
    return F.trunc(F.add_months(col(month), n if isinstance(n, Column) else F.lit(n)), "month")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of a month from year and month numbers."""
    return F.make_date(col(year), col(month), F.lit(1))
