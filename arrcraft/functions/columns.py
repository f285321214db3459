"""Column expressions used across the pipeline. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrcraft.schemas import MONEY, SCORE


def money(c: Column) -> Column:
    """Cast to decimal(18,2); Spark rounds halves away from zero."""
    return c.cast(MONEY)


def score(c: Column) -> Column:
    return c.cast(SCORE)


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def annualize(net: Column, months: Column) -> Column:
    """Net amount per billing period times 12 over the billing interval, to the
    cent with halves away from zero. The integer 12 keeps the arithmetic in
    exact decimals; a zero interval gives NULL instead of an error."""
    return money(F.try_divide(net * F.lit(12), months))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a score with two decimals, halves away
    from zero, for non-negative counts. Exact: the rounding is done once, in
    integer hundredths, so a large denominator cannot round twice."""
    n = numerator.cast("long") * F.lit(20000) + denominator.cast("long")
    d = denominator.cast("long") * F.lit(2)
    hundredths = ((n - F.pmod(n, d)).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")
    return score(hundredths.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)"))


def last_month_end_on_or_before(d: Column) -> Column:
    """The latest month-end that is not after ``d``."""
    return F.when(F.last_day(d) == d, d).otherwise(F.date_sub(F.trunc(d, "month"), 1))


def month_end_indexes_between(lo: Column, hi: Column) -> Column:
    """Array of month indexes (see :func:`month_index`) of the month-ends m
    with lo <= m <= hi; empty when there is none. Plain integers, so the
    generator needs no per-element lambda; :func:`month_end_from_index`
    turns an index back into its month-end."""
    first = month_index(F.last_day(lo))
    last = month_index(last_month_end_on_or_before(hi))
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def month_end_from_index(k: Column) -> Column:
    return F.last_day(F.make_date(F.floor((k - 1) / 12).cast("int"), (F.pmod(k - 1, F.lit(12)) + 1).cast("int"), F.lit(1)))


def cents(amount: Column) -> Column:
    """A money amount as a whole number of cents (exact for decimal(18,2))."""
    return (amount * F.lit(100)).cast("long")


def money_from_cents(c: Column) -> Column:
    """Whole cents back to decimal(18,2), exactly."""
    return money(c.cast("decimal(38,0)") * F.lit(Decimal("0.01")))


def month_index(d: Column) -> Column:
    """Months since year 0; consecutive months differ by one."""
    return F.year(d) * 12 + F.month(d)


def month_ends_up_to(d: Column) -> Column:
    """Number of month-ends on or before ``d``, counted from a fixed origin."""
    return month_index(d) - F.when(F.last_day(d) == d, 0).otherwise(1)


def quarter_end(d: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def year_end(d: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(d, "year"), 11))


def period_end(d: Column, grain: str) -> Column:
    """Last calendar day of the month, quarter or year holding ``d``."""
    if grain == "month":
        return F.last_day(d)
    if grain == "quarter":
        return quarter_end(d)
    if grain == "year":
        return year_end(d)
    raise ValueError(f"unknown time grain {grain!r}; use month, quarter or year")


def entity_key(*parts: Column) -> Column:
    """Parts joined by '|'; NULL when any part is NULL (a NULL is not skipped)."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(p.cast("string"))
    return F.concat(*pieces)
