"""Money arithmetic and money text.

Three rules coexist on purpose and must not share a helper:

* report shares multiply an event's summed cents by an exact decimal and
  round half up (gross 150 gives a 7% fee of 11 and a 93% share of 140);
* the fee ledger takes 7% of an order total in binary floating point and
  truncates (150 gives 10);
* prices typed in dollars become cents by a floating-point multiply and
  truncation (``19.99`` gives 1998).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Organizer's share and platform fee of reported revenue.
ORGANIZER_SHARE = Decimal("0.93")
PLATFORM_SHARE = Decimal("0.07")
# Platform fee recorded in the ledger at checkout, as a binary double.
LEDGER_FEE_RATE = 0.07


def report_share(summed_cents: Column, share: Decimal) -> Column:
    """Exact-decimal share of a summed amount, rounded half up, as bigint."""
    exact = F.coalesce(summed_cents, F.lit(0)).cast("decimal(20,0)") * F.lit(share)
    return F.round(exact, 0).cast("bigint")


def ledger_fee(total_cents: Column) -> Column:
    """7% of an order total in double arithmetic, truncated toward zero."""
    return (total_cents.cast("double") * F.lit(LEDGER_FEE_RATE)).try_cast("bigint")


def dollars_to_cents(amount: Column) -> Column:
    """Dollars (double) times 100 in double arithmetic, truncated toward zero."""
    return (amount * F.lit(100.0)).try_cast("bigint")


def money_text(cents: Column) -> Column:
    """``$1,234.50``: dollars with thousands separators and two cent digits."""
    dollars = cents.cast("decimal(22,0)") / F.lit(100)
    return F.concat(F.lit("$"), F.format_number(dollars, 2))


def price_label(cents: Column, free_word: str) -> Column:
    """``free_word`` for zero, money text otherwise; null stays null."""
    return F.when(cents == 0, F.lit(free_word)).otherwise(money_text(cents))
