"""Display labels shown on the catalog, revenue and confirmation pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date styles of the pages: card date "Mar 05", detail date "Mar 05 at 06:07 PM",
# report date "Mar 05, 2024" and receipt time "2024-03-05 18:07:00".
DATE_SHORT = "short"
DATE_LONG = "long"
DATE_REPORT = "report"
DATE_RECEIPT = "receipt"
# English month abbreviations of the date labels, January to December.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Words shown for a free ticket on the front page and in the catalog.
FREE_FEATURED = "Free"
FREE_CATALOG = "FREE"

# Role captions of the revenue dashboard.
ROLE_ADMIN = "Admin (7% Cut)"
ROLE_ORG = "Organization (Net Revenue)"

# Receipt payment captions.
PAID = "PAID"
PAY_AT_DOOR = "PAY AT DOOR"


def date_label(ts: Column, style: str) -> Column:
    """A page date label of a zone-less timestamp.

    Built from the timestamp's own fields, so the text does not depend
    on the session time zone (``date_format`` would shift wall-clock
    times that fall into a daylight-saving gap of that zone).
    """
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(ts))
    day, hour, minute = F.dayofmonth(ts), F.hour(ts), F.minute(ts)
    if style == DATE_SHORT:
        return F.format_string("%s %02d", month, day)
    if style == DATE_LONG:
        hour12 = (hour + 11) % 12 + 1
        half = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
        return F.format_string("%s %02d at %02d:%02d %s", month, day, hour12, minute, half)
    if style == DATE_REPORT:
        return F.format_string("%s %02d, %04d", month, day, F.year(ts))
    if style == DATE_RECEIPT:
        return F.format_string(
            "%04d-%02d-%02d %02d:%02d:%02d", F.year(ts), F.month(ts), day, hour, minute, F.second(ts)
        )
    raise ValueError(f"unknown date style {style!r}")


def hour_of(ts: Column) -> Column:
    """A zone-less timestamp truncated to its hour, independent of the session zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def description_or_default(description: Column, title: Column) -> Column:
    """The description, or ``Join us for <title>!`` when null or empty."""
    return F.coalesce(
        F.nullif(description, F.lit("")),
        F.concat(F.lit("Join us for "), title, F.lit("!")),
    )


def payment_label(status: Column) -> Column:
    return F.when(status == "SUCCEEDED", F.lit(PAID)).otherwise(F.lit(PAY_AT_DOOR))


def owner_name(org_name: Column) -> Column:
    """Display name of the account created for a new organization."""
    return F.concat(org_name, F.lit(" Admin"))
