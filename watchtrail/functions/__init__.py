"""Column expressions shared by the jobs: country recoding, dates and key checks."""

from watchtrail.functions.countries import (
    COMBINED_LABEL,
    COMBINED_SOURCES,
    is_excluded,
    recode_country,
)
from watchtrail.functions.dates import (
    is_month_end,
    next_month_end,
    period_labels,
    removal_on_absence,
    yrmon,
    yrqtr,
)
from watchtrail.functions.keys import kept_rows

__all__ = [
    "COMBINED_LABEL",
    "COMBINED_SOURCES",
    "is_excluded",
    "is_month_end",
    "kept_rows",
    "next_month_end",
    "period_labels",
    "recode_country",
    "removal_on_absence",
    "yrmon",
    "yrqtr",
]
