"""Country labels as the panel sees them.

The four labels below are folded into one territory so the panel joins
datasets that use the World Bank convention.  After folding, placeholders
(labels starting with ``-``), sub-national regions (starting with ``Region``)
and ``undetermined`` are left out.  Both rules compare text exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw labels that become the combined territory label, and that label.
COMBINED_SOURCES = ["West Bank", "Region: Gaza", "Region: West Bank", "Palestinian"]
COMBINED_LABEL = "West Bank and Gaza"

# Prefixes and exact label that keep a country out of the panel.
EXCLUDED_PREFIXES = ["-", "Region"]
EXCLUDED_LABEL = "undetermined"


def recode_country(country: Column) -> Column:
    """Fold the combined territory's labels; any other value, null included, passes."""
    return F.when(country.isin(COMBINED_SOURCES), F.lit(COMBINED_LABEL)).otherwise(country)


def is_excluded(country: Column) -> Column:
    """True for labels the panel leaves out; false (never null) otherwise."""
    hit = country.startswith(EXCLUDED_PREFIXES[0])
    for prefix in EXCLUDED_PREFIXES[1:]:
        hit = hit | country.startswith(prefix)
    hit = hit | (country == F.lit(EXCLUDED_LABEL))
    return F.coalesce(hit, F.lit(False))
