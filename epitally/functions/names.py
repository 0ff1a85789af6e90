"""Name normalisation for places, countries and continents.

Raw feeds spell the same country in several ways (case, doubled or trailing
spaces, a comma where the lookup has a space).  Joins and groupings use the
normalised form so that such spellings meet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Province values that mark a country-level row once normalised.
COUNTRY_LEVEL_MARKERS = ("", "nan")


def normalize_name(c: Column | str) -> Column:
    """Commas become spaces, Unicode lower case, white-space runs become one space, trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.lower(F.translate(c, ",", " ")), r"\s+", " "))


def entity_name(province: Column | str, country: Column | str) -> Column:
    """The place a series belongs to: its province, or its country for country-level rows."""
    province = F.col(province) if isinstance(province, str) else province
    p = normalize_name(province)
    return F.when(province.isNull() | p.isin(*COUNTRY_LEVEL_MARKERS),
                  normalize_name(country)).otherwise(p)
