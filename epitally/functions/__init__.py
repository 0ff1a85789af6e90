"""Column expressions shared by the sources and operators."""

from epitally.functions.calendar import iso_week_year, month_of, week_label, year_of
from epitally.functions.names import entity_name, normalize_name
from epitally.functions.numbers import lenient_long, signed_digits

__all__ = [
    "entity_name", "iso_week_year", "lenient_long", "month_of", "normalize_name",
    "signed_digits", "week_label", "year_of",
]
