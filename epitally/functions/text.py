"""Splitting comma-separated text lines inside Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field preceded by its comma: a quoted field (doubled quotes inside) or a
# run of characters other than a comma.  Matching a comma first means no match
# is empty, so the scan is linear in the line length.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


_QUOTE = "\uffff"


def strip_one_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def unquote(field: Column) -> Column:
    """A quoted field loses its enclosing quotes and a doubled quote becomes one."""
    inner = F.when(field.startswith('"') & field.endswith('"') & (F.length(field) >= 2),
                   field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)
    return F.replace(inner, F.lit('""'), F.lit('"'))


def csv_tokens(line: Column) -> Column:
    """array<string> of the raw fields of one CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def split_csv_line(line: Column) -> Column:
    """array<string> of the fields of one CSV line: cut at commas outside quotes, quotes removed.

    Every second piece between quotes lies inside them.  In the others commas
    become quotes, which no piece holds any more, and the line is cut there.
    An empty piece between two quoted ones is a doubled quote and stands for
    one; until the cut, a character that texts never hold takes its place.
    """
    pieces = F.split(line, '"', -1)
    doubled = lambda piece, i: (piece == "") & (i > 0) & (i < F.size(pieces) - 1)
    marked = F.transform(pieces, lambda piece, i: F.when(i % 2 == 1, piece).when(doubled(piece, i), F.lit(_QUOTE))
                         .otherwise(F.replace(piece, F.lit(","), F.lit('"'))))
    return F.transform(F.split(F.array_join(marked, ""), '"', -1), lambda field: F.replace(field, F.lit(_QUOTE), F.lit('"')))


def split_csv_line_with_nulls(line: Column) -> Column:
    """As ``split_csv_line``, but an unquoted empty field is null and a quoted one is ''."""
    return F.transform(csv_tokens(line), lambda t: F.when(t != "", unquote(t)))
