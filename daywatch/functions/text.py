"""Canonical text forms used to expose spelling variants.

The checks themselves compare text exactly; these forms are only used by the
profiles that show which spellings would collapse together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (includes the ideographic space used in CJK text).
_WS = r"(?U)\s"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def canonical_state(col: Column) -> Column:
    """Availability value lower-cased with outer white space removed ('Void ' -> 'void')."""
    return F.lower(strip_ws(col))


def canonical_term(col: Column) -> Column:
    """Search term lower-cased, outer white space removed, inner runs of white space made one space."""
    return F.lower(F.regexp_replace(strip_ws(col), rf"{_WS}+", " "))
