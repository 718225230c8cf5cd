"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (controls, tab, line breaks and blank): what trimming removes.
# A non-breaking space (U+00A0) is not among them and counts as content.
CONTROL_AND_BLANK = "".join(chr(code) for code in range(0x21))


def trim_controls(col: Column | str) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020; keep inner text as is."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_AND_BLANK))


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, or null when nothing is left."""
    return F.nullif(trim_controls(col), F.lit(""))


def is_blank(col: Column | str) -> Column:
    """True when the value is null or empty after trimming."""
    return F.coalesce(trim_controls(col) == F.lit(""), F.lit(True))
