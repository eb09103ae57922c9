"""Column expressions shared by the operators; all are JVM-side built-ins."""

from retailhouse.functions.columns import (
    capitalize_first,
    date_parts,
    rows_differ,
    strip_spaces,
    strip_white_space,
    ts_literal,
    utc_day,
)

__all__ = ["capitalize_first", "date_parts", "rows_differ", "strip_spaces", "strip_white_space",
           "ts_literal", "utc_day"]
