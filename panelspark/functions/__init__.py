"""Column expressions: parsing, cleaning, text normalisation and map arithmetic.

All functions build native Spark `Column` expressions, so they run inside
whole-stage code generation and never cross into Python.
"""

from panelspark.functions.parsing import (
    clean_double,
    is_decimal_text,
    is_integer_text,
    parse_decimal,
    parse_period,
    period_of,
    strip_space,
)
from panelspark.functions.mapping import (
    extrusion_height,
    magnitude_unit,
    scale_factor,
    set_property,
    value_label,
    zero_fill,
)

__all__ = [
    "clean_double", "is_decimal_text", "is_integer_text", "parse_decimal",
    "parse_period", "period_of", "strip_space",
    "extrusion_height", "magnitude_unit", "scale_factor", "set_property",
    "value_label", "zero_fill",
]
