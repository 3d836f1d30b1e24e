"""Map-layer arithmetic: zero filling, display units, labels and heights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_fill(c: Column | str) -> Column:
    """Null and NaN become 0."""
    c = _col(c)
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def magnitude_unit(peak: Column | str) -> Column:
    """Display unit of a slice from its peak: struct(unit, divisor).

    `M` and 1e6 from a million, `K` and 1e3 from a thousand, else `U` and 1,
    judged on the absolute value so a negative peak does not pick `M`.
    """
    a = F.abs(_col(peak))
    unit = F.when(a >= 1e6, F.lit("M")).when(a >= 1e3, F.lit("K")).otherwise(F.lit("U"))
    divisor = F.when(a >= 1e6, F.lit(1e6)).when(a >= 1e3, F.lit(1e3)).otherwise(F.lit(1.0))
    return F.struct(unit.alias("unit"), divisor.alias("divisor"))


def scale_factor(peak: Column | str, span: float = 200.0) -> Column:
    """Height scale `span / peak`; null for a zero peak."""
    p = _col(peak)
    return F.when(p != 0, F.lit(float(span)) / p)


def value_label(value: Column | str, code: Column | str, measure: Column | str,
                divisor: Column | str, unit: Column | str) -> Column:
    """Label `{value} ({code}) {measure}: {rounded} {unit}`.

    The value is printed without a trailing `.0`; a missing code prints as
    empty; the rounded figure is floor(value / divisor + 0.5), halves upward.
    """
    v = _col(value)
    fraction = F.regexp_replace(v.try_cast("decimal(38,9)").cast("string"), r"\.?0+$", "")
    shown = F.when(v == F.floor(v), F.floor(v).cast("long").cast("string")).otherwise(
        F.coalesce(fraction, v.cast("string")))
    rounded = F.floor(v / _col(divisor) + F.lit(0.5)).cast("long").cast("string")
    return F.concat(
        shown, F.lit(" ("), F.coalesce(_col(code), F.lit("")), F.lit(") "),
        _col(measure), F.lit(": "), rounded, F.lit(" "), _col(unit),
    )


def extrusion_height(value: Column | str, scale: Column | str, floor_height: float = 0.1) -> Column:
    """Bar height `max(0.1, sqrt(value) * scale)`; 0.1 for a null scale or negative value."""
    v, s = _col(value), _col(scale)
    return (
        F.when(s.isNull() | (v < 0) | v.isNull(), F.lit(floor_height))
        .otherwise(F.greatest(F.lit(floor_height), F.sqrt(v) * s))
    )


def set_property(props: Column | str, key: Column | str, value: Column) -> Column:
    """Insert or replace one key of a map column."""
    k = F.lit(key) if isinstance(key, str) else key
    kept = F.map_filter(_col(props), lambda mk, mv: mk != k)
    return F.map_concat(kept, F.create_map(k, value))
