"""Rule-based checks that split a table into clean rows and quarantined rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark import vocabulary as V
from panelspark.functions.parsing import is_decimal_text, parse_period, strip_space
from panelspark.operators.daily import failed_rules

# Validation rules of the annual text panel, in report order.
ANNUAL_RULES = ("bad_year", "null_location", "bad_value")


def annual_rule_checks() -> list[tuple[str, Column]]:
    """(rule, failing-condition) pairs.  Empty and null cause cells are missing, not bad."""
    bad_value = F.lit(False)
    for c in V.CAUSES:
        cell = F.col(c)
        bad_value = bad_value | (cell.isNotNull() & (strip_space(cell) != "") & ~is_decimal_text(cell))
    return [
        ("bad_year", parse_period(V.PERIOD).isNull()),
        ("null_location", F.col(V.ENTITY).isNull()),
        ("bad_value", bad_value),
    ]


def validate_annual(annual_text: DataFrame) -> DataFrame:
    """Every annual row with `reasons`, the rules it fails (empty when clean)."""
    return annual_text.withColumn("reasons", failed_rules(annual_rule_checks()))


def rule_counts(checked: DataFrame) -> DataFrame:
    """Failing rows per rule: (rule, rows)."""
    return (checked.select(F.explode("reasons").alias("rule"))
            .groupBy("rule").agg(F.count(F.lit(1)).alias("rows")))
