"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from panelspark.functions import (
    extrusion_height, magnitude_unit, parse_decimal, parse_period, scale_factor,
    set_property, value_label, zero_fill,
)
from panelspark.plans import geo


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_parse_period_is_strict(spark):
    texts = [" 2007", "2007", "2007.0", "x", "", None, "-12", "+3", "99999999999", "20 07"]
    got = _one(spark, [(t,) for t in texts], "t string", parse_period("t"))
    assert got == [2007, 2007, None, None, None, None, -12, 3, None, None]


def test_parse_decimal_is_strict(spark):
    texts = ["708.5", " 12 ", "", "n/a", None, "NaN", "1e3", ".5", "5.", "1d", "Infinity"]
    got = _one(spark, [(t,) for t in texts], "t string", parse_decimal("t"))
    assert got == [708.5, 12.0, None, None, None, None, 1000.0, 0.5, 5.0, None, None]


def _python_title(s: str) -> str:
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def test_units_scale_labels_heights(spark):
    rows = [(2500.0, 2500.0, "FR"), (1690.5, 2500.0, None), (0.0, 0.0, "CI"), (-4.0, 2500.0, "ML"),
            (3e6, 3e6, "XX")]
    df = spark.createDataFrame(rows, "value double, peak double, iso string")
    u = magnitude_unit("peak")
    out = df.select(u["unit"].alias("unit"), u["divisor"].alias("div"), scale_factor("peak").alias("scale"),
                    "value", "iso").select(
        "unit", "scale",
        value_label("value", "iso", F.lit("Self-harm"), "div", "unit").alias("label"),
        extrusion_height("value", "scale").alias("height")).collect()
    assert out[0].unit == "K" and out[0].scale == pytest.approx(0.08)
    assert out[0].label == "2500 (FR) Self-harm: 3 K" and out[0].height == pytest.approx(4.0)
    assert out[1].label == "1690.5 () Self-harm: 2 K"
    assert out[2].scale is None and out[2].height == 0.1 and out[2].label == "0 (CI) Self-harm: 0 U"
    assert out[3].height == 0.1
    assert out[4].unit == "M" and out[4].label == "3000000 (XX) Self-harm: 3 M"


def test_zero_fill_covers_nan(spark):
    got = _one(spark, [(1.5,), (None,), (float("nan"),)], "v double", zero_fill("v"))
    assert got == [1.5, 0.0, 0.0]


def test_set_property_replaces_existing_key(spark):
    df = spark.createDataFrame([({"NAME": "France", "Self-harm": "1"},)], "p map<string,string>")
    got = df.select(set_property("p", "Self-harm", F.lit("2500")).alias("p")).first().p
    assert got == {"NAME": "France", "Self-harm": "2500"}


def test_feature_name_reconciliation_matches_brute_force(spark, sf001):
    got = {r.feature_id: (r.match, r.entity) for r in geo.feature_name_reconciliation(spark, sf001).collect()}
    import json
    feats = spark.read.parquet(f"{sf001}/boundary_features.parquet").collect()
    entities = sorted(r.Entity for r in spark.read.parquet(f"{sf001}/entity_list.parquet").collect())
    for f in feats:
        name = json.loads(f.feature)["properties"].get("NAME")
        if name in entities:
            want = ("exact", name)
        else:
            titled = [e for e in entities if name is not None and _python_title(e) == _python_title(name)]
            want = ("title_case", min(titled)) if titled else ("none", None)
        assert got[f.feature_id] == want
