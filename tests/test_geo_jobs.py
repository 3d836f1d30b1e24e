"""Document and map-layer jobs against SQL statements, plus sink round trips."""

from __future__ import annotations

import glob
import json
import os

import pytest

from panelspark.plans import geo as J
from tests.oracle import assert_same_rows

CASES = [
    (J.nested_json_scan, J.NESTED_JSON_SCAN_SQL),
    (J.measure_slice, J.MEASURE_SLICE_SQL),
    (J.unmatched_features, J.UNMATCHED_FEATURES_SQL),
    (J.complete_keys, J.COMPLETE_KEYS_SQL),
    (J.feature_enrichment, J.FEATURE_ENRICHMENT_SQL),
    (J.measure_peaks, J.MEASURE_PEAKS_SQL),
    (J.choropleth_layer, J.CHOROPLETH_LAYER_SQL),
    (J.choropleth_all_layers, J.CHOROPLETH_ALL_LAYERS_SQL),
    (J.geojson_scan, J.GEOJSON_SCAN_SQL),
    (J.geojson_sink, J.GEOJSON_SINK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def _collection(path: str) -> dict:
    return json.loads("".join(open(f).read() for f in sorted(glob.glob(os.path.join(path, "part-*")))))


def _collections(path: str) -> dict[str, dict]:
    return {d.split("=", 1)[1]: _collection(d) for d in glob.glob(os.path.join(path, "_shard=*"))}


def test_sink_round_trip_keeps_every_member(spark, sf001, tmp_path):
    out = str(tmp_path / "sink")
    J.geojson_sink(spark, sf001, out=out)
    written = _collections(out)
    source = spark.read.parquet(f"{sf001}/boundary_features.parquet").orderBy("feature_id").collect()
    for layer, coll in written.items():
        assert coll["type"] == "FeatureCollection"
        expected = [json.loads(r.feature) for r in source if r.layer == layer]
        assert coll["features"] == expected
    assert set(written) == {r.layer for r in source}


def test_enrichment_sets_only_the_property(spark, sf001, tmp_path):
    out = str(tmp_path / "enriched")
    rows = {r.feature_id: r for r in J.feature_enrichment(spark, sf001, out=out).collect()}
    coll = _collection(out)
    source = {r.feature_id: json.loads(r.feature)
              for r in spark.read.parquet(f"{sf001}/boundary_features.parquet").collect()}
    assert len(coll["features"]) == len(source)
    by_name = {}
    for f in coll["features"]:
        by_name.setdefault(f["properties"]["NAME"], []).append(f)
    for fid, original in source.items():
        got = [f for f in by_name[original["properties"]["NAME"]] if f["geometry"] == original["geometry"]][0]
        assert got["properties"][J.DEFAULT_MEASURE] == rows[fid].value
        rest = {k: v for k, v in got["properties"].items() if k != J.DEFAULT_MEASURE}
        assert rest == {k: v for k, v in original["properties"].items() if k != J.DEFAULT_MEASURE}
        assert {k: v for k, v in got.items() if k != "properties"} == \
            {k: v for k, v in original.items() if k != "properties"}


def test_flatten_records_matches_sql(spark, sf001):
    assert_same_rows(J.flatten_records(spark, sf001), J.FLATTEN_RECORDS_SQL, sf001)


def test_lookup_by_name_ignores_letter_case(spark, sf001):
    current = J.current_records(spark, sf001, J.DEFAULT_PERIOD)
    some = current.select("entity").orderBy("entity").first().entity
    for typed in (some, some.lower(), some.upper()):
        got = J.lookup_by_name(spark, sf001, name=typed).collect()
        assert [r.entity for r in got] == [some]
