"""Jobs over the nested documents and the boundary features: slices, layers, scans, sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import vocabulary as V
from panelspark.operators import geo as G
from panelspark.session import materialize, run_dir
from panelspark.sources.documents import latest_records, nested_json_scan as scan_documents
from panelspark.sources.geojson import geojson_scan as scan_features
from panelspark.sources.geojson import geojson_sink as write_collections
from panelspark.sources.geojson import parse_features, with_property
from panelspark.sources.tables import (
    read_boundary_features, read_entity_list, read_map_ignore, read_year_documents,
)

# The map shown by default: maternal deaths in 2007.
DEFAULT_MEASURE = "Maternal_disorders"
DEFAULT_PERIOD = 2007


def current_records(spark: SparkSession, root: str, period: int | None = None) -> DataFrame:
    """(period, entity, record) from the latest document publishing each entity-period."""
    return latest_records(scan_documents(read_year_documents(spark, root), period))


def _slice(spark: SparkSession, root: str, measure: str, period: int) -> DataFrame:
    return G.measure_slice(current_records(spark, root, period), measure)


def _features(spark: SparkSession, root: str) -> DataFrame:
    return parse_features(read_boundary_features(spark, root))


# ---------------------------------------------------------------- documents

def nested_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every (document, period, entity) with its raw record, null records kept."""
    return scan_documents(read_year_documents(spark, root))


def measure_slice(spark: SparkSession, root: str, measure: str = DEFAULT_MEASURE,
                  period: int = DEFAULT_PERIOD) -> DataFrame:
    """One value per entity for one cause and year, missing values as 0."""
    return _slice(spark, root, measure, period)


def lookup_by_name(spark: SparkSession, root: str, name: str = "global total",
                   period: int = DEFAULT_PERIOD) -> DataFrame:
    """The current records of one period for an entity name typed in any letter case."""
    return G.lookup_by_name(current_records(spark, root, period), period, name)


def flatten_records(spark: SparkSession, root: str) -> DataFrame:
    """Current records of every period as a typed wide table, one row per period and entity."""
    return G.flatten_records(current_records(spark, root))


def period_entity_matrix(spark: SparkSession, root: str, measure: str | None = DEFAULT_MEASURE,
                         entities: Sequence[str] | None = None) -> DataFrame:
    """Periods down, entities across; a cell is one measure of the current record.

    With `measure=None` a cell is the whole record (a map).  Named `entities` become
    columns.  Without them, all entities lie in blocks of bounded width: rows of
    (period, block, cells), where `cells` maps the block's entities to their cells.
    """
    cell = F.col("record") if measure is None else G.record_value(F.col("record"), F.lit(measure))
    cells = current_records(spark, root).select("period", "entity", cell.alias("cell"))
    if entities is None:
        return G.matrix_blocks(materialize(cells)).orderBy("period", "block")
    return cells.groupBy("period").pivot("entity", list(entities)).agg(F.first("cell")).orderBy("period")


# ---------------------------------------------------------------- features

def geojson_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per feature with name, code, geometry type, position count and bbox flag.

    Features whose text does not parse are kept with null fields and also
    written to `rejects`, so they are reported rather than dropped.
    """
    out = out or run_dir(spark, "geojson_scan")
    scanned = scan_features(read_boundary_features(spark, root))
    (scanned.where(~F.col("parse_ok")).select("feature_id", "layer", "feature")
     .write.parquet(f"{out}/rejects"))
    return scanned.select("feature_id", "layer", "NAME", "ISO_A2", "geometry_type", "positions", "has_bbox")


def geojson_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one FeatureCollection per layer, features in id order; report counts per layer."""
    out = out or f"{run_dir(spark, 'geojson_sink')}/collections"
    scanned = scan_features(read_boundary_features(spark, root)).where(F.col("parse_ok"))
    write_collections(scanned.withColumn("json", F.to_json("parsed")), out, "layer", "feature_id")
    return (scanned.groupBy("layer")
            .agg(F.count(F.lit(1)).alias("features"), F.sum("positions").cast("long").alias("positions")))


def unmatched_features(spark: SparkSession, root: str, measure: str = DEFAULT_MEASURE,
                       period: int = DEFAULT_PERIOD) -> DataFrame:
    """Feature names that have no data in a cause-year slice."""
    return G.unmatched_names(_features(spark, root), _slice(spark, root, measure, period))


def complete_keys(spark: SparkSession, root: str, measure: str = DEFAULT_MEASURE,
                  period: int = DEFAULT_PERIOD) -> DataFrame:
    """A cause-year slice extended with a 0 for every feature name it lacks."""
    return G.complete_keys(_slice(spark, root, measure, period), _features(spark, root))


def feature_enrichment(spark: SparkSession, root: str, measure: str = DEFAULT_MEASURE,
                       period: int = DEFAULT_PERIOD, out: str | None = None) -> DataFrame:
    """Set one cause-year value as a property on every feature, no exclusions or scaling.

    Writes all features as one FeatureCollection with the property set and
    everything else unchanged; returns (feature_id, NAME, value, matched).
    """
    out = out or f"{run_dir(spark, 'feature_enrichment')}/collection"
    enriched = G.feature_values(_features(spark, root), _slice(spark, root, measure, period))
    enriched = materialize(enriched.select(
        "feature_id", "NAME", "value", "matched", with_property(F.col("parsed"), measure, F.col("value")).alias("json")))
    write_collections(enriched.where("json is not null"), out, None, "feature_id")
    return enriched.select("feature_id", "NAME", "value", "matched")


def measure_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Peak, unit, divisor and scale of every cause-year map slice."""
    mapped = G.map_entities(current_records(spark, root), read_map_ignore(spark, root))
    return G.slice_scale(G.all_measure_slices(mapped), ["measure", "period"])


def choropleth_layer(spark: SparkSession, root: str, measure: str = DEFAULT_MEASURE,
                     period: int = DEFAULT_PERIOD, out: str | None = None) -> DataFrame:
    """Map-ready features of one cause and year: value, match flag, unit, label, height.

    Aggregates without a code and ignored names leave the slice; the peak of
    what remains sets the unit and scale, attached to every feature as a
    one-row scalar subquery.  Polar features are not drawn.  Writes the
    layer as GeoJSON with the cause set as a property.
    """
    out = out or f"{run_dir(spark, 'choropleth_layer')}/layer"
    mapped = G.map_entities(current_records(spark, root, period), read_map_ignore(spark, root))
    values = G.measure_slice(mapped, measure)
    scale = G.slice_scale(values)
    shown = G.feature_values(G.shown_features(_features(spark, root)), values)
    peak = scale.select(F.struct("peak", "unit", "divisor", "scale")).scalar()
    layer = (shown.select("*", peak.alias("_s")).select("*", "_s.*").drop("_s")
             .where(F.col("peak").isNotNull()))
    layer = materialize(layer.select("*", *G.layer_columns(F.lit(measure))).withColumn(
        "json", with_property(F.col("parsed"), measure, F.col("value"))).drop("parsed"))
    write_collections(layer.where("json is not null"), out, None, "feature_id")
    return layer.select("feature_id", "NAME", "ISO_A2", "value", "matched", "unit", "label", "height")


def choropleth_all_layers(spark: SparkSession, root: str) -> DataFrame:
    """The map layer of every cause and every document period at once.

    The layer list (causes times periods, bounded by the calendar) is
    gathered into one array by a scalar subquery and exploded per feature;
    values arrive by an equi-join on (measure, period, name).
    """
    # Both the peaks and the values read the current records: parse the bodies once.
    mapped = materialize(G.map_entities(current_records(spark, root), read_map_ignore(spark, root)))
    values = G.all_measure_slices(mapped)
    scales = G.slice_scale(values, ["measure", "period"])
    layer_list = scales.select(F.collect_list(F.struct("measure", "period", "peak", "unit", "divisor", "scale")))
    features = G.shown_features(_features(spark, root)).select("feature_id", "NAME", "ISO_A2")
    per_layer = (features.select("*", F.explode(layer_list.scalar()).alias("_l"))
                 .select("feature_id", "NAME", "ISO_A2", "_l.*"))
    joined = G.feature_values(per_layer, values.select("measure", "period", "entity", "value"),
                              ["measure", "period"])
    return joined.select("measure", "period", "feature_id", "NAME", "ISO_A2", "value", "matched", "unit",
                         *G.layer_columns(F.col("measure")))


def feature_name_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each feature name matched to a listed entity exactly, by title case, or not at all."""
    return G.reconcile_names(_features(spark, root), read_entity_list(spark, root))


# ---------------------------------------------------------------- reference SQL

def number_sql(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN CAST({t} AS DOUBLE) END")


def _value(measure_sql: str) -> str:
    return f"COALESCE({number_sql(f'map_extract_value(record, {measure_sql})')}, 0)"


RECORDS_SQL = (
    "WITH y AS (SELECT doc_id, published_at, unnest(map_entries(json_transform(body, "
    "'\"MAP(VARCHAR, MAP(VARCHAR, MAP(VARCHAR, VARCHAR)))\"'))) AS e FROM year_documents), "
    "r AS (SELECT doc_id, published_at, TRY_CAST(e.key AS INTEGER) AS period, "
    "unnest(map_entries(e.value)) AS x FROM y), "
    "recs AS (SELECT doc_id, published_at, period, x.key AS entity, x.value AS record FROM r), "
    "cur AS (SELECT period, entity, record FROM (SELECT *, row_number() OVER (PARTITION BY period, entity "
    "ORDER BY published_at DESC, doc_id DESC) AS rn FROM recs) WHERE rn = 1), "
    "mapped AS (SELECT * FROM cur WHERE (record IS NULL OR map_extract_value(record, 'Code') IS NOT NULL) "
    "AND entity NOT IN (SELECT Entity FROM map_ignore)), "
    "feats AS (SELECT feature_id, layer, feature, json_extract_string(feature, '$.properties.NAME') AS NAME, "
    "json_extract_string(feature, '$.properties.ISO_A2') AS ISO_A2 FROM boundary_features) "
)
_SLICE = (f"slice AS (SELECT entity, {_value(repr(DEFAULT_MEASURE))} AS value FROM cur "
          f"WHERE period = {DEFAULT_PERIOD}) ")
NESTED_JSON_SCAN_SQL = RECORDS_SQL + "SELECT doc_id, published_at, period, entity, record FROM recs"
MEASURE_SLICE_SQL = RECORDS_SQL + ", " + _SLICE + "SELECT entity, value FROM slice"
UNMATCHED_FEATURES_SQL = (RECORDS_SQL + ", " + _SLICE + "SELECT DISTINCT NAME FROM feats f "
                          "WHERE NOT EXISTS (SELECT 1 FROM slice s WHERE s.entity = f.NAME)")
COMPLETE_KEYS_SQL = (RECORDS_SQL + ", " + _SLICE + "SELECT entity, value FROM slice UNION ALL "
                     "SELECT DISTINCT NAME, 0.0 FROM feats f WHERE NOT EXISTS "
                     "(SELECT 1 FROM slice s WHERE s.entity = f.NAME)")
FEATURE_ENRICHMENT_SQL = (RECORDS_SQL + ", " + _SLICE + "SELECT f.feature_id, f.NAME, COALESCE(s.value, 0) AS value, "
                          "s.entity IS NOT NULL AS matched FROM feats f LEFT JOIN slice s ON s.entity = f.NAME")
_CAUSES = "SELECT unnest([" + ", ".join("'" + c + "'" for c in V.CAUSE_EXPORT_NAMES) + "]) AS measure"
_SCALES = (
    f"m AS ({_CAUSES}), vals AS (SELECT m.measure, c.period, c.entity, {_value('m.measure')} AS value "
    "FROM mapped c, m), "
    "sc AS (SELECT measure, period, max(value) AS peak FROM vals GROUP BY 1, 2), "
    "scales AS (SELECT measure, period, peak, "
    "CASE WHEN abs(peak) >= 1e6 THEN 'M' WHEN abs(peak) >= 1e3 THEN 'K' ELSE 'U' END AS unit, "
    "CASE WHEN abs(peak) >= 1e6 THEN 1e6 WHEN abs(peak) >= 1e3 THEN 1e3 ELSE 1.0 END AS divisor, "
    "CASE WHEN peak <> 0 THEN 200.0 / peak END AS scale FROM sc) "
)
MEASURE_PEAKS_SQL = RECORDS_SQL + ", " + _SCALES + "SELECT measure, period, peak, unit, divisor, scale FROM scales"
_LABEL = (
    "CASE WHEN value = floor(value) THEN CAST(CAST(value AS BIGINT) AS VARCHAR) ELSE CAST(value AS VARCHAR) END"
    " || ' (' || COALESCE(ISO_A2, '') || ') ' || measure || ': ' || "
    "CAST(CAST(floor(value / divisor + 0.5) AS BIGINT) AS VARCHAR) || ' ' || unit"
)
_HEIGHT = "CASE WHEN scale IS NULL OR value < 0 THEN 0.1 ELSE greatest(0.1, sqrt(value) * scale) END"
CHOROPLETH_ALL_LAYERS_SQL = (
    RECORDS_SQL + ", " + _SCALES
    + ", j AS (SELECT s.measure, s.period, f.feature_id, f.NAME, f.ISO_A2, COALESCE(v.value, 0) AS value, "
    "v.entity IS NOT NULL AS matched, s.unit, s.divisor, s.scale FROM feats f CROSS JOIN scales s "
    "LEFT JOIN vals v ON v.measure = s.measure AND v.period = s.period AND v.entity = f.NAME "
    "WHERE f.ISO_A2 IS DISTINCT FROM 'AQ') "
    f"SELECT measure, period, feature_id, NAME, ISO_A2, value, matched, unit, {_LABEL} AS label, "
    f"{_HEIGHT} AS height FROM j"
)
CHOROPLETH_LAYER_SQL = (
    "SELECT feature_id, NAME, ISO_A2, value, matched, unit, label, height FROM ("
    + CHOROPLETH_ALL_LAYERS_SQL + f") WHERE measure = '{DEFAULT_MEASURE}' AND period = {DEFAULT_PERIOD}"
)
POSITIONS_SQL = "len(regexp_extract_all(CAST(json_extract(feature, '$.geometry') AS VARCHAR), '\\[\\s*[-+0-9.]'))"
GEOJSON_SCAN_SQL = (
    "SELECT feature_id, layer, json_extract_string(feature, '$.properties.NAME') AS NAME, "
    "json_extract_string(feature, '$.properties.ISO_A2') AS ISO_A2, "
    "json_extract_string(feature, '$.geometry.type') AS geometry_type, "
    f"COALESCE({POSITIONS_SQL}, 0) AS positions, "
    "COALESCE(json_extract(feature, '$.bbox') IS NOT NULL AND json_type(json_extract(feature, '$.bbox')) <> 'NULL', false) AS has_bbox "
    "FROM boundary_features"
)
FLATTEN_RECORDS_SQL = (
    RECORDS_SQL + "SELECT period, entity, map_extract_value(record, 'Code') AS code, "
    + ", ".join(f"{number_sql(f'map_extract_value(record, {chr(39)}{m}{chr(39)})')} AS {V.column_name_of(m)}"
                for m in V.CAUSE_EXPORT_NAMES)
    + " FROM cur"
)
GEOJSON_SINK_SQL = (f"SELECT layer, COUNT(*) AS features, SUM(COALESCE({POSITIONS_SQL}, 0)) AS positions "
                    "FROM boundary_features GROUP BY layer")
