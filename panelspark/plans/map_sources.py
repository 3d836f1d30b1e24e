"""Jobs that check the sources of the map before it is drawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import vocabulary as V
from panelspark.operators import map_sources as M
from panelspark.plans.geo import RECORDS_SQL, current_records, number_sql
from panelspark.plans.sql_parts import decimal_sql, period_sql, quoted, trimmed
from panelspark.session import run_dir
from panelspark.sources.tables import read_annual_causes, read_boundary_features, read_year_documents


def map_source_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every problem of the nested documents and boundary features, one row each.

    Also writes `rejects` (the broken texts with their ids) and `counts` (problems per
    source and kind).
    """
    out = out or run_dir(spark, "map_source_validation")
    documents, features = read_year_documents(spark, root), read_boundary_features(spark, root)
    M.document_problems(documents).union(M.feature_problems(features)).write.parquet(f"{out}/problems")
    problems = spark.read.parquet(f"{out}/problems")
    texts = documents.select(F.lit("year_documents").alias("source"), F.col("doc_id").alias("id"), F.col("body").alias("text")).union(
        features.select(F.lit("boundary_features"), "feature_id", "feature"))
    texts.join(problems.where("problem = 'broken'"), ["source", "id"], "left_semi").write.parquet(f"{out}/rejects")
    problems.groupBy("source", "problem").count().write.parquet(f"{out}/counts")
    return problems


def source_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Where the annual panel and the nested documents disagree, or one of them lacks a value."""
    return M.source_disagreements(read_annual_causes(spark, root), current_records(spark, root))


# ---------------------------------------------------------------- reference SQL

MAP_SOURCE_VALIDATION_SQL = (
    "WITH b AS (SELECT doc_id AS id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS j "
    "FROM year_documents), "
    "p AS (SELECT id, e.key AS period, e.value AS v, json_type(e.value) = 'OBJECT' AND "
    f"regexp_matches({trimmed('e.key')}, '^[+-]?[0-9]+$') AS fine FROM "
    "(SELECT id, unnest(map_entries(json_transform(j, '\"MAP(VARCHAR, JSON)\"'))) AS e FROM b)), "
    "r AS (SELECT id, period, e.key AS entity, e.value AS v, json_type(e.value) AS kind FROM "
    "(SELECT id, period, unnest(map_entries(json_transform(v, '\"MAP(VARCHAR, JSON)\"'))) AS e FROM p WHERE fine)), "
    "m AS (SELECT id, period, entity, e.key AS k, e.value AS v FROM (SELECT id, period, entity, "
    "unnest(map_entries(json_transform(v, '\"MAP(VARCHAR, JSON)\"'))) AS e FROM r WHERE kind = 'OBJECT')), "
    "f AS (SELECT feature_id AS id, json_valid(feature) AND json_type(feature) = 'OBJECT' AS fine, "
    "CASE WHEN json_valid(feature) THEN feature::JSON END AS j FROM boundary_features), "
    "g AS (SELECT id, j ->> '$.properties.NAME' AS entity, j ->> '$.properties.ISO_A2' AS code, "
    "coalesce(json_type(j, '$.geometry'), 'NULL') AS geometry FROM f WHERE fine) "
    "SELECT 'year_documents' AS source, id, NULL AS period, NULL AS entity, 'broken' AS problem FROM b WHERE j IS NULL "
    "UNION ALL SELECT 'year_documents', id, period, NULL, 'bad_period' FROM p WHERE NOT fine "
    "UNION ALL SELECT 'year_documents', id, period, entity, 'bad_record' FROM r WHERE kind NOT IN ('OBJECT', 'NULL') "
    "UNION ALL SELECT 'year_documents', id, period, entity, 'no_code' FROM r WHERE kind = 'OBJECT' AND v ->> '$.Code' IS NULL "
    "UNION ALL SELECT DISTINCT 'year_documents', id, period, entity, 'bad_value' FROM m WHERE k <> 'Code' "
    f"AND json_type(v) <> 'NULL' AND ({decimal_sql(chr(40) + 'v ->> ' + chr(39) + '$' + chr(39) + chr(41))}) IS NULL "
    "UNION ALL SELECT 'boundary_features', id, NULL, NULL, 'broken' FROM f WHERE NOT coalesce(fine, false) "
    "UNION ALL SELECT 'boundary_features', id, NULL, entity, 'no_name' FROM g WHERE entity IS NULL "
    "UNION ALL SELECT 'boundary_features', id, NULL, entity, 'no_code' FROM g WHERE coalesce(code, '-99') = '-99' "
    "UNION ALL SELECT 'boundary_features', id, NULL, entity, 'no_geometry' FROM g WHERE geometry = 'NULL'"
)
SOURCE_DISAGREEMENTS_SQL = (
    RECORDS_SQL + ", a AS (" + " UNION ALL ".join(
        f"SELECT location AS entity, {period_sql('year')} AS year, '{c}' AS measure, {decimal_sql(quoted(c))} AS value "
        "FROM annual_causes" for c in V.CAUSES)
    + "), av AS (SELECT entity, year, measure, list_sort(list(DISTINCT value)) AS annual_values FROM a "
    "WHERE entity IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3), "
    "dv AS (" + " UNION ALL ".join(
        f"SELECT entity, period AS year, '{c}' AS measure, "
        + number_sql(f"map_extract_value(record, '{V.EXPORT_NAME_OF[c]}')") + " AS document_value FROM cur" for c in V.CAUSES)
    + ") SELECT entity, year, measure, coalesce(annual_values, []) AS annual_values, document_value, "
    "CASE WHEN document_value IS NULL THEN 'only_annual' WHEN annual_values IS NULL THEN 'only_document' "
    "ELSE 'different' END AS kind FROM av FULL JOIN (SELECT * FROM dv WHERE document_value IS NOT NULL AND year IS NOT NULL) "
    "USING (entity, year, measure) WHERE annual_values IS DISTINCT FROM [document_value]"
)
