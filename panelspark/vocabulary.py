"""Names and schemas shared by every job.

The 33 causes of death are the measures of the annual panel.  Documents and
exports spell them with capitals, `/`, `-` and spaces; table columns use a
lower-case form with those characters written `_`.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Causes of death as the annual export and the nested documents spell them,
# in the export's column order.
CAUSE_EXPORT_NAMES: tuple[str, ...] = (
    "Executions", "Meningitis", "Alzheimer", "Parkinson",
    "Nutritional_deficiencies", "Malaria", "Drowning", "Interpersonal_violence",
    "Maternal_disorders", "HIV/AIDS", "Drug_use_disorders", "Tuberculosis",
    "Cardiovascular_diseases", "Lower_respiratory_infections",
    "Neonatal_disorders", "Alcohol_use_disorders", "Self-harm",
    "Exposure_to_forces_of_nature", "Diarrheal",
    "Environmental_heat_and_cold_exposure", "Neoplasms",
    "Conflict_and_terrorism", "Diabetes_mellitus", "Chronic_kidney",
    "Poisonings", "Protein-energy_malnutrition", "Terrorism", "Road_injuries",
    "Chronic_respiratory", "Cirrhosis_and_other_chronic liver", "Digestive",
    "Fire_heat_and_hot_substances", "Acute_hepatitis",
)


def column_name_of(export_name: str) -> str:
    """Table column for an export name: lower case, `/`, `-` and space as `_`."""
    return re.sub(r"[/\- ]", "_", export_name.lower())


CAUSES: tuple[str, ...] = tuple(column_name_of(c) for c in CAUSE_EXPORT_NAMES)
EXPORT_NAME_OF: dict[str, str] = dict(zip(CAUSES, CAUSE_EXPORT_NAMES))

# The daily feed rolls up into this one extra measure of the merged panel.
COVID_DEATH = "covid_death"
MEASURES: tuple[str, ...] = CAUSES + (COVID_DEATH,)

ENTITY, CODE, PERIOD = "location", "code", "year"

DAILY_SCHEMA = T.StructType([
    T.StructField("iso_code", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date_", T.DateType()),
    T.StructField("new_cases", T.DoubleType()),
    T.StructField("new_deaths", T.DoubleType()),
    T.StructField("total_deaths", T.DoubleType()),
    T.StructField("population", T.LongType()),
    T.StructField("last_updated", T.TimestampType()),
])

ANNUAL_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (ENTITY, CODE, PERIOD) + CAUSES]
)

PANEL_SCHEMA = T.StructType(
    [T.StructField(ENTITY, T.StringType()), T.StructField(CODE, T.StringType()),
     T.StructField(PERIOD, T.IntegerType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FEATURE_TABLE_SCHEMA = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("feature", T.StringType()),
])

ENTITY_LIST_SCHEMA = T.StructType([T.StructField("Entity", T.StringType())])

AREA_GROUPS_SCHEMA = T.StructType([
    T.StructField("Entity", T.StringType()),
    T.StructField("Code", T.StringType()),
    T.StructField("kind", T.StringType()),
])

MAP_IGNORE_SCHEMA = T.StructType([T.StructField("Entity", T.StringType())])

# First and last year the annual panel and its pickers cover.
FIRST_YEAR, LAST_YEAR = 1990, 2022
# Last year of the training split used by the stationarity and model jobs.
LAST_TRAIN_YEAR = 2017
