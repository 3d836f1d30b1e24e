"""SQL fragments shared by the reference statements of the jobs (DuckDB dialect)."""

from panelspark import vocabulary as V


def trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def period_sql(col: str) -> str:
    """Trimmed integer text as INTEGER, else NULL."""
    return (f"CASE WHEN regexp_matches({trimmed(col)}, '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST({trimmed(col)} AS INTEGER) END")


def decimal_sql(col: str) -> str:
    """Trimmed decimal text as DOUBLE, else NULL."""
    return (f"CASE WHEN regexp_matches({trimmed(col)}, "
            f"'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN CAST({trimmed(col)} AS DOUBLE) END")


def name_form_sql(col: str) -> str:
    """Normal form of a name: composed Unicode, single inner spaces, lower case."""
    return f"lower(regexp_replace({trimmed(f'nfc_normalize({col})')}, '\\s+', ' ', 'g'))"


def quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


CAUSE_LIST = ", ".join(quoted(c) for c in V.CAUSES)
MEASURE_LIST = ", ".join(quoted(m) for m in V.MEASURES)

# The annual rows typed, with covid_death null.
ANNUAL_CAST_SQL = (
    "SELECT location, code, " + period_sql("year") + " AS year, "
    + ", ".join(f"{decimal_sql(quoted(c))} AS {quoted(c)}" for c in V.CAUSES)
    + ", CAST(NULL AS DOUBLE) AS covid_death FROM annual_causes"
)

# The daily feed rolled up per (year, location), causes null.
DAILY_ROLLUP_SQL = (
    "SELECT location, CAST(NULL AS VARCHAR) AS code, CAST(year(date_) AS INTEGER) AS year, "
    + ", ".join(f"CAST(NULL AS DOUBLE) AS {quoted(c)}" for c in V.CAUSES)
    + ", SUM(CASE WHEN isnan(new_deaths) THEN NULL ELSE new_deaths END) AS covid_death "
    "FROM daily_reports GROUP BY location, CAST(year(date_) AS INTEGER)"
)

# Common table expressions `annual`, `daily` and `panel` (their bag union).
PANEL_CTE = (
    f"WITH annual AS ({ANNUAL_CAST_SQL}), daily AS ({DAILY_ROLLUP_SQL}), "
    "panel AS (SELECT * FROM annual UNION ALL SELECT * FROM daily) "
)


def sums(zero: bool) -> str:
    if zero:
        return ", ".join(f"COALESCE(SUM({quoted(m)}), 0) AS {quoted(m)}" for m in V.MEASURES)
    return ", ".join(f"SUM({quoted(m)}) AS {quoted(m)}" for m in V.MEASURES)


def unpivot_sql(source: str, ids: str, value_expr: str = "value") -> str:
    """One SELECT per measure, stacked: (ids..., measure, value)."""
    return " UNION ALL ".join(
        f"SELECT {ids}, '{m}' AS measure, {value_expr.replace('value', quoted(m))} AS value FROM {source}"
        for m in V.MEASURES
    )
