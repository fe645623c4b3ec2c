"""DuckDB reference SQL for the queries in :mod:`statmirror.plans.steps`."""

from statmirror.plans.inputs_sql import (
    NATIONAL_RECORDS,
    OBSERVATIONS,
    RAW_RECORDS,
    WHITESPACE,
)


def field_text_sql(field_name: str) -> str:
    """Build SQL that extracts a JSON field as text, stripping a trailing ``.0`` from doubles."""
    text_expr = f"item ->> '{field_name}'"
    is_double = f"json_type(item -> '{field_name}') = 'DOUBLE'"
    return f"if({is_double}, regexp_replace({text_expr}, '[.]0$', ''), {text_expr})"


NORMALIZE_COLUMNS = f"""
    SELECT doc_id, position, {field_text_sql("Nation ID")} AS nation_id,
           {field_text_sql("Nation")} AS nation, item ->> 'Year' AS year,
           {field_text_sql("Population")} AS population
    FROM {RAW_RECORDS}"""

FLATTEN_STRUCT = f"""
    SELECT doc_id, position, nation_id AS "Nation ID", nation AS "Nation", year AS "Year",
           population AS "Population"
    FROM ({NORMALIZE_COLUMNS})"""

EXPLODE_RECORDS = f"""
    SELECT doc_id, position,
           to_json(struct_pack("Nation ID", "Nation", "Year", "Population"))::VARCHAR AS record
    FROM ({FLATTEN_STRUCT})"""

CLEAN_TABLE = f"""
    SELECT doc_id, position, trim(nation_id, {WHITESPACE}) AS nation_id,
           trim(nation, {WHITESPACE}) AS nation, trim(year, {WHITESPACE}) AS year,
           trim(population, {WHITESPACE}) AS population
    FROM ({NORMALIZE_COLUMNS})"""

TRIM_STRINGS = f"""
    SELECT trim(series_id, {WHITESPACE}) AS series_id, trim(year, {WHITESPACE}) AS year,
           trim(period, {WHITESPACE}) AS period, trim(value, {WHITESPACE}) AS value,
           trim(footnote_codes, {WHITESPACE}) AS footnote_codes, release_id, released_at
    FROM observations"""

_NUMERIC_TEXT = "regexp_extract(population, '^[-+.0-9eE]+$')"

TO_NUMBER = f"""
    SELECT doc_id, position, try_cast({_NUMERIC_TEXT} AS DOUBLE) AS population FROM ({CLEAN_TABLE})"""

TO_INTEGER = f"""
    SELECT doc_id, position,
           try_cast(trunc(try_cast({_NUMERIC_TEXT} AS DECIMAL(38, 19))) AS BIGINT) AS population
    FROM ({CLEAN_TABLE})"""

PROJECT = f"""
    SELECT series_id, year, period, value::DOUBLE AS value, release_id AS release
    FROM {OBSERVATIONS}"""

FILTER_EQUALS = (
    f"SELECT * FROM ({PROJECT}) WHERE series_id = 'PRS30006032' AND period = 'Q01'"
)

FILTER_BETWEEN = f"SELECT * FROM ({PROJECT}) WHERE year BETWEEN 2013 AND 2018"

DISTINCT_KEYS = f"SELECT DISTINCT series_id, release FROM ({PROJECT})"

GROUP_SUM = f"SELECT series_id, year, sum(value)::DOUBLE AS value FROM {OBSERVATIONS} GROUP BY ALL"

FORMAT_THOUSANDS = f"SELECT *, format('{{:,.2f}}', value) AS text FROM ({GROUP_SUM})"

COLUMN_MEAN = f"SELECT avg(value)::DOUBLE AS mean_value FROM {OBSERVATIONS}"

COLUMN_STDDEV = f"SELECT stddev_samp(value) AS stddev_value FROM {OBSERVATIONS}"

JOIN_ON_KEY = f"""
    SELECT year, series_id, value, population
    FROM ({GROUP_SUM}) JOIN {NATIONAL_RECORDS} USING (year)"""

TOP_PER_GROUP = f"""
    SELECT * FROM ({GROUP_SUM}) QUALIFY row_number() OVER (
        PARTITION BY year ORDER BY value DESC NULLS LAST, series_id NULLS LAST) = 1"""

SORT_ROWS = f"""
    SELECT * FROM ({GROUP_SUM})
    ORDER BY series_id NULLS LAST, value DESC NULLS LAST, year NULLS LAST"""

FIRST_ROWS = f"""
    SELECT * FROM ({GROUP_SUM})
    ORDER BY value DESC NULLS LAST, series_id NULLS LAST, year NULLS LAST LIMIT 20000"""

WRITE_CSV_REPORT = GROUP_SUM

READ_MANIFEST = "SELECT url, root_id, target_key, last_modified FROM sync_state"

DELETE_OBJECTS = """
    SELECT DISTINCT target_key AS object_key, coalesce(locked, false) AS locked,
           if(locked, 'The object is locked', NULL) AS error
    FROM sync_state LEFT JOIN stored_objects o ON o.object_key = target_key"""
