"""DuckDB reference SQL for the queries in :mod:`statmirror.plans.series_files`."""

from statmirror.plans.inputs_sql import (
    CURRENT_VALUES,
    FILE_ROWS,
    FILES,
    LATEST_FILE_ROWS,
    LINES,
    WHITESPACE,
    best_year,
    parse_value_sql,
)

READ_SERIES_FILES = f"""
    SELECT file_id, line_no, series_id, year, period, value::DOUBLE AS value, footnote_codes
    FROM {FILE_ROWS}"""

INFER_SERIES_SCHEMAS = f"""
    WITH headers AS (
        SELECT file_id, generate_subscripts(header, 1)::INTEGER AS position,
               unnest(header) AS raw_name, unnest(names) AS name
        FROM {FILES} WHERE content <> ''),
    cells AS (
        SELECT file_id, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell
        FROM {LINES} WHERE len(cells) <= len(names)),
    types AS (
        SELECT file_id, position,
               CASE WHEN bool_or({parse_value_sql("cell")} IS NULL) THEN 'string'
                    WHEN bool_or(contains(cell, '.')) THEN 'double' ELSE 'bigint' END AS inferred
        FROM cells WHERE trim(cell, {WHITESPACE}) <> '' GROUP BY ALL)
    SELECT headers.*, coalesce(inferred, 'string') AS data_type,
           count(*) OVER (PARTITION BY file_id, name) > 1 AS clashes
    FROM headers LEFT JOIN types USING (file_id, position)"""

VALIDATE_SERIES_FILES = f"""
    WITH loaded AS (
        SELECT *, series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AS keyed
        FROM {FILE_ROWS}),
    overlong AS (
        SELECT file_id, count(*) AS n FROM {LINES} WHERE len(cells) > len(names) GROUP BY ALL),
    verdicts AS (SELECT file_id, verdict FROM {FILES}),
    counts AS (
        SELECT file_id, count(line_no) AS loaded_rows, coalesce(max(n), 0) AS overlong_lines,
               count(*) FILTER (is_short) AS short_rows, count(*) FILTER (NOT keyed) AS bad_keys,
               count(line_no) - count(value_text) AS missing_values,
               count(value_text) - count(value) AS malformed_values,
               count(*) FILTER (keyed) - count(DISTINCT (series_id, year, period)) FILTER (keyed)
                   AS repeated_keys
        FROM verdicts LEFT JOIN loaded USING (file_id) LEFT JOIN overlong USING (file_id)
        WHERE verdict = 'ok' GROUP BY file_id)
    SELECT * FROM verdicts LEFT JOIN counts USING (file_id)"""

_MERGED = f"""(
    SELECT series_id, year, period, if(s.file_id IS NULL, t.value, s.value) AS value,
           t.value AS previous_value,
           CASE WHEN s.file_id IS NULL THEN 'kept' WHEN t.period IS NULL THEN 'inserted'
                WHEN s.value IS DISTINCT FROM t.value THEN 'updated' ELSE 'unchanged' END AS action
    FROM {CURRENT_VALUES} t FULL JOIN {LATEST_FILE_ROWS} s USING (series_id, year, period))"""

UPSERT_OBSERVATIONS = f"""
    SELECT * REPLACE (value::DOUBLE AS value, previous_value::DOUBLE AS previous_value)
    FROM {_MERGED}"""

BEST_YEAR_CHANGES = f"""
    WITH merged AS {_MERGED},
    earlier AS (
        SELECT series_id, year, previous_value AS value FROM merged WHERE action <> 'inserted')
    SELECT series_id, o.year AS old_year, o.value AS old_value, n.year AS new_year,
           n.value AS new_value
    FROM ({best_year("merged")}) n LEFT JOIN ({best_year("earlier")}) o USING (series_id)
    WHERE o.year IS DISTINCT FROM n.year OR o.value IS DISTINCT FROM n.value"""
