"""DuckDB reference SQL for the queries in :mod:`statmirror.plans.reports`."""

from statmirror.plans.inputs_sql import (
    CURRENT_VALUES,
    FILE_ROWS,
    LINES,
    NATIONAL_RECORDS,
    OBSERVATIONS,
    PERIOD_VALUES,
    RAW_RECORDS,
    RECORDS,
    WHITESPACE,
    best_year,
)

RUN_REPORTS = f"""
    WITH series AS (SELECT * FROM {FILE_ROWS} WHERE is_current), records AS {NATIONAL_RECORDS}
    SELECT 'series_population' AS report, series_id, year, period, value::DOUBLE AS value,
           population
    FROM series JOIN records USING (year) WHERE series_id = 'PRS30006032' AND period = 'Q01'
    UNION ALL BY NAME
    SELECT 'best_year' AS report, * FROM ({best_year("series")})
    UNION ALL BY NAME
    SELECT 'population_stats' AS report, avg(population) AS mean_population,
           stddev_samp(population) AS stddev_population
    FROM records WHERE year BETWEEN 2013 AND 2018"""

EXPORT_JOINED_REPORT = f"""
    SELECT series_id, year, period, value::DOUBLE AS value, footnote_codes, release_id, nation_id,
           nation, population
    FROM {OBSERVATIONS} JOIN {NATIONAL_RECORDS} USING (year)"""

SERIES_WITH_POPULATION = f"""
    SELECT series_id, year, period, value, population FROM ({EXPORT_JOINED_REPORT})
    WHERE series_id = 'PRS30006032' AND period = 'Q01'"""

POPULATION_JOIN_COVERAGE = f"""
    WITH counts AS (
        SELECT coalesce(o.year, p.year) AS year, coalesce(o.n, 0) AS observation_rows,
               coalesce(p.n, 0) AS population_records
        FROM (SELECT year, count(*) AS n FROM {OBSERVATIONS} GROUP BY ALL) o
        FULL JOIN (SELECT year, count(*) AS n FROM {NATIONAL_RECORDS} GROUP BY ALL) p
            ON o.year IS NOT DISTINCT FROM p.year)
    SELECT *, if(year IS NULL, 0, observation_rows * population_records) AS joined_rows,
           CASE WHEN year IS NULL THEN 'no_year' WHEN population_records = 0 THEN 'no_population'
                WHEN observation_rows = 0 THEN 'no_series'
                WHEN population_records > 1 THEN 'multiplied' ELSE 'matched' END AS status
    FROM counts"""

_YEARLY_POPULATION = f"""(
    SELECT year, max(population) AS population FROM {NATIONAL_RECORDS}
    WHERE population > 0 GROUP BY ALL)"""

BEST_YEAR_PER_CAPITA = f"""
    SELECT series_id, year, exact::DOUBLE AS total, population,
           (exact * 1000000)::DOUBLE / population AS per_million
    FROM (SELECT series_id, year, sum(value) AS exact FROM {PERIOD_VALUES} GROUP BY ALL)
    JOIN {_YEARLY_POPULATION} USING (year)
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY per_million DESC, year) = 1"""

QUARTERLY_WIDE_REPORT = f"""
    SELECT series_id, year,
           (max(value) FILTER (period = 'Q01'))::DOUBLE AS q1,
           (max(value) FILTER (period = 'Q02'))::DOUBLE AS q2,
           (max(value) FILTER (period = 'Q03'))::DOUBLE AS q3,
           (max(value) FILTER (period = 'Q04'))::DOUBLE AS q4,
           (max(value) FILTER (period = 'Q05'))::DOUBLE AS annual_average, population
    FROM {CURRENT_VALUES} LEFT JOIN {_YEARLY_POPULATION} USING (year)
    WHERE regexp_full_match(period, 'Q0[1-5]') GROUP BY ALL"""

SERIES_POPULATION_CORRELATION = f"""
    SELECT series_id, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
           CASE WHEN min(value) < max(value) AND min(population) < max(population)
                THEN corr(value, population) END AS correlation
    FROM {PERIOD_VALUES} JOIN {_YEARLY_POPULATION} USING (year)
    WHERE period = 'Q01' GROUP BY ALL HAVING count(*) >= 3"""


def _key_value_sql(key_expr: str, value_expr: str) -> str:
    normalized_key = f"replace(lower(trim({key_expr}, {WHITESPACE})), ' ', '_')"
    return f"{normalized_key} || '=' || nullif(trim({value_expr}, {WHITESPACE}), '')"


JOIN_ALL_COLUMNS = f"""
    SELECT file_id, line_no, position, series_id, year, period, value::DOUBLE AS value, population,
           list_sort(list_filter(cell_entries, lambda e: e IS NOT NULL)) AS other_cells,
           list_sort(list_filter(member_entries, lambda e: e IS NOT NULL)) AS other_members
    FROM (SELECT * FROM {FILE_ROWS} WHERE is_current)
    JOIN (
        SELECT file_id, line_no, [
            {_key_value_sql("name", "cells[list_position(names, name)]")}
            FOR name IN names IF name NOT IN ('series_id', 'year', 'period', 'value')
        ] AS cell_entries
        FROM {LINES}) USING (file_id, line_no)
    JOIN (
        SELECT doc_id, position, year, population FROM {RECORDS}
        WHERE is_current AND object_key = 'data/population/national.json') USING (year)
    JOIN (
        SELECT doc_id, position, [
            {_key_value_sql("name", "json_extract_string(item, '/' || name)")}
            FOR name IN json_keys(item) IF name NOT IN ('Year', 'Population')
        ] AS member_entries
        FROM {RAW_RECORDS}) USING (doc_id, position)"""
