"""DuckDB subqueries for the inputs shared by the reference queries."""

# Unicode whitespace code points.
_WHITESPACE_CODE_POINTS = [
    *range(9, 14),
    *range(28, 33),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITESPACE_CODE_POINTS += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITESPACE = "(" + " || ".join(f"chr({code})" for code in _WHITESPACE_CODE_POINTS) + ")"


def parse_year_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a four-digit year."""
    return f"nullif(regexp_extract(trim({expr}, {WHITESPACE}), '^[0-9]{{4}}$'), '')::INTEGER"


def parse_value_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a plain decimal."""
    pattern = "'^-?[0-9]{1,12}([.][0-9]{1,3})?$'"
    return f"nullif(regexp_extract(trim({expr}, {WHITESPACE}), {pattern}), '')::DECIMAL(15, 3)"


OBSERVATIONS = f"""(
    SELECT trim(series_id, {WHITESPACE}) AS series_id, {parse_year_sql("year")} AS year,
           trim(period, {WHITESPACE}) AS period, {parse_value_sql("value")} AS value,
           trim(footnote_codes, {WHITESPACE}) AS footnote_codes, release_id, released_at
    FROM observations)"""

KEYED_OBSERVATIONS = f"""(
    SELECT * FROM {OBSERVATIONS} WHERE series_id <> '' AND period <> '' AND year IS NOT NULL)"""

CURRENT_VALUES = f"""(
    SELECT series_id, year, period, value FROM {KEYED_OBSERVATIONS}
    QUALIFY row_number() OVER (PARTITION BY series_id, year, period
        ORDER BY released_at DESC, release_id DESC, value DESC NULLS LAST) = 1)"""

PERIOD_VALUES = f"""(
    SELECT * FROM {CURRENT_VALUES} WHERE value IS NOT NULL AND period NOT IN ('Q05', 'M13'))"""

DOCUMENTS = """(
    SELECT doc_id, object_key, landed_at, is_object,
           CASE WHEN len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items)
                THEN items END AS items,
           row_number() OVER (
               PARTITION BY object_key ORDER BY landed_at DESC, doc_id DESC) = 1 AS is_current
    FROM (
        SELECT *, coalesce(json_type(parsed) = 'OBJECT', false) AS is_object,
               CASE WHEN json_type(parsed, '$.data') = 'ARRAY'
                    THEN json_extract(parsed, '$.data[*]') END AS items
        FROM (SELECT *, if(json_valid(body), body, NULL) AS parsed FROM population_docs)))"""

RAW_RECORDS = f"""(
    SELECT doc_id, object_key, is_current, unnest(items) AS item,
           generate_subscripts(items, 1)::INTEGER AS position
    FROM {DOCUMENTS})"""

RECORDS = f"""(
    SELECT doc_id, position, object_key, is_current,
           CASE WHEN json_type(item -> 'Nation ID') = 'VARCHAR'
                THEN trim(item ->> 'Nation ID', {WHITESPACE}) END AS nation_id,
           CASE WHEN json_type(item -> 'Nation') = 'VARCHAR'
                THEN trim(item ->> 'Nation', {WHITESPACE}) END AS nation,
           {parse_year_sql("item ->> 'Year'")} AS year,
           CASE WHEN json_type(item -> 'Population') = 'VARCHAR'
                THEN trunc({parse_value_sql("item ->> 'Population'")})::BIGINT
                ELSE try_cast(trunc(try_cast(item ->> 'Population' AS DECIMAL(38, 15))) AS BIGINT)
           END AS population
    FROM {RAW_RECORDS})"""

NATIONAL_RECORDS = f"""(
    SELECT year, nation_id, nation, population FROM {RECORDS}
    WHERE is_current AND object_key = 'data/population/national.json')"""

FILES = f"""(
    SELECT *, CASE WHEN content = '' THEN 'empty'
                   WHEN list_unique(names) < len(names) THEN 'header_clash'
                   WHEN NOT list_has_all(names, ['series_id', 'year', 'period', 'value'])
                       THEN 'missing_column'
                   ELSE 'ok' END AS verdict,
           row_number() OVER (
               PARTITION BY object_key ORDER BY landed_at DESC, file_id DESC) = 1 AS is_current
    FROM (
        SELECT *, regexp_split_to_array(
                      regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n') AS lines,
               string_split(lines[1], chr(9)) AS header,
               list_transform(
                   header, lambda cell: replace(lower(trim(cell, {WHITESPACE})), ' ', '_')) AS names
        FROM series_files))"""

LINES = f"""(
    SELECT *, string_split(line, chr(9)) AS cells
    FROM (SELECT file_id, landed_at, is_current, verdict, names, unnest(lines) AS line,
                 generate_subscripts(lines, 1)::INTEGER AS line_no
          FROM {FILES})
    WHERE line_no > 1 AND trim(line, {WHITESPACE}) <> '')"""


def _cell_sql(name: str) -> str:
    return f"nullif(trim(cells[list_position(names, '{name}')], {WHITESPACE}), '')"


FILE_ROWS = f"""(
    SELECT file_id, line_no, landed_at, is_current, len(cells) < len(names) AS is_short,
           {_cell_sql("series_id")} AS series_id, {parse_year_sql(_cell_sql("year"))} AS year,
           {_cell_sql("period")} AS period, {parse_value_sql(_cell_sql("value"))} AS value,
           {_cell_sql("value")} AS value_text, {_cell_sql("footnote_codes")} AS footnote_codes
    FROM {LINES} WHERE verdict = 'ok' AND len(cells) <= len(names))"""

LATEST_FILE_ROWS = f"""(
    SELECT * FROM {FILE_ROWS}
    WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, year, period
        ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1)"""

LOG_ENTRIES = "(SELECT DISTINCT *, split_part(url, '/', 3) AS host FROM sync_log)"

SUCCESSFUL_RESPONSES = """(
    SELECT url, method, attempt, status, coalesce(last_modified, '') AS last_modified,
           coalesce(body, ''::BLOB) AS body
    FROM file_replies WHERE attempt BETWEEN 1 AND 3 AND status BETWEEN 200 AND 299
    QUALIFY row_number() OVER (PARTITION BY url, method ORDER BY attempt) = 1)"""


def best_year(relation: str) -> str:
    """Return SQL that selects the year with the highest total for each series in ``relation``."""
    return f"""
        SELECT series_id, year, total::DOUBLE AS value
        FROM (SELECT series_id, year, sum(value) AS total FROM {relation} GROUP BY ALL)
        QUALIFY row_number() OVER (
            PARTITION BY series_id ORDER BY total DESC NULLS LAST, year NULLS LAST) = 1"""
