"""DuckDB reference SQL for the queries in :mod:`statmirror.plans.series`."""

from statmirror.plans.inputs_sql import (
    CURRENT_VALUES,
    KEYED_OBSERVATIONS,
    OBSERVATIONS,
    PERIOD_VALUES,
    WHITESPACE,
    best_year,
    parse_value_sql,
    parse_year_sql,
)

BEST_YEAR_PER_SERIES = best_year(OBSERVATIONS)

BEST_YEAR_LISTING = f"""
    SELECT row_number() OVER (ORDER BY series_id NULLS LAST)::INTEGER AS position, *
    FROM ({BEST_YEAR_PER_SERIES}) QUALIFY position <= 20000"""

CLEAN_OBSERVATIONS = f"""
    SELECT trim(series_id, {WHITESPACE}) AS series_id, {parse_year_sql("o.year")} AS year,
           trim(period, {WHITESPACE}) AS period, {parse_value_sql("o.value")}::DOUBLE AS value,
           trim(footnote_codes, {WHITESPACE}) AS footnote_codes, release_id, released_at,
           (trim(coalesce(o.year, ''), {WHITESPACE}) <> '' AND {parse_year_sql("o.year")} IS NULL)
           OR (trim(coalesce(o.value, ''), {WHITESPACE}) <> '' AND {parse_value_sql("o.value")} IS NULL)
               AS malformed
    FROM observations o"""

DISTINCT_SERIES_PERIODS = f"SELECT DISTINCT series_id, period FROM {OBSERVATIONS}"

YEARLY_TOTALS = f"""
    SELECT series_id, year, sum(value)::DOUBLE AS total, count(*) AS row_count,
           count(value) AS value_count
    FROM {OBSERVATIONS} GROUP BY ALL"""

BEST_COMPLETE_YEAR = f"""
    WITH calendars AS (
        SELECT series_id, year, period[1] AS calendar, sum(value) AS total, count(*) AS n
        FROM {PERIOD_VALUES} WHERE regexp_full_match(period, 'Q0[1-4]|M0[1-9]|M1[0-2]|A01')
        GROUP BY ALL),
    years AS (
        SELECT series_id, year, arg_max(total, calendar) AS total FROM calendars
        WHERE n = CASE calendar WHEN 'Q' THEN 4 WHEN 'M' THEN 12 ELSE 1 END GROUP BY ALL)
    SELECT series_id, first(year ORDER BY total DESC, year) AS year, max(total)::DOUBLE AS value,
           count(*) AS complete_years
    FROM years GROUP BY series_id"""

TOP_SERIES_PER_YEAR = f"""
    SELECT survey, year,
           row_number() OVER (
               PARTITION BY survey, year ORDER BY exact DESC, series_id)::INTEGER AS position,
           series_id, exact::DOUBLE AS total
    FROM (SELECT series_id[:3] AS survey, series_id, year, sum(value) AS exact
          FROM {PERIOD_VALUES} GROUP BY ALL)
    QUALIFY position <= 10"""

SERIES_RANGE_STATS = f"""
    SELECT series_id, count(*) AS value_count, sum(value)::DOUBLE / count(*) AS mean_value,
           stddev_samp(value) AS stddev_value, min(value)::DOUBLE AS min_value,
           max(value)::DOUBLE AS max_value
    FROM {PERIOD_VALUES} WHERE year BETWEEN 2013 AND 2018 GROUP BY ALL"""

YEAR_OVER_YEAR_CHANGE = f"""
    WITH kept AS {CURRENT_VALUES}
    SELECT a.series_id, a.year, a.period, a.value::DOUBLE AS value,
           b.value::DOUBLE AS previous_value, (a.value - b.value)::DOUBLE AS change,
           100 * (a.value - b.value)::DOUBLE / nullif(abs(b.value), 0)::DOUBLE AS change_percent
    FROM kept a
    LEFT JOIN kept b ON a.series_id = b.series_id AND a.period = b.period AND a.year = b.year + 1
    WHERE a.value IS NOT NULL"""

OBSERVATION_REVISIONS = f"""
    WITH printed AS (
        SELECT series_id, year, period, released_at, release_id, max(value) AS value
        FROM {KEYED_OBSERVATIONS} GROUP BY ALL),
    steps AS (
        SELECT *, row_number() OVER w AS n, lag(value) OVER w AS earlier,
               n > 1 AND value IS DISTINCT FROM earlier AS revised
        FROM printed
        WINDOW w AS (PARTITION BY series_id, year, period ORDER BY released_at, release_id))
    SELECT series_id, year, period, count(*) AS releases, count(*) FILTER (revised) AS revisions,
           first(value ORDER BY n)::DOUBLE AS first_value,
           last(value ORDER BY n)::DOUBLE AS latest_value,
           max(abs(value - earlier))::DOUBLE AS largest_step,
           max(released_at) FILTER (revised) AS last_revised_at
    FROM steps GROUP BY series_id, year, period HAVING revisions > 0"""

SERIES_COVERAGE_GAPS = f"""
    WITH slots AS (
        SELECT series_id, period[1] AS calendar,
               CASE calendar WHEN 'Q' THEN 4 WHEN 'M' THEN 12 ELSE 1 END AS n,
               year * n + try_cast(period[2:] AS INTEGER) - 1 AS slot
        FROM {PERIOD_VALUES} WHERE regexp_full_match(period, 'Q0[1-4]|M0[1-9]|M1[0-2]|A01')),
    gaps AS (
        SELECT *, slot + 1 AS low,
               lead(slot) OVER (PARTITION BY series_id, calendar ORDER BY slot) - 1 AS high
        FROM slots)
    SELECT series_id, low // n AS from_year, printf('%s%02d', calendar, low % n + 1) AS from_period,
           high // n AS to_year, printf('%s%02d', calendar, high % n + 1) AS to_period,
           high - low + 1 AS missing
    FROM gaps WHERE high >= low"""

ANNUAL_AVERAGE_CHECK = f"""
    WITH members AS (
        SELECT series_id, year, if(p.period[1] = 'Q', 'Q05', 'M13') AS period,
               sum(value) AS total, count(*)::INTEGER AS n
        FROM {PERIOD_VALUES} p WHERE regexp_full_match(p.period, 'Q0[1-4]|M0[1-9]|M1[0-2]')
        GROUP BY ALL)
    SELECT series_id, year, period, value::DOUBLE AS published, total::DOUBLE / n AS computed,
           (value * n - total)::DOUBLE / n AS difference
    FROM {CURRENT_VALUES} JOIN members USING (series_id, year, period)
    WHERE n = if(period = 'Q05', 4, 12) AND abs(value * n - total) > 0.001 * n"""

SERIES_OUTLIERS = f"""
    WITH levels AS (
        SELECT *, count(*) OVER w AS n, median(value::DECIMAL(18, 5)) OVER w AS middle
        FROM {PERIOD_VALUES} WINDOW w AS (PARTITION BY series_id)),
    spreads AS (
        SELECT *, median(abs(value - middle)) OVER (PARTITION BY series_id) AS spread FROM levels)
    SELECT series_id, year, period, value::DOUBLE AS value, middle::DOUBLE AS median,
           spread::DOUBLE AS deviation
    FROM spreads s WHERE n >= 12 AND spread > 0 AND abs(s.value - middle) > 10 * spread"""
