"""DuckDB reference SQL for the queries in :mod:`statmirror.plans.population`."""

from statmirror.plans.inputs_sql import DOCUMENTS, RECORDS

POPULATION_STATS = f"""
    SELECT *, format('{{:,.2f}}', mean_population) AS mean_text,
           format('{{:,.2f}}', stddev_population) AS stddev_text
    FROM (
        SELECT d.object_key, d.doc_id, count(population) AS records,
               avg(population) AS mean_population, stddev_samp(population) AS stddev_population
        FROM {DOCUMENTS} d
        LEFT JOIN {RECORDS} r ON r.doc_id = d.doc_id AND year BETWEEN 2013 AND 2018
        WHERE d.is_current AND items IS NOT NULL GROUP BY ALL)"""

FLATTEN_POPULATION = f"SELECT * EXCLUDE (is_current) FROM {RECORDS}"

VALIDATE_POPULATION_DOCS = f"""
    WITH counts AS (
        SELECT doc_id, count(position) AS records,
               count(position) FILTER (year IS NULL OR population IS NULL) AS bad_records,
               count(year) - count(DISTINCT (nation_id, year)) FILTER (year IS NOT NULL)
                   AS repeated_years
        FROM {DOCUMENTS} LEFT JOIN {RECORDS} USING (doc_id) WHERE items IS NOT NULL GROUP BY doc_id)
    SELECT doc_id, object_key,
           CASE WHEN NOT is_object THEN 'not_json' WHEN items IS NULL THEN 'no_data'
                WHEN records = 0 THEN 'empty' WHEN bad_records > 0 THEN 'bad_records'
                ELSE 'ok' END AS verdict,
           records, bad_records, repeated_years, is_current
    FROM {DOCUMENTS} LEFT JOIN counts USING (doc_id)"""

POPULATION_REVISIONS = f"""
    WITH pairs AS (
        SELECT doc_id, object_key,
               lag(doc_id) OVER (PARTITION BY object_key ORDER BY landed_at, doc_id)
                   AS previous_doc_id
        FROM {DOCUMENTS} WHERE items IS NOT NULL QUALIFY previous_doc_id IS NOT NULL),
    figures AS (
        SELECT doc_id AS source, nation_id, year, max(population) AS figure FROM {RECORDS}
        WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY ALL),
    compared AS (
        SELECT pairs.*, nation_id, year FROM pairs JOIN figures ON source = doc_id
        UNION
        SELECT pairs.*, nation_id, year FROM pairs JOIN figures ON source = previous_doc_id)
    SELECT doc_id, c.nation_id, c.year, object_key, previous_doc_id,
           CASE WHEN o.figure IS NULL THEN 'added' WHEN n.figure IS NULL THEN 'removed'
                ELSE 'revised' END AS change,
           o.figure AS old_population, n.figure AS new_population
    FROM compared c
    LEFT JOIN figures o ON o.source = previous_doc_id AND o.year = c.year
        AND o.nation_id IS NOT DISTINCT FROM c.nation_id
    LEFT JOIN figures n ON n.source = doc_id AND n.year = c.year
        AND n.nation_id IS NOT DISTINCT FROM c.nation_id
    WHERE o.figure IS DISTINCT FROM n.figure"""

_YEARLY = f"""(
    SELECT object_key, nation_id, year, max(population) AS population FROM {RECORDS}
    WHERE is_current AND year IS NOT NULL AND population > 0 GROUP BY ALL)"""

POPULATION_GROWTH = f"""
    SELECT *, lag(year) OVER w AS previous_year, population - lag(population) OVER w AS change,
           pow(population / lag(population) OVER w, 1 / (year - lag(year) OVER w)) - 1
               AS yearly_growth
    FROM {_YEARLY} WINDOW w AS (PARTITION BY object_key, nation_id ORDER BY year)"""

PROJECT_POPULATION = f"""
    WITH lines AS (
        SELECT object_key, nation_id, regr_slope(population, year) AS slope,
               regr_intercept(population, year) AS intercept, count(*) AS fitted_years,
               list(year) AS known, generate_series(min(year), max(year) + 2) AS span
        FROM {_YEARLY} GROUP BY ALL HAVING count(*) >= 3)
    SELECT object_key, nation_id, wanted::INTEGER AS year, intercept + slope * wanted AS estimate,
           slope, fitted_years
    FROM (SELECT *, unnest(span) AS wanted FROM lines) WHERE NOT list_contains(known, wanted)"""
