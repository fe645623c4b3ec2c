"""DuckDB SQL that computes the final results of the :mod:`statmirror.plans.streams` queries."""

from statmirror.plans.inputs_sql import DOCUMENTS, LATEST_FILE_ROWS, LOG_ENTRIES
from statmirror.plans.population_sql import POPULATION_STATS
from statmirror.plans.reports_sql import RUN_REPORTS
from statmirror.plans.series_sql import BEST_YEAR_PER_SERIES

ARRIVAL_STREAM = """
    SELECT coalesce(message_id, 'Unknown') AS message_id, event_name, object_key, event_time,
           delivered_at
    FROM store_events
    WHERE starts_with(event_name, 'ObjectCreated:')
        AND starts_with(object_key, 'data/population/')"""

REFRESH_ON_ARRIVAL = f"SELECT * FROM ({RUN_REPORTS}) WHERE EXISTS ({ARRIVAL_STREAM})"

STREAM_ARRIVAL_BURSTS = f"""
    WITH landings AS (
        SELECT object_key, event_time, count(*) AS n,
               event_time > lag(event_time) OVER (PARTITION BY object_key ORDER BY event_time)
                   + INTERVAL 6 MINUTE AS after_pause
        FROM ({ARRIVAL_STREAM}) GROUP BY object_key, event_time),
    bursts AS (
        SELECT *, count(*) FILTER (after_pause)
                      OVER (PARTITION BY object_key ORDER BY event_time) AS burst
        FROM landings)
    SELECT object_key, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
           count(*) AS landings, sum(n)::BIGINT AS deliveries
    FROM bursts GROUP BY object_key, burst"""

STREAM_REDELIVERIES = """
    SELECT event_name, object_key, event_time,
           count(DISTINCT (message_id, delivered_at)) AS deliveries,
           count(DISTINCT message_id) AS messages, min(delivered_at) AS first_delivered_at,
           max(delivered_at) AS last_delivered_at
    FROM store_events WHERE object_key IS NOT NULL GROUP BY ALL"""

STREAM_STORE_INVENTORY = """
    SELECT object_key, size_bytes, event_time AS modified_at
    FROM (SELECT *, starts_with(event_name, 'ObjectRemoved:') AS removed FROM store_events)
    WHERE object_key IS NOT NULL AND (removed OR starts_with(event_name, 'ObjectCreated:'))
    QUALIFY NOT removed AND row_number() OVER (PARTITION BY object_key
        ORDER BY event_time DESC, removed DESC, size_bytes DESC NULLS LAST) = 1"""

STREAM_SERIES_INGEST = f"""
    SELECT series_id, year, period, value::DOUBLE AS value, footnote_codes, file_id, landed_at
    FROM {LATEST_FILE_ROWS}"""

STREAM_BEST_YEAR = BEST_YEAR_PER_SERIES

STREAM_POPULATION_STATS = f"""
    SELECT object_key, doc_id, versions, records IS NOT NULL AS valid, mean_population,
           stddev_population
    FROM (SELECT object_key, max(doc_id) FILTER (is_current) AS doc_id, count(*) AS versions
          FROM {DOCUMENTS} GROUP BY ALL)
    LEFT JOIN ({POPULATION_STATS}) USING (object_key, doc_id)"""

STREAM_COPY_CONFIRMATIONS = f"""
    SELECT entry_id, target_key, logged_at, count(delivered_at) > 0 AS confirmed,
           min(delivered_at) AS first_delivered_at
    FROM {LOG_ENTRIES}
    LEFT JOIN (SELECT * FROM store_events WHERE starts_with(event_name, 'ObjectCreated:'))
        ON object_key = target_key
        AND event_time BETWEEN logged_at - INTERVAL 6 MINUTE AND logged_at + INTERVAL 6 MINUTE
    WHERE outcome = 'copied' GROUP BY ALL"""

STREAM_HOST_FAILURES = f"""
    SELECT host, time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start, count(*) AS entries,
           count(*) FILTER (outcome = 'failed') AS failed,
           avg((outcome = 'failed')::INTEGER) AS failure_share
    FROM {LOG_ENTRIES} GROUP BY ALL"""
