"""DuckDB SQL equivalents of the :mod:`statmirror.plans.sync_log` queries."""

from statmirror.plans.inputs_sql import LOG_ENTRIES

SUMMARIZE_OUTCOMES = f"""
    SELECT root_id, run_id, count(*) AS entries, count(*) FILTER (outcome = 'copied') AS copied,
           count(*) FILTER (outcome = 'skipped') AS skipped,
           count(*) FILTER (outcome = 'deleted') AS deleted,
           count(*) FILTER (outcome = 'failed') AS failed,
           bool_and(outcome <> 'failed') AS succeeded,
           min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
    FROM {LOG_ENTRIES} GROUP BY ALL"""

BANDWIDTH_SAVED = f"""
    SELECT *, skipped_bytes / nullif(copied_bytes + skipped_bytes, 0) AS saved_share
    FROM (
        SELECT host, logged_at::DATE AS day, count(*) FILTER (outcome = 'copied') AS copied_files,
               count(*) FILTER (outcome = 'skipped') AS skipped_files,
               coalesce(sum(size_bytes) FILTER (outcome = 'copied'), 0)::BIGINT AS copied_bytes,
               coalesce(sum(size_bytes) FILTER (outcome = 'skipped'), 0)::BIGINT AS skipped_bytes
        FROM {LOG_ENTRIES} WHERE outcome IN ('copied', 'skipped') GROUP BY ALL)"""

FILE_VERSION_HISTORY = f"""
    WITH acting AS (
        SELECT *, coalesce(last_modified, '') AS token FROM {LOG_ENTRIES}
        WHERE outcome IN ('copied', 'deleted')),
    turns AS (
        SELECT * FROM acting WINDOW w AS (PARTITION BY url ORDER BY logged_at, entry_id)
        QUALIFY outcome = 'deleted' OR lag(outcome) OVER w IS DISTINCT FROM 'copied'
            OR lag(token) OVER w <> token)
    SELECT url, (count(*) FILTER (outcome = 'copied') OVER w)::INTEGER AS version,
           token AS last_modified, target_key, logged_at AS valid_from,
           lead(logged_at) OVER w AS valid_to,
           replace(lead(outcome) OVER w, 'copied', 'replaced') AS ended_by
    FROM turns WINDOW w AS (PARTITION BY url ORDER BY logged_at, entry_id)
    QUALIFY outcome = 'copied'"""

FAILURE_STREAKS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER w AS n, lead(logged_at) OVER w AS next_at
        FROM {LOG_ENTRIES} WINDOW w AS (PARTITION BY url ORDER BY logged_at, entry_id)),
    failing AS (
        SELECT *, n - row_number() OVER (PARTITION BY url ORDER BY n) AS streak
        FROM numbered WHERE outcome = 'failed')
    SELECT first(entry_id ORDER BY n) AS first_entry_id, url, min(logged_at) AS started_at,
           count(*) AS failures, last(error ORDER BY n) AS last_error,
           last(next_at ORDER BY n) AS recovered_at
    FROM failing GROUP BY url, streak HAVING count(*) >= 2"""

MIRROR_LAG = f"""
    WITH lags AS (
        SELECT host, CASE WHEN regexp_full_match(last_modified,
                   '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{{2}} [A-Z][a-z]{{2}} [0-9]{{4}} '
                   || '[0-9]{{2}}:[0-9]{{2}}:[0-5][0-9] GMT')
               THEN date_diff('second', try_strptime(last_modified[6:25], '%d %b %Y %H:%M:%S'),
                              date_trunc('second', logged_at)) END AS seconds
        FROM {LOG_ENTRIES} WHERE outcome = 'copied')
    SELECT host, count(*) AS copies, count(*) - count(seconds) AS unreadable,
           median(seconds)::DOUBLE AS median_lag_seconds, max(seconds) AS max_lag_seconds
    FROM lags GROUP BY ALL"""
