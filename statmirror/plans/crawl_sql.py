"""DuckDB reference SQL for the HTTP response queries in :mod:`statmirror.plans.crawl`."""

from statmirror.plans.inputs_sql import SUCCESSFUL_RESPONSES

PROBE_VERSIONS = f"""
    SELECT url, s.attempt IS NOT NULL AS succeeded, coalesce(s.attempt, 3) AS attempts,
           coalesce(s.status, third) AS status, s.last_modified
    FROM (SELECT url, method, max(status) FILTER (attempt = 3) AS third
          FROM file_replies WHERE method = 'HEAD' GROUP BY ALL)
    LEFT JOIN {SUCCESSFUL_RESPONSES} s USING (url, method)"""

CLASSIFY_RESPONSES = """
    WITH judged AS (
        SELECT url, attempt, status,
               CASE WHEN status = 200 THEN 'accept'
                    WHEN status NOT IN (429, 500, 502, 503, 504) THEN 'reject'
                    ELSE 'retry' END AS verdict
        FROM api_replies)
    SELECT *, attempt BETWEEN 1 AND 4 AND NOT EXISTS (
               SELECT 1 FROM judged e
               WHERE e.url = j.url AND e.attempt >= 1 AND e.attempt < j.attempt
                   AND e.verdict <> 'retry') AS reached
    FROM judged j"""
