"""DuckDB SQL equivalents of the :mod:`statmirror.plans.store` queries that need no crawl."""

from statmirror.plans.inputs_sql import SUCCESSFUL_RESPONSES

_PREFIXES = """(
    SELECT root_id, target_prefix || if(ends_with(target_prefix, '/'), '', '/') AS folder
    FROM mirror_roots WHERE target_prefix <> '')"""

LIST_OBJECTS = f"""
    SELECT root_id, object_key, object_key[length(folder) + 1:] AS rel_path,
           octet_length(content) AS size_bytes
    FROM {_PREFIXES} JOIN stored_objects ON starts_with(object_key, folder)"""

AUDIT_MIRROR = f"""
    SELECT root_id, target_key AS object_key, 'missing' AS finding, min(url) AS url,
           NULL::BIGINT AS size_bytes
    FROM sync_state JOIN {_PREFIXES} USING (root_id)
    WHERE target_key NOT IN (SELECT object_key FROM stored_objects) GROUP BY root_id, target_key
    UNION ALL
    SELECT root_id, object_key, 'untracked', NULL, size_bytes
    FROM ({LIST_OBJECTS}) o
    ANTI JOIN sync_state s ON s.root_id = o.root_id AND s.target_key = o.object_key"""

VERIFY_SKIPPED_FILES = f"""
    WITH replies AS {SUCCESSFUL_RESPONSES}
    SELECT s.url, root_id, target_key, s.last_modified = '' AS unversioned,
           octet_length(content) AS stored_bytes, octet_length(g.body) AS remote_bytes
    FROM sync_state s
    JOIN replies h ON h.url = s.url AND h.method = 'HEAD' AND h.last_modified = s.last_modified
    JOIN replies g ON g.url = s.url AND g.method = 'GET' AND g.status = 200
    JOIN stored_objects ON object_key = target_key
    WHERE content <> g.body"""

FOLDER_SIZES = """
    WITH levels AS (
        SELECT *, unnest(range(1, len(pieces))) AS level
        FROM (SELECT *, string_split(object_key, '/') AS pieces FROM stored_objects))
    SELECT array_to_string(pieces[:level], '/') || '/' AS folder, level::INTEGER AS depth,
           count(*) AS objects, count(*) FILTER (level = len(pieces) - 1) AS direct_objects,
           sum(octet_length(content))::BIGINT AS total_bytes, max(modified_at) AS last_modified_at
    FROM levels GROUP BY ALL"""

DUPLICATE_OBJECTS = """
    SELECT min(object_key) AS first_key, md5(content) AS content_md5,
           octet_length(content) AS size_bytes, count(*) AS copies,
           octet_length(content) * (count(*) - 1) AS spare_bytes
    FROM stored_objects WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) > 1"""

FIND_STALE_REPORTS = """
    WITH created AS (SELECT * FROM store_events WHERE starts_with(event_name, 'ObjectCreated:'))
    SELECT root_id, min(event_time) AS stale_from, count(*) AS changes, refreshed_at,
           (epoch_us(refreshed_at) - epoch_us(min(event_time))) // 1000000 AS stale_seconds
    FROM (
        SELECT root_id, c.event_time, min(r.delivered_at) AS refreshed_at
        FROM mirror_roots
        JOIN created c ON c.object_key = series_key
        LEFT JOIN created r ON r.object_key = landing_key AND r.delivered_at >= c.event_time
                           AND starts_with(r.object_key, 'data/population/')
        GROUP BY ALL)
    GROUP BY root_id, refreshed_at"""
