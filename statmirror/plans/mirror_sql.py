"""DuckDB reference SQL for the :mod:`statmirror.plans.mirror` queries with no directory walk."""

from statmirror.plans.inputs_sql import SUCCESSFUL_RESPONSES
from statmirror.plans.store_sql import AUDIT_MIRROR

REPAIR_MIRROR = f"""
    SELECT root_id, object_key, finding,
           CASE WHEN finding = 'missing' THEN if(body IS NULL, 'failed', 'copied')
                WHEN object_key IN (SELECT target_key FROM sync_state) THEN 'kept'
                WHEN locked THEN 'failed' ELSE 'deleted' END AS outcome,
           md5(body) AS content_md5
    FROM ({AUDIT_MIRROR}) a
    LEFT JOIN stored_objects USING (object_key)
    LEFT JOIN {SUCCESSFUL_RESPONSES} r ON r.url = a.url AND method = 'GET'"""

MERGE_MANIFEST = """
    WITH latest AS (
        SELECT * FROM sync_log WHERE outcome IN ('copied', 'deleted')
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY logged_at DESC, entry_id DESC) = 1)
    SELECT url, root_id, target_key, last_modified FROM sync_state ANTI JOIN latest USING (url)
    UNION ALL
    SELECT url, root_id, target_key, coalesce(last_modified, '') FROM latest
    WHERE outcome = 'copied'"""
