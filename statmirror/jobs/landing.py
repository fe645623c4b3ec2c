"""Land population API responses in the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.operators.relational import project
from statmirror.sources.hosts import Hosts, with_destination
from statmirror.sources.store import ObjectStore
from statmirror.sources.versioned import report_problems
from statmirror.tasks import run_concurrently


def land_api_documents(
    calls: DataFrame, store: ObjectStore, hosts: Hosts, out: str
) -> DataFrame:
    """Call the ``api_url`` of each ``root_id`` and store the response at its ``landing_key``.

    Each successful landing publishes a store event. Unsuccessful calls leave the existing object
    unchanged and are recorded in ``out/landing_problems``. The JSON payload is not validated.
    """
    calls = with_destination(calls)
    requests = project(
        calls, "root_id", "copy_key", url="api_url", target_key="landing_key"
    )
    landings = hosts.land(requests, store).select(
        "root_id",
        F.col("target_key").alias("landing_key"),
        F.col("result").alias("outcome"),
        "attempts",
        "status",
        "size_bytes",
        "content_md5",
        "error",
    )
    is_landed = F.col("outcome") == "landed"
    landed = project(landings.filter(is_landed), "size_bytes", object_key="landing_key")
    problem_args = (
        landings.filter(~is_landed),
        f"{out}/landing_problems",
        "Calls that did not land",
    )
    run_concurrently(
        store.spark,
        lambda: store.announce(landed),
        lambda: report_problems(*problem_args),
    )
    return landings
