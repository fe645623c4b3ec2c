"""Incremental maintenance of series and population reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.operators.documents import flatten_records, parse_documents
from statmirror.operators.population import population_stats
from statmirror.operators.relational import top_per_group
from statmirror.operators.series import (
    FIRST_YEAR,
    KEY_COLUMNS,
    LAST_YEAR,
    select_best_year,
)
from statmirror.operators.series_files import (
    loaded_rows,
    parse_lines,
    reject_missing_keys,
    get_rejected_lines,
    split_lines,
)
from statmirror.operators.series_revisions import LANDING_ORDER
from statmirror.streaming.keyed_table import KeyedTable
from statmirror.streaming.runner import StreamRun, cached


def ingest_series(files: DataFrame, run: StreamRun) -> DataFrame:
    """Upsert the rows of landing files into a table of current values, and return that table.

    The most recently landed file takes precedence, regardless of processing order. Invalid lines
    are written to the ``rejected`` table.
    """
    spark = files.sparkSession
    order_by = [F.desc(name) for name in LANDING_ORDER]
    lines = reject_missing_keys(parse_lines(split_lines(files.drop("object_key"))))
    values_table = KeyedTable(
        spark,
        run.path("values"),
        loaded_rows(lines, *LANDING_ORDER).schema,
        KEY_COLUMNS,
        order_by,
    )
    rejected_table = KeyedTable(
        spark,
        run.path("rejected"),
        get_rejected_lines(lines, "file_id").schema,
        ["file_id", "line_no"],
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(batch):
            rejected_table.upsert(get_rejected_lines(batch, "file_id"))
            values_table.upsert(
                top_per_group(loaded_rows(batch, *LANDING_ORDER), KEY_COLUMNS, order_by)
            )

    run.for_each_batch(lines, process_batch)
    return values_table.read().select(
        *KEY_COLUMNS, "value", "footnote_codes", "file_id", "landed_at"
    )


def maintain_best_year_report(observations: DataFrame, run: StreamRun) -> DataFrame:
    """Incrementally update the best-year report from typed observations, and return it.

    Totals are kept for every year because a negative value can lower the best year's total below
    another's. Each micro-batch recomputes the best year only for series whose totals it updated.
    """
    spark = observations.sparkSession
    year_keys = ["series_id", "year"]
    yearly_totals = observations.groupBy(*year_keys).agg(F.sum("value").alias("value"))
    totals_table = KeyedTable(
        spark, run.path("totals"), yearly_totals.schema, year_keys
    )
    report_table = KeyedTable(
        spark, run.path("best_year"), yearly_totals.schema, ["series_id"]
    )

    def update_report(batch: DataFrame) -> None:
        affected_series = totals_table.upsert(batch).select("series_id")
        report_table.upsert(select_best_year(totals_table.read(affected_series)))

    run.for_each_batch(yearly_totals, update_report)
    return report_table.read()


def maintain_population_stats(
    documents: DataFrame,
    run: StreamRun,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Incrementally update the statistics for each key's latest document, and return them.

    Per-key state holds the version count and the latest document's records within the year range.
    """
    records_in_range = F.filter(
        "records", lambda record: record["year"].between(first_year, last_year)
    )
    latest_doc = F.max(
        F.struct("landed_at", "doc_id", records_in_range.alias("records"))
    )
    current_docs = (
        parse_documents(documents)
        .groupBy("object_key")
        .agg(
            latest_doc["doc_id"].alias("doc_id"),
            F.count("*").alias("versions"),
            latest_doc["records"].isNotNull().alias("valid"),
            latest_doc["records"].alias("records"),
        )
    )

    def compute_stats(docs: DataFrame) -> DataFrame:
        records = flatten_records(docs, keep_empty=True)
        group_keys = ["object_key", "doc_id", "versions", "valid"]
        return population_stats(records, first_year, last_year, by=group_keys).drop(
            "records"
        )

    report_table = KeyedTable(
        documents.sparkSession,
        run.path("statistics"),
        compute_stats(current_docs).schema,
        ["object_key"],
    )
    run.for_each_batch(
        current_docs, lambda batch: report_table.upsert(compute_stats(batch))
    )
    return report_table.read()
