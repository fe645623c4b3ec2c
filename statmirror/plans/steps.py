"""Individual job steps exposed as queries, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmirror.functions import numbers, text
from statmirror.operators import (
    cleaning,
    documents,
    links,
    reconcile,
    relational,
    series,
)
from statmirror.operators.relational import cast_decimals_to_double
from statmirror.operators.series_population import REPORT_PERIOD, REPORT_SERIES_ID
from statmirror.plans import inputs
from statmirror.scratch import scratch_folder
from statmirror.sources import manifest, versioned
from statmirror.sources.store import ObjectStore
from statmirror.sources.tables import read_documents, read_table


def explode_records(spark: SparkSession, tables: str) -> DataFrame:
    """Explode valid population documents into one row per record, serialized as JSON."""
    record_json = F.to_json("record", {"ignoreNullFields": "false"})
    return _read_raw_records(spark, tables).withColumn("record", record_json)


def flatten_struct(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten population records into string columns, preserving field names and whitespace."""
    return cleaning.flatten_struct(_read_raw_records(spark, tables))


def normalize_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize the column names of the raw population records."""
    return cleaning.normalize_columns(flatten_struct(spark, tables))


def clean_table(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize column names and trim values in the raw population records."""
    return cleaning.clean_table(flatten_struct(spark, tables))


def trim_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Trim whitespace from the string columns of the raw observations."""
    return cleaning.trim_strings(read_table(spark, tables, "observations"))


def to_number(spark: SparkSession, tables: str) -> DataFrame:
    """Parse population as a number, keeping the fractional part; non-numeric text becomes null."""
    population = numbers.to_number(F.col("record.Population"), strict=False)
    return _read_raw_records(spark, tables).select(
        "doc_id", "position", population.alias("population")
    )


def to_integer(spark: SparkSession, tables: str) -> DataFrame:
    """Truncate each record's population to an integer without floating-point precision loss."""
    exact_population = numbers.to_number(
        F.col("record.Population"), False, numbers.EXACT_TYPE
    )
    population = numbers.to_integer(exact_population)
    return _read_raw_records(spark, tables).select(
        "doc_id", "position", population.alias("population")
    )


def format_thousands(spark: SparkSession, tables: str) -> DataFrame:
    """Add a column that formats each yearly total with thousands separators."""
    return group_sum(spark, tables).withColumn(
        "text", numbers.format_thousands(F.col("value"))
    )


def project(spark: SparkSession, tables: str) -> DataFrame:
    """Select the key, value and release columns from the typed observations."""
    observations = cast_decimals_to_double(inputs.observations(spark, tables))
    return relational.project(
        observations, *series.KEY_COLUMNS, "value", release="release_id"
    )


def filter_equals(spark: SparkSession, tables: str) -> DataFrame:
    """Filter observations to the series and period used in the joined report."""
    observations = project(spark, tables)
    return relational.filter_equals(
        observations, series_id=REPORT_SERIES_ID, period=REPORT_PERIOD
    )


def filter_between(spark: SparkSession, tables: str) -> DataFrame:
    """Filter observations to the year range used for summary statistics."""
    observations = project(spark, tables)
    return relational.filter_between(
        observations, "year", series.FIRST_YEAR, series.LAST_YEAR
    )


def distinct_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct series and release pairs."""
    return relational.distinct_keys(project(spark, tables), "series_id", "release")


def group_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the values per series and year."""
    observations = inputs.observations(spark, tables)
    return cast_decimals_to_double(
        relational.group_sum(observations, ["series_id", "year"], "value")
    )


def column_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean of all observed values."""
    return relational.column_mean(inputs.observations(spark, tables), "value")


def column_stddev(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the sample standard deviation of all observed values."""
    return relational.column_stddev(inputs.observations(spark, tables), "value")


def join_on_key(spark: SparkSession, tables: str) -> DataFrame:
    """Join each yearly total with all national population records for the same year."""
    population = inputs.read_national_records(spark, tables).select(
        "year", "population"
    )
    return relational.join_on_key(group_sum(spark, tables), population)


def top_per_group(spark: SparkSession, tables: str) -> DataFrame:
    """Return the series with the highest total for each year."""
    order_by = [F.desc_nulls_last("value"), F.asc_nulls_last("series_id")]
    return relational.top_per_group(group_sum(spark, tables), ["year"], order_by)


def sort_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Sort the yearly totals by series, then by descending value, then by year."""
    order_by = ["series_id", "value", "year"]
    return relational.sort_rows(group_sum(spark, tables), order_by, [True, False, True])


def first_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20,000 largest yearly totals."""
    totals = group_sum(spark, tables)
    order_by = ["value", "series_id", "year"]
    return relational.first_rows(
        totals, series.LISTING_ROW_LIMIT, order_by, [False, True, True]
    )


def write_csv_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the yearly totals as CSV and read them back."""
    return versioned.write_csv_report(
        group_sum(spark, tables), scratch_folder(spark, "totals")
    )


def decode_text(spark: SparkSession, tables: str) -> DataFrame:
    """Decode each directory listing page as UTF-8, dropping invalid bytes."""
    pages = read_table(spark, tables, "listing_pages")
    return pages.select("url", text.decode_text(F.col("body")).alias("text"))


def drop_navigation_links(spark: SparkSession, tables: str) -> DataFrame:
    """Extract links from directory listings, excluding sort and parent directory links."""
    return links.drop_navigation_links(links.extract_links(inputs.pages(spark, tables)))


def keep_descendant_links(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve links to absolute URLs and keep those under their source page's path."""
    return links.keep_descendant_links(
        links.resolve_links(drop_navigation_links(spark, tables))
    )


def describe_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listed entry's name and whether it is a directory."""
    return links.describe_entries(keep_descendant_links(spark, tables))


def target_key(spark: SparkSession, tables: str) -> DataFrame:
    """Return each tracked file's stored and expected keys; the latter is null if not listed."""
    listed_files = inputs.walk(spark, tables).files()
    expected_keys = relational.project(
        listed_files, *reconcile.FILE_KEY_COLUMNS, expected_key="target_key"
    )
    tracked_files = read_table(spark, tables, "sync_state").drop("last_modified")
    return tracked_files.join(expected_keys, reconcile.FILE_KEY_COLUMNS, "left")


def read_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Read the latest committed manifest version, which is the starting state of a sync cycle."""
    return manifest.read_manifest(spark, inputs.manifest(spark, tables).folder)


def copy_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the store by downloading each tracked file to its key, skipping version checks."""
    tracked_files = read_table(spark, tables, "sync_state").select("url", "target_key")
    store = ObjectStore(spark, scratch_folder(spark, "store"))
    return inputs.hosts(spark, tables).download(tracked_files, store)


def delete_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Delete all tracked objects from the store, reporting an error for each failed deletion."""
    tracked_keys = relational.project(
        read_table(spark, tables, "sync_state"), object_key="target_key"
    )
    return inputs.store(spark, tables).delete(tracked_keys)


def _read_raw_records(spark: SparkSession, tables: str) -> DataFrame:
    population_docs = read_documents(spark, tables, "population_docs").select(
        "doc_id", "body"
    )
    return cleaning.explode_records(documents.extract_raw_records(population_docs))
