"""Statistics, growth, trends and revisions of population records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmirror.functions.numbers import format_thousands, safe_divide, sample_stddev
from statmirror.operators.documents import flatten_records
from statmirror.operators.series import FIRST_YEAR, LAST_YEAR
from statmirror.operators.skew import SkewAwareWindow
from statmirror.scratch import materialize

NATION_KEY = ["object_key", "nation_id"]


def population_stats(
    records: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    formatted: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of populations in a year range.

    Returns one row, or one per ``by`` group, even if no records fall in the range.
    ``formatted`` adds the mean and standard deviation as human-readable strings.
    """
    population = F.when(
        F.col("year").between(first_year, last_year), F.col("population")
    )
    mean = F.avg(population)
    stddev = sample_stddev(population)
    stats_to_format = {"mean_text": mean, "stddev_text": stddev} if formatted else {}
    return records.groupBy(*by).agg(
        F.count(population).alias("records"),
        mean.alias("mean_population"),
        stddev.alias("stddev_population"),
        *(format_thousands(stat).alias(name) for name, stat in stats_to_format.items()),
    )


def yearly_population(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the maximum positive population for each group and year."""
    valid_records = records.filter(
        F.col("year").between(0, 9999) & (F.col("population") > 0)
    )
    return valid_records.groupBy(*by, "year").agg(
        F.max("population").alias("population")
    )


def compute_growth(records: DataFrame) -> DataFrame:
    """Compute each nation's change and compound annual growth since its previous available year."""
    window = Window.partitionBy(*NATION_KEY).orderBy("year")
    population = F.col("population")
    previous = F.lag("population").over(window)
    previous_year = F.lag("year").over(window)
    return yearly_population(records, NATION_KEY).withColumns(
        {
            "previous_year": previous_year,
            "change": population - previous,
            "yearly_growth": F.pow(
                population / previous, 1 / (F.col("year") - previous_year)
            )
            - 1,
        }
    )


def project_trend(
    records: DataFrame, years_ahead: int = 2, min_years: int = 3
) -> DataFrame:
    """Estimate each nation's missing and future years with a least-squares linear fit.

    The sums use exact decimals, so a constant population has a slope of exactly 0. Years have at
    most four digits, which bounds the size of the collected list.
    """
    year = F.col("year").cast("decimal(5)")
    population = F.col("population").cast("decimal(19)")
    count = F.count("*").cast("decimal(5)")
    sum_of_years = F.sum(year)
    covariance = count * F.sum(year * population) - sum_of_years * F.sum(population)
    variance = count * F.sum(year * year) - sum_of_years * sum_of_years
    trends = (
        yearly_population(records, NATION_KEY)
        .groupBy(*NATION_KEY)
        .agg(
            safe_divide(covariance, variance).alias("slope"),
            safe_divide(sum_of_years, count).alias("mean_year"),
            safe_divide(F.sum(population), count).alias("mean_population"),
            F.count("*").alias("fitted_years"),
            F.collect_list("year").alias("years"),
        )
        .filter(F.col("fitted_years") >= min_years)
    )
    year_range = F.sequence(F.array_min("years"), F.array_max("years") + years_ahead)
    estimate = F.col("mean_population") + F.col("slope") * (
        F.col("year") - F.col("mean_year")
    )
    targets = trends.withColumn("year", F.explode(F.array_except(year_range, "years")))
    return targets.select(
        *NATION_KEY, "year", estimate.alias("estimate"), "slope", "fitted_years"
    )


def revisions(valid_documents: DataFrame) -> DataFrame:
    """Return the values each valid document added, removed or revised since its previous version.

    Each record is treated as the new value for its own document and the old value for the next
    one, so a single aggregation compares all consecutive versions.
    """
    documents = materialize(valid_documents, "documents")
    versions = documents.select("object_key", "landed_at", "doc_id")
    version_pairs = (
        SkewAwareWindow(versions, ["object_key"], "landed_at", "doc_id")
        .with_previous(versions)
        .select(
            "object_key", "doc_id", F.col("previous.doc_id").alias("previous_doc_id")
        )
        .filter(F.col("previous_doc_id").isNotNull())
        .withColumn("source_id", F.explode(F.array("doc_id", "previous_doc_id")))
        .join(
            documents.select(F.col("doc_id").alias("source_id"), "records"), "source_id"
        )
    )
    is_new = F.col("source_id") == F.col("doc_id")
    keys = ["doc_id", "nation_id", "year", "object_key", "previous_doc_id"]
    comparison = (
        flatten_records(version_pairs)
        .dropna(subset=["year", "population"])
        .groupBy(*keys)
        .agg(
            F.max(F.when(~is_new, F.col("population"))).alias("old_population"),
            F.max(F.when(is_new, F.col("population"))).alias("new_population"),
        )
    )
    old = F.col("old_population")
    new = F.col("new_population")
    change = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    return comparison.filter(~old.eqNullSafe(new)).select(
        *keys, change.alias("change"), old, new
    )
