"""Parse and validate JSON documents from the population API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmirror.functions.numbers import parse_value, parse_year, to_integer
from statmirror.functions.reuse import prevent_filter_pushdown, evaluate_once
from statmirror.functions.text import text_or_null, trim_space
from statmirror.operators.cleaning import explode_records, flatten_struct
from statmirror.operators.relational import latest_per_group
from statmirror.operators.skew import join_lookup
from statmirror.session import apply_default_settings

NATIONAL_KEY = "data/population/national.json"

# Schema of one record. The variant type distinguishes JSON numbers from numeric strings.
RECORD_SCHEMA = (
    "struct<`Nation ID`: variant, Nation: variant, Year: string, Population: variant>"
)

# Without this, a duplicate key in one nested object would invalidate the whole document.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def get_latest_ids(versions: DataFrame, id_column: str) -> DataFrame:
    """Return the ID of the most recently landed version of each ``object_key``."""
    return latest_per_group(versions, ["object_key"], ["landed_at", id_column]).select(
        id_column
    )


def latest_versions(versions: DataFrame, id_column: str) -> DataFrame:
    """Return the latest version of each ``object_key``, selected by ID to avoid sorting content."""
    return join_lookup(
        versions, get_latest_ids(versions, id_column), [id_column], "semi"
    )


def get_latest_document(
    documents: DataFrame, object_key: str = NATIONAL_KEY
) -> DataFrame:
    """Return the latest version of one key without reading the other versions' bodies."""
    versions = documents.filter(F.col("object_key") == object_key)
    latest_id = versions.agg(F.max(F.struct("landed_at", "doc_id"))["doc_id"])
    return versions.filter(F.col("doc_id") == latest_id.scalar())


def parse_data_array(body: Column, record_schema: str) -> Column:
    """Parse ``data`` from a single complete JSON object; null unless it is an array of objects."""

    def validate_elements(elements: Column) -> Column:
        return F.when(F.forall(elements, F.isnotnull), elements)

    return evaluate_once(
        _parse_strict_object(body, f"array<{record_schema}>")["data"], validate_elements
    )


def parse_documents(
    documents: DataFrame, include_all_fields: bool = False
) -> DataFrame:
    """Add ``records``, the typed ``data`` array parsed from ``body``, or null if it is invalid.

    With ``include_all_fields``, each record gets an ``other_members`` map of every field except
    Year and Population. String values are trimmed, and other values are kept as JSON.
    """
    apply_default_settings(documents.sparkSession, JSON_SETTINGS)
    records = F.transform(parse_data_array(F.col("body"), RECORD_SCHEMA), _parse_record)
    if include_all_fields:
        field_maps = parse_data_array(F.col("body"), "map<string, string>")
        records = F.zip_with(records, field_maps, _with_other_members)
    return documents.withColumn("records", records)


def extract_raw_records(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with ``data``, an array of records with all four fields as raw strings."""

    def cast_fields_to_string(record: Column) -> Column:
        names = StructType.fromDDL(RECORD_SCHEMA).names
        return F.struct(*(record[name].cast("string").alias(name) for name in names))

    apply_default_settings(documents.sparkSession, JSON_SETTINGS)
    data = F.transform(
        parse_data_array(F.col("body"), RECORD_SCHEMA), cast_fields_to_string
    )
    return documents.withColumn("data", data).drop("body")


def get_valid_documents(documents: DataFrame) -> DataFrame:
    """Return the valid documents, with ``records`` in place of ``body``."""
    parsed = prevent_filter_pushdown(parse_documents(documents).drop("body"))
    return parsed.filter(F.col("records").isNotNull())


def flatten_records(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Flatten records to ``position``, ``nation_id``, ``nation``, ``year`` and ``population``.

    With ``keep_empty``, a document with no records produces one row with a null ``position``.
    """
    return flatten_struct(explode_records(parsed, "records", keep_empty))


def population_records(documents: DataFrame) -> DataFrame:
    """Return one row per record across all valid documents."""
    return flatten_records(parse_documents(documents).drop("body"))


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return each document's validation result and error counts, flagging the latest per key."""
    records = F.col("records")
    with_year = F.filter(records, lambda record: record["year"].isNotNull())
    valid_records = F.filter(with_year, lambda record: record["population"].isNotNull())
    keys = F.transform(
        with_year, lambda record: F.concat_ws(":", record["year"], record["nation_id"])
    )
    with_counts = parse_documents(documents).withColumns(
        {
            "records": F.array_size(records),
            "bad_records": F.array_size(records) - F.array_size(valid_records),
            "repeated_years": F.array_size(with_year)
            - F.array_size(F.array_distinct(keys)),
        }
    )
    verdict = (
        F.when(records == 0, "empty")
        .when(F.col("bad_records") > 0, "bad_records")
        .when(records > 0, "ok")
        .when(_parse_strict_object(F.col("body"), "string").isNull(), "not_json")
        .otherwise("no_data")
    )
    counts = [
        F.col(name).cast("bigint")
        for name in ("records", "bad_records", "repeated_years")
    ]
    latest_ids = get_latest_ids(documents, "doc_id")
    return (
        with_counts.select("doc_id", "object_key", verdict.alias("verdict"), *counts)
        .join(
            latest_ids.select("doc_id", F.lit(True).alias("is_current")),
            "doc_id",
            "left",
        )
        .fillna({"is_current": False})
    )


def _parse_strict_object(body: Column, data_type: str) -> Column:
    """Parse the body as a struct; null unless it is one object with ``data`` of the given type.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the body
    is wrapped in an array whose second and last element must be a sentinel that we append.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(
        F.lit('{"parts":['), body, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    schema = f"parts array<struct<data: {data_type}, seal: string>>, corrupt string"

    def unwrap(parsed: Column) -> Column:
        parts = parsed["parts"]
        is_valid = parsed["corrupt"].isNull() & (F.get(parts, 1)["seal"] == sentinel)
        return F.when(is_valid, F.get(parts, 0))

    return evaluate_once(F.from_json(wrapped, schema, _STRICT_JSON), unwrap)


def _parse_record(record: Column) -> Column:
    return F.struct(
        _parse_text_member(record["Nation ID"]).alias("nation_id"),
        _parse_text_member(record["Nation"]).alias("nation"),
        parse_year(record["Year"]).alias("year"),
        _parse_count_member(record["Population"]).alias("population"),
    )


def _with_other_members(record: Column, members: Column) -> Column:
    # Keep the last value of a duplicate key, consistent with the typed fields.
    keys = F.reverse(F.map_keys(members))
    values = F.reverse(F.map_values(members))
    other_keys = F.array_except(keys, F.lit(["Year", "Population"]))
    last_values = F.transform(
        other_keys, lambda key: values[F.array_position(keys, key) - 1]
    )
    other_fields = F.map_from_arrays(other_keys, F.transform(last_values, text_or_null))
    return record.withField("other_members", other_fields)


def _parse_text_member(value: Column) -> Column:
    text = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return evaluate_once(text, trim_space)


def _parse_count_member(value: Column) -> Column:
    json_type = F.schema_of_variant(value)
    from_text = to_integer(parse_value(value.cast("string")))
    return F.when(json_type == "STRING", from_text).when(
        json_type != "BOOLEAN", to_integer(value)
    )
