"""Tests for reading raw files and overwriting tables and reports."""

from __future__ import annotations

import gzip
import json
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from statmirror.jobs import ingest, wide_join
from statmirror.jobs.reports import ReportSettings, read_published_reports, run_reports
from statmirror.operators import series_files
from statmirror.operators.cleaning import clean_table, explode_records, flatten_struct
from statmirror.operators.documents import population_records
from statmirror.operators.series_files import parse_lines, split_lines
from statmirror.plans.series_files import best_year_changes, upsert_observations
from statmirror.session import changed_settings
from statmirror.sources import files
from statmirror.sources.manifest import Manifest
from statmirror.sources.roots import InvalidRootsError, read_roots
from statmirror.sources.store import ObjectStore
from statmirror.sources.tables import read_table
from statmirror.sources.versioned import (
    CsvReport,
    MissingTableError,
    VersionedTable,
    write_csv_report,
)
from tests import awkward_tables
from tests.awkward_tables import HEADER
from tests.support import assert_rows, write_tables


def test_infers_numeric_type_for_padded_values(spark, tmp_path):
    (tmp_path / "series.0.Current").write_text(
        "Series ID  \t  value\nA  \t  1.5\nB  \t     \n"
    )
    df = clean_table(files.read_delimited(spark, str(tmp_path)))
    assert df.dtypes == [("series_id", "string"), ("value", "double")]
    assert_rows(df, [("A", 1.5), ("B", None)])


def test_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a").write_text("year\tvalue\n2016\t6\n")
    (tmp_path / "b").write_text("value\tyear\n7\t2017\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_delimited(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("line", "is_shared"),
    [
        ('7\t""', True),
        ('7\t"a\t\\"b"', True),
        ('7\t"a\nb"', False),
        ('7\t"a\\"\n8\t\\"b"', False),
        ("7\ta\rb", False),
        ("\t", False),
        ("n\tnote", False),
    ],
)
def test_large_file_is_splittable_only_with_one_record_per_line(
    spark, tmp_path, monkeypatch, line, is_shared
):
    (tmp_path / "large").write_bytes(
        ("n\tnote\n" + "1\tplain\n" * 500 + f"{line}\n").encode()
    )
    unsplit_df = files.read_delimited(spark, str(tmp_path), multiline=True)
    monkeypatch.setattr(files, "TASK_BYTES", 1000)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = files.read_delimited(spark, str(tmp_path), multiline=True)
        assert (df.rdd.getNumPartitions() > 1) == is_shared
        assert df.dtypes == unsplit_df.dtypes
        assert_rows(df, unsplit_df.collect())


def test_reads_multiline_json(spark, tmp_path):
    (tmp_path / "d.json").write_text(
        json.dumps({"data": [{"Year": 1}, {"Year": 2}]}, indent=2)
    )
    documents = files.read_json_document(spark, str(tmp_path))
    assert_rows(flatten_struct(explode_records(documents)), [(1, 1), (2, 2)])


def test_json_directory_is_listed_on_executors(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.json").write_text(json.dumps({"n": i}))
    documents = files.read_json_document(spark, str(tmp_path), "n int")
    assert not [file for file in documents.inputFiles() if file.endswith(".json")]
    with_path_df = files.read_json_document(
        spark, str(tmp_path), "n int", path_column="file"
    )
    assert_rows(with_path_df, [(i, f"{tmp_path}/{i}.json") for i in range(40)])


def test_directory_and_glob_reads_match_across_json_formats(spark, tmp_path):
    contents = {
        "plain": b'{"path": 1}',
        "deep/er/array": b'[{"path": 2}, {"path": 3}]',
        "packed.gz": gzip.compress(b'{"path": 4}'),
        "marked": '{"path": 5}'.encode("utf-8-sig"),
        "wide": '{"path": 6}'.encode("utf-16"),
        "empty": b"",
        "blank": b" \n",
        **dict.fromkeys(["_SUCCESS", ".hidden", "deep/_temporary/a"], b'{"path": 0}'),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    for path in (str(tmp_path), f"{tmp_path}/*"):
        assert_rows(files.read_json_document(spark, path), [(i,) for i in range(1, 7)])


# These malformed inputs are synthetic.
@pytest.mark.parametrize("text", ['{"n": 1', '{"n": "one"}', '[{"n": 1}, null]', "7"])
def test_malformed_json_fails_job(spark, tmp_path, text):
    (tmp_path / "d.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD|Not a JSON object"):
        files.read_json_document(spark, str(tmp_path), "n int").collect()


def test_parsed_lines_are_independent_of_split_size(spark, tmp_path):
    for file_id, _, _, content in awkward_tables.build()["series_files"]:
        (tmp_path / f"file {file_id}").write_bytes(content.encode())

    def read_and_parse(split_bytes: int):
        return parse_lines(files.read_series_lines(spark, str(tmp_path), split_bytes))

    assert_rows(read_and_parse(37), read_and_parse(10**6).collect())


@pytest.mark.parametrize("rows", [3, 400_000])
def test_parsing_is_independent_of_file_name_and_size(spark, tmp_path, rows):
    content = (HEADER + "A\t2013\tQ01\t1\n" * rows).encode()
    for name in ("a.gz", "_b", ".c"):
        (tmp_path / name).write_bytes(content)
    (tmp_path / "real.gz").write_bytes(gzip.compress(content, compresslevel=0))
    lines_df = parse_lines(files.read_series_lines(spark, str(tmp_path)))
    by_name = lines_df.groupBy(F.substring_index("path", "/", -1))
    summary_df = by_name.agg(
        F.count_if(F.col("kind") == "row"), F.max("line_no"), F.max("reason")
    )
    expected_valid = [(name, rows, rows + 1, None) for name in ("a.gz", "_b", ".c")]
    assert_rows(summary_df, [*expected_valid, ("real.gz", 0, 1, "missing_column")])


def test_reports_exclude_deleted_series_file_in_copied_store(spark, tmp_path):
    store = ObjectStore(spark, str(tmp_path / "store"))
    for name in ("gone", "kept"):
        store.bucket.write(f"s/{name}", [f"{HEADER}{name}\t2013\tQ01\t1".encode()])
    store.bucket.write("p", [b'{"data": []}'])
    store.delete(spark.createDataFrame([("s/gone",)], "object_key string"))
    copy_dir = shutil.copytree(
        store.folder, tmp_path / "copy", copy_function=shutil.copyfile
    )

    reports = run_reports(
        spark, f"{copy_dir}/objects/s", f"{copy_dir}/objects/p", str(tmp_path / "out")
    )
    assert_rows(reports.best_year.select("series_id"), [("kept",)])
    assert files.read_whole_files(spark, f"{copy_dir}/objects/s/gone").isEmpty()
    assert_rows(
        ObjectStore(spark, str(copy_dir)).list().select("object_key"),
        [("p",), ("s/kept",)],
    )


def test_wide_join_preserves_extra_columns_and_json_fields(spark, tmp_path):
    series_dir = tmp_path / "series"
    json_path = tmp_path / "population.json"
    series_dir.mkdir()
    (series_dir / "a").write_text(f"Src.Code\tNation\t{HEADER}abc \tx\tA\t2013\tQ01\t1")
    (series_dir / "b").write_text(f"\tPath\t{HEADER}y\t \tB\t2013\tQ01\t2")
    record = '"Year": 2013, "Population": 5, "year": " k ", '
    record += '"Nation": 1, "nation": [1], "Nation": "n"'
    json_path.write_text(f'{{"data": [{{{record}}}]}}')

    table = wide_join.join_all_columns(
        spark, str(series_dir), str(json_path), str(tmp_path / "out")
    )
    extra_columns = [
        "unnamed",
        "nation",
        "path_2",
        "src.code",
        "nation_2",
        "nation_3",
        "year_2",
    ]
    assert table.rows.columns == [*wide_join.TYPED_COLUMNS, *extra_columns]
    json_fields = ["nation=[1]", "nation=n", "year=k"]
    assert_rows(
        table.with_entries().select(
            "series_id", "population", "other_cells", "other_members"
        ),
        [
            ("A", 5, ["nation=x", "src.code=abc"], json_fields),
            ("B", 5, ["=y"], json_fields),
        ],
    )


def test_field_with_duplicate_nested_keys_is_null_and_row_is_retained(spark):
    body = '{"data": [{"Year": 2013, "Population": {"a": 1, "a": 2}}]}'
    records_df = population_records(spark.createDataFrame([(body,)], "body string"))
    assert_rows(records_df.select("year", "population"), [(2013, None)])


@pytest.mark.parametrize("lines", [1, 7])
def test_block_splitting_preserves_lines_and_inferred_schemas(spark, awkward, lines):
    files_df = read_table(spark, awkward, "series_files")
    blocks_df = series_files.cut_into_blocks(files_df, lines)
    assert blocks_df.count() > 4 * files_df.count()
    assert_rows(
        parse_lines(split_lines(blocks_df)),
        parse_lines(split_lines(files_df)).collect(),
    )
    schemas = series_files.infer_schemas(files_df, "file_id").collect()
    assert_rows(series_files.infer_schemas(blocks_df, "file_id"), schemas)


def test_reports_overwrite_previous_run_and_record_rejected_input(spark, tmp_path):
    series_dir = tmp_path / "series"
    json_path = tmp_path / "population.json"
    output_dir = str(tmp_path / "out")
    series_dir.mkdir()
    (series_dir / "plain.gz").write_text(
        f"{HEADER}A\t2013\tQ01\t1\nA\t2014\tQ01\t9\textra\n"
    )
    (series_dir / "page").write_text("<html>")
    (series_dir / "nothing").touch()
    (series_dir / "_SUCCESS").touch()

    def run_and_collect_rejects(body: str) -> list[tuple]:
        json_path.write_text(body)
        run_reports(
            spark,
            str(series_dir),
            str(json_path),
            output_dir,
            ReportSettings(series_id="A"),
        )
        rejected_df = VersionedTable(
            spark, f"{output_dir}/rejected", "path string, reason string"
        ).read()
        return sorted(
            rejected_df.select(F.substring_index("path", "/", -1), "reason").collect()
        )

    series_rejects = [("_SUCCESS", "empty"), ("nothing", "empty")]
    series_rejects += [("page", "missing_column"), ("plain.gz", "overlong_line")]
    assert run_and_collect_rejects('{"data": [') == [
        *series_rejects,
        ("population.json", "invalid_document"),
    ]
    assert_rows(
        read_published_reports(spark, output_dir).population_stats, [(None,) * 4]
    )
    assert (
        run_and_collect_rejects('{"data": [{"Year": "2013", "Population": 7.9}]}')
        == series_rejects
    )
    assert_rows(
        read_published_reports(spark, output_dir).population_stats,
        [(7.0, None, "7.00", None)],
    )
    assert_rows(read_published_reports(spark, output_dir).best_year, [("A", 2013, 1.0)])
    assert_rows(
        read_published_reports(spark, output_dir).series_population,
        [("A", 2013, "Q01", 1.0, 7)],
    )


@pytest.fixture
def landed_tables(tmp_path) -> str:
    timestamp = datetime(2024, 3, 1)
    existing_rows = [
        (series_id, "2013", "Q01", "1", None, 1, timestamp) for series_id in "AB"
    ]
    landed_files = [
        (1, "good", timestamp, f"{HEADER}A\t2014\tQ01\t2\n\t2014\tQ01\t3"),
        (2, "bad", timestamp, ""),
    ]
    return write_tables(tmp_path, observations=existing_rows, series_files=landed_files)


def test_upsert_quarantines_invalid_rows_and_is_idempotent(
    spark, landed_tables, tmp_path
):
    merged_df = upsert_observations(spark, landed_tables, str(tmp_path / "out"))
    lines_df = VersionedTable(
        spark, f"{tmp_path}/out/landed", "file_id bigint, reason string"
    ).read()
    assert_rows(
        lines_df.select("file_id", "reason").dropna(),
        [(1, "missing_key"), (2, "empty")],
    )

    schema = "series_id string, year int, period string, value decimal(15,3)"
    table = VersionedTable(spark, f"{tmp_path}/out/current_values", schema)
    landed_df = split_lines(read_table(spark, landed_tables, "series_files"))
    rerun_df = ingest.upsert_series(table, landed_df, str(tmp_path / "again"))
    assert_rows(rerun_df.select("action"), [("kept",), ("kept",), ("unchanged",)])
    assert_rows(table.read(), merged_df.drop("previous_value", "action").collect())


def test_best_year_report_includes_unchanged_series(spark, landed_tables, tmp_path):
    changes_df = best_year_changes(spark, landed_tables, str(tmp_path / "out"))
    report = CsvReport(
        spark, str(tmp_path / "out"), "series_id string, year int, value double"
    )
    assert_rows(changes_df, [("A", 2013, 1.0, 2014, 2.0)])
    assert_rows(report.read(), [("A", 2014, 2.0), ("B", 2013, 1.0)])


def test_invalid_documents_are_quarantined_with_raw_body(spark, tmp_path):
    bodies = [
        (1, '{"data": [{"Year": 2013}]}'),
        (2, '{"data": []}'),
        (3, '{"data": [], "x": NaN}'),
    ]
    documents = spark.createDataFrame(bodies, "id int, body string")
    records_df = ingest.load_population(documents, str(tmp_path))
    stored_df = VersionedTable(
        spark, str(tmp_path), "id int, body string, kind string"
    ).read()
    assert_rows(records_df.select("id", "year"), [(1, 2013)])
    assert_rows(stored_df.filter("kind = 'rejected'").drop("kind"), bodies[2:])


def test_csv_report_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "\\",
        "\\N",
        "null",
        "#",
        "a\nb",
        "a\r\nb",
        "\r",
    ]
    rows = [(left, right) for left in [*texts, "é😀", "x" * 100_000] for right in texts]
    report_df = spark.createDataFrame(rows, "a string, b string")
    assert_rows(write_csv_report(report_df, str(tmp_path)), rows)


def test_large_single_partition_report_is_read_back_in_parallel(spark, tmp_path):
    report_df = write_csv_report(spark.range(600_000, numPartitions=1), str(tmp_path))
    assert report_df.rdd.getNumPartitions() > 1
    assert_rows(
        report_df.agg(F.count("*"), F.sum("id")), [(600_000, sum(range(600_000)))]
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "stopped").isNull())
        )
    assert_rows(table.read(), [(0,), (1,)])
    assert_rows(table.replace(spark.range(1)), [(0,)])


def test_ignores_version_without_success_marker(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    table.replace(spark.range(5))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_rows(table.read(), [(0,)])


def test_rejects_incomplete_and_duplicate_roots(spark, tmp_path):
    (tmp_path / "roots.jsonl").write_text(
        '{"root_id": 1, "base_url": "https://h.example/"}\n' * 2
    )
    with pytest.raises(
        InvalidRootsError, match="2 lack target_prefix, .*1 repeat root_id"
    ):
        read_roots(spark, str(tmp_path / "roots.jsonl"))


def test_distinguishes_missing_manifest_from_empty_manifest(spark, tmp_path):
    with pytest.raises(MissingTableError):
        Manifest(spark, str(tmp_path)).read()
    assert Manifest.create(spark, str(tmp_path)).read().isEmpty()
    with pytest.raises(FileExistsError):
        Manifest.create(spark, str(tmp_path))
