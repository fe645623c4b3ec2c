from __future__ import annotations

import random

import pytest

from statmirror.llm import queries, queries_sql
from statmirror.llm.line_dedup import deduplicate_lines, drop_repeated_lines, winnow
from tests.llm.support import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows


def brute_force(rows, min_run):
    def iter_runs(key, text):
        lines = enumerate((text or "").encode().split(b"\n") if key is not None else [])
        lines = [(index, line.strip()) for index, line in lines if line.strip()]
        for size in range(1, min_run + 1):
            for start in range(len(lines) - size + 1):
                indices, run = zip(*lines[start : start + size])
                is_long_run = len(b" ".join(run).split()) > 50
                yield indices, run, is_long_run or size in (min_run, len(lines))

    first_seen = {}
    for key, text in rows:
        for indices, run, _ in iter_runs(key, text):
            first_seen[run] = min(
                first_seen.get(run, (key, indices[0])), (key, indices[0])
            )
    for key, text in rows:
        removable = [
            (indices, run)
            for indices, run, eligible in iter_runs(key, text)
            if eligible
        ]
        duplicates = [
            indices for indices, run in removable if first_seen[run] < (key, indices[0])
        ]
        removed = {
            line
            for indices in duplicates
            for line in range(indices[0], indices[-1] + 1)
        }
        lines = [] if text is None else text.split("\n")
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        yield key, text and deduped_text, len(lines), len(removed), sorted(removed)


def test_query_matches_reference_sql(spark, sample_tables):
    result_df = queries.deduplicate_lines(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, queries_sql.DEDUPLICATED_LINES)


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_finds_all_duplicate_runs(spark, min_run):
    rng = random.Random(min_run)
    lines = ["a", " a\r", "b", "c", "d", "e", "", " "]
    rows = [
        (key, "\n".join(rng.choices(lines, k=rng.randint(0, 30)))) for key in range(120)
    ]
    rows += [*make_edge_case_rows(), (500, "again\n" * 3000)]
    assert_rows(
        deduplicate_lines(documents(spark, rows), min_run), brute_force(rows, min_run)
    )


def test_removes_short_duplicate_runs_if_over_word_threshold_or_whole_document(spark):
    over_limit, at_limit, left, right = (
        generate_text(n, n, per_line=n) for n in (51, 50, 25, 26)
    )
    cases = [
        ("one", []),
        ("two\nlines", []),
        (f"title\n{over_limit}\n{at_limit}\n{left}\n{right}", []),
        (" one\r\n", [0]),
        ("two\n\nlines", [0, 1, 2]),
        ("title", [0]),
        (f"a\n{over_limit}\nb", [1]),
        (f"c\ntitle\n{over_limit}\nd", [1, 2]),
        (f"e\n{left}\n\n{right}\nf", [1, 2, 3]),
        (f"g\n{at_limit}\nh\n{right}\n{left}", []),
        ("one\ni\ntwo\nlines", []),
    ]
    texts, expected_removed = zip(*cases)
    result_df = deduplicate_lines(documents(spark, list(enumerate(texts))))
    assert_rows(
        result_df.select("doc_id", "removed_lines"), enumerate(expected_removed)
    )


@pytest.mark.parametrize("min_run", [3, 5])
def test_finds_short_runs_without_broadcast_joins(spark, as_if_large, min_run):
    rng = random.Random(min_run)
    lines = [
        generate_text(n, n, per_line=99) for n in (0, 1, 2, 3, 12, 24, 25, 26, 50, 51)
    ]
    rows = [
        (key, "\n".join(rng.choices(lines, k=rng.randint(0, 7)))) for key in range(150)
    ]
    assert_rows(
        deduplicate_lines(documents(spark, rows), min_run), brute_force(rows, min_run)
    )


def test_drop_repeated_lines_preserves_columns_and_drops_only_emptied_rows(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\n\nc\n"), (3, "x\na\nb\nc\ny")]
    rows += [(4, "a\nb"), (5, ""), (6, None), (7, "a\nc"), (8, "a\nb\nz")]
    expected = [(1, "a\nb\nc"), (3, "x\ny"), *rows[4:]]
    deduped_df = drop_repeated_lines(documents(spark, rows))
    assert deduped_df.columns == documents(spark, expected).columns
    assert_rows(deduped_df, documents(spark, expected).collect())


def test_winnowing_density_is_about_two_over_window_size_plus_one(spark):
    n_fingerprints = winnow(
        documents(spark, [(1, generate_text(1, 8000, per_line=4))]), 7
    ).count()
    assert n_fingerprints == pytest.approx(2000 * 2 / 8, rel=0.1)


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0
