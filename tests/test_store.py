"""Tests for the object store: arbitrary keys, complete listings and atomic writes."""

from __future__ import annotations

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F

from statmirror.sources.archive import ArchivedStore
from statmirror.sources.listing import list_files
from statmirror.sources.markers import set_delete_marker
from statmirror.sources.store import LOCKED_ERROR, ObjectStore
from tests.support import assert_rows, get_physical_plan

EDGE_CASE_KEYS = [
    "a",
    "a/b",
    "a/b/c",
    "_x",
    ".x",
    "a b/%20+?*:é",
    "../out",
    "a//b",
    "a/",
    "/",
    "",
    "n\0",
]
EDGE_CASE_KEYS += ["x.gz", "l" * 300, "d" * 100 + "/f", ".deleted/_x", "e/.deleted"]


@pytest.fixture
def store(spark, tmp_path):
    return ObjectStore(spark, str(tmp_path / "a store"))


def objects(spark, contents: dict[str, bytes]):
    return spark.createDataFrame(
        list(contents.items()), "object_key string, content binary"
    )


def test_writes_lists_and_reads_edge_case_keys(spark, store, tmp_path):
    contents = {key: key.encode() for key in EDGE_CASE_KEYS}
    store.fill(objects(spark, contents))
    assert_rows(
        store.list(), [(key, len(content), False) for key, content in contents.items()]
    )
    keys_df = objects(spark, {**contents, "absent": b""}).select("object_key")
    assert_rows(store.read(keys_df), contents.items())
    assert [path.name for path in tmp_path.iterdir()] == ["a store"]


def test_list_by_prefix_includes_edge_case_keys(spark, store):
    store.fill(objects(spark, dict.fromkeys(EDGE_CASE_KEYS, b"")))
    prefixes = ["a/", "a/b/", "../", "/", "a//", "d" * 100 + "/", "none/", ".deleted/"]
    prefixes_df = spark.createDataFrame(
        [(prefix,) for prefix in prefixes], "prefix string"
    )
    assert_rows(
        store.list(prefixes_df).select("prefix", "object_key"),
        [
            (prefix, key)
            for prefix in prefixes
            for key in EDGE_CASE_KEYS
            if key.startswith(prefix)
        ],
    )


def test_delete_skips_locked_objects_and_write_recreates_deleted_key(spark, store):
    objects_df = objects(spark, {"free": b"1", "held": b"2", "absent": b""})
    store.fill(objects_df.filter("object_key != 'absent'"))
    store.lock(objects_df.filter("object_key = 'held'"))

    expected = [
        ("free", False, None),
        ("held", True, LOCKED_ERROR),
        ("absent", False, None),
    ]
    for _ in range(2):
        assert_rows(store.delete(objects_df), expected)
    assert_rows(store.list(), [("held", 1, True)])
    assert_rows(store.read(objects_df.select("object_key")), [("held", b"2")])
    assert_rows(store.reclaimable().select("object_key"), [("free",)])

    store.fill(objects(spark, {"free": b"333", "held": b"44"}))
    assert_rows(store.list(), [("free", 3, False), ("held", 2, True)])
    assert store.reclaimable().isEmpty()


@pytest.mark.parametrize("piece_bytes", [1, 3, 7, 1000])
def test_splits_repeat_header_and_contain_each_data_line_once(
    spark, store, piece_bytes
):
    contents = {"open": b"header\na\n\nlong line\nb", "closed": b"h\r\na\r\n"}
    contents |= {"bare": b"h", "empty": b""}
    store.fill(objects(spark, contents))
    all_splits = store.read_in_pieces(
        store.list().select("object_key"), piece_bytes
    ).collect()
    for key, content in contents.items():
        lines = content.splitlines(keepends=True)
        splits = [
            text.splitlines(keepends=True)
            for split_key, text in all_splits
            if split_key == key
        ]
        assert splits and all(split[:1] == lines[:1] for split in splits)
        assert sorted(line for split in splits for line in split[1:]) == sorted(
            lines[1:]
        )


def test_failed_write_preserves_existing_object_and_leaves_no_temp_files(
    store, tmp_path
):
    def yield_chunk_then_fail():
        yield b"half"
        raise ConnectionResetError

    store.bucket.write("key", [b"old"])
    with pytest.raises(ConnectionResetError):
        store.bucket.write("key", yield_chunk_then_fail())
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        b"old"
    ]


def test_overwrite_replaces_file_only_if_object_changes(store, tmp_path):
    bucket = store.bucket
    path = tmp_path / "a store/objects/key"
    first_result = bucket.write("key", [b"old"])
    first_inode = path.stat().st_ino
    assert (
        bucket.write("key", [b"old"]) == first_result
        and path.stat().st_ino == first_inode
    )

    for chunks in ([b"new"], [b"new", b"er"], [], [b"new"]):
        bucket.write("key", chunks)
        assert bucket.read("key") == {"content": b"".join(chunks)}
    bucket.write("key", [b"new"], copy_key="copy")
    bucket.delete("key")
    bucket.write("key", [b"new"])
    assert bucket.read("key") == bucket.read("copy") == {"content": b"new"}


def test_archived_store_exposes_all_objects_and_preserves_changes(spark, tmp_path):
    contents = {
        key: key.encode()
        for key in [*EDGE_CASE_KEYS, "gone", "held", "changed", "emptied"]
    }
    archive_df = objects(spark, contents).withColumn(
        "locked", F.col("object_key") == "held"
    )
    store = ArchivedStore.create(archive_df.union(archive_df), str(tmp_path))
    store.bucket.write("changed", [b"new"])
    store.delete(archive_df.filter("object_key IN ('gone', 'held', 'a//b')"))
    copies = [("_x", "copied"), ("gone", "emptied")]
    store.copy(spark.createDataFrame(copies, ["object_key", "copy_key"]))
    keys = [*contents, "copied", "absent"]
    contents |= {"changed": b"new", "copied": b"_x"}
    for key in ("gone", "a//b", "emptied"):
        del contents[key]

    store = ArchivedStore(spark, str(tmp_path))
    sizes = {key: len(content) for key, content in contents.items()}
    assert_rows(
        store.list(), [(key, size, key == "held") for key, size in sizes.items()]
    )
    prefix_keys_df = store.list(spark.range(1).selectExpr("'a/' AS prefix")).select(
        "object_key"
    )
    assert_rows(prefix_keys_df, [(key,) for key in contents if key.startswith("a/")])
    keys_df = spark.createDataFrame(
        [(key,) for key in [*keys, None]], "object_key string"
    )
    sizes_df = store.with_sizes(keys_df, F.col("object_key"))
    assert_rows(sizes_df, [(key, sizes.get(key)) for key in [*keys, None]])
    assert not store.bucket.has_file("x.gz")
    splits_df = store.read_in_pieces(
        keys_df.filter("object_key IN ('x.gz', 'changed', 'gone')")
    )
    assert_rows(splits_df, [("x.gz", b"x.gz"), ("changed", b"new")])
    assert_rows(store.read(keys_df.dropna()), contents.items())


def test_with_sizes_uses_only_a_join_until_working_copy_has_files(spark, tmp_path):
    archive_df = objects(spark, {"a": b"1", "a//b": b"22"}).withColumn(
        "locked", F.lit(False)
    )
    store = ArchivedStore.create(archive_df, str(tmp_path))
    keys_df = spark.createDataFrame(
        [("a",), ("a//b",), ("absent",), (None,)], "object_key string"
    )
    unchanged_rows = [("a", 1), ("absent", None), (None, None)]
    sizes_df = store.with_sizes(keys_df, F.col("object_key"))
    assert "MapInArrow" not in get_physical_plan(sizes_df)
    assert_rows(sizes_df, [*unchanged_rows, ("a//b", 2)])

    store.bucket.write("a//b", [b"333"])
    assert_rows(
        store.with_sizes(keys_df, F.col("object_key")), [*unchanged_rows, ("a//b", 3)]
    )


def test_bulk_deleted_archived_objects_remain_reclaimable(spark, tmp_path, as_if_large):
    contents = {f"d{i % 3}/{i}": b"x" * i for i in range(60)}
    archive_df = objects(spark, contents).withColumn(
        "locked", F.col("object_key") == "d0/3"
    )
    store = ArchivedStore.create(archive_df, str(tmp_path))
    deleted_keys = [key for key in contents if key.startswith("d0/") and key != "d0/3"]
    results_df = store.delete(archive_df.filter("object_key LIKE 'd0/%'"))
    assert_rows(
        results_df,
        [("d0/3", True, LOCKED_ERROR), *((key, False, None) for key in deleted_keys)],
    )
    assert_rows(
        store.list().select("object_key"),
        [(key,) for key in contents if key not in deleted_keys],
    )
    assert_rows(
        store.reclaimable().drop("path"),
        [(key, len(contents[key])) for key in deleted_keys],
    )


def test_archived_object_is_restored_lazily_on_read(spark, tmp_path):
    archive_df = objects(spark, {"shared": b"1", "unread": b"2"}).withColumn(
        "locked", F.lit(False)
    )
    store = ArchivedStore.create(archive_df, str(tmp_path))
    read_requests = [(1, "shared"), (2, "shared"), (2, "shared"), (3, "absent")]
    result_df = store.read(
        spark.createDataFrame(read_requests, ["root_id", "object_key"])
    )
    assert not store.bucket.has_file("shared")
    assert_rows(result_df, [(*request, b"1") for request in read_requests[:3]])
    assert store.bucket.has_file("shared") and not store.bucket.has_file("unread")


def test_delete_marker_uses_same_disk_space_as_sparse_file(store, tmp_path):
    store.bucket.write("key", [b"old"])
    store.bucket.delete("key")
    marker = tmp_path / "a store/objects/.deleted/key"
    sparse_file = tmp_path / "hole"
    with sparse_file.open("wb") as output:
        output.truncate(marker.stat().st_size)
    assert (
        store.bucket.read("key") == {}
        and marker.stat().st_blocks == sparse_file.stat().st_blocks
    )


def test_lists_all_files_when_tree_exceeds_task_budget(spark, tmp_path):
    paths = [tmp_path / f"{a}/{b}/file" for a in range(6) for b in range(4)]
    for path in paths:
        path.parent.mkdir(parents=True)
        path.touch()
    roots_df = spark.createDataFrame([(str(tmp_path),)], "path string")
    listing = list_files(roots_df, LocalFileSystem(), budget=1)
    assert_rows(listing.files.select("path"), [(str(path),) for path in paths])


def test_list_files_applies_delete_markers_with_anti_join(spark, tmp_path):
    live_paths = [
        tmp_path / name for name in ("a/revived", "a/kept", "b/gone", "b/.deleted")
    ]
    deleted_paths = [
        tmp_path / name for name in ("gone", "a/gone", "a/x.deleted/é $1\n")
    ]
    for path in live_paths + deleted_paths:
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(b"1")
    for path in [*deleted_paths, live_paths[0], tmp_path / "a/expired"]:
        set_delete_marker(LocalFileSystem(), str(path), is_deleted=True)
    set_delete_marker(LocalFileSystem(), str(live_paths[0]), is_deleted=False)

    roots_df = spark.createDataFrame([(str(tmp_path),)], "path string")
    listing = list_files(roots_df, LocalFileSystem(), budget=1)
    assert "LeftAnti" in get_physical_plan(listing.files)
    assert_rows(listing.files, [(str(path), 1) for path in live_paths])
    assert_rows(listing.deleted, [(str(path), 1) for path in deleted_paths])
    assert (listing.total_bytes, listing.largest_bytes) == (7, 1)
