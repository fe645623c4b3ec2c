"""Near-duplicate detection with one-permutation MinHash and exact Jaccard verification."""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmirror.llm.arrays import (
    matrix_to_lists,
    sizes_to_offsets,
    run_start_mask,
    mix64,
)
from statmirror.llm.components import connected_components, with_components
from statmirror.llm.frames import (
    doc_id,
    map_partitions,
    hash_to_uniform,
    eager_shuffle_cleanup,
    row_struct,
)
from statmirror.llm.texts import Texts, per_text, raw_text
from statmirror.operators.skew import Lookup, join_lookup, size_bytes
from statmirror.scratch import materialize, materialize_measured

# Approximate number of candidates first sampled for a document that did not match its hubs.
# The sample grows by the same factor on each later pass.
PARTNER_GROWTH = 64


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Each document is a set of shingles of ``shingle_words`` words, lowercased for ASCII only. A
    shorter document yields one shingle. Sets match if their Jaccard similarity is at least
    ``percent``. With the default bands, LSH misses a pair at exactly 80% with probability 3e-6.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    bins_per_band: int = 5


def find_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.

    1. Documents with identical shingle sets (by SHA-256) are represented by their smallest id.
    2. Each signature band hashes to an LSH bucket, whose members are compared only with its hub
       (the smallest id). This star graph has fewer edges than members, whatever the bucket size.
    3. Two members may match each other but not the hub. Buckets that still span several components
       are therefore resolved by exact prefix filtering on their rarest shingles.

    Null texts, texts without words and rows without an id never match and are kept. Rows that
    share an id form one graph node, and each of them gets an output row.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = docs.select(doc_id(), raw_text().alias("text"))
        sketches = materialize(sketch_texts(texts, similarity), "sketches")
        exact_groups = _with_first_copy(
            sketches.filter(F.col("n_shingles") > 0).dropna()
        )
        exact_edges = exact_groups.select("doc_id", "first_copy")
        stars = materialize(
            _build_bucket_stars(exact_groups.filter("doc_id = first_copy")), "stars"
        )

        candidate_ids = stars.select("doc_id").distinct()
        texts = materialize(
            join_lookup(texts, candidate_ids, ["doc_id"], "semi").distinct(), "suspects"
        )
        verified_edges = confirm_links(stars.select("doc_id", "hub"), texts, similarity)
        components = connected_components(verified_edges.union(exact_edges))

        unresolved = join_lookup(
            texts, _find_unresolved_members(stars, components), ["doc_id"]
        )
        components = _merge_components_by_prefix(
            _build_prefix_index(unresolved, similarity), components, texts, similarity
        )
    return with_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", components
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` keeps, unchanged."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    rows = docs.select(row_struct(), doc_id())
    return join_lookup(rows, duplicate_ids, ["doc_id"], "anti").select("row.*")


def sketch_texts(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, shingle set ``digest`` and LSH ``buckets``."""
    bins = similarity.bands * similarity.bins_per_band

    def sketch_batch(texts: Texts) -> tuple:
        shingle_sets = _hash_shingles(texts, similarity.shingle_words)
        signatures = np.array(
            [compute_signature(hashes, bins) for hashes in shingle_sets]
        )
        salted = mix64(signatures + np.arange(bins, dtype=np.uint64))
        buckets = (
            salted.reshape(len(shingle_sets), similarity.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        digests = [hashlib.sha256(hashes).digest() for hashes in shingle_sets]
        return (
            [len(hashes) for hashes in shingle_sets],
            digests,
            matrix_to_lists(buckets),
        )

    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = docs.select(
        doc_id(), per_text(raw_text(), sketch_batch, schema).alias("sketch")
    )
    return sketches.select("doc_id", "sketch.*")


def compute_signature(hashes: np.ndarray, bins: int) -> np.ndarray:
    """Return the minimum of the sorted ``hashes`` in each of ``bins`` equal-width ranges.

    An empty bin copies the first non-empty bin in its own pseudorandom probe order, which is the
    same for all documents. This is the optimal densification of Shrivastava (2017).
    """
    if not len(hashes):
        return np.zeros(bins, np.uint64)
    bin_ids = (hashes >> 32) * bins >> 32
    is_bin_min = run_start_mask(bin_ids)
    filled = bin_ids[is_bin_min].astype(np.intp)
    values = np.zeros(bins, np.uint64)
    values[filled] = hashes[is_bin_min]
    empty = np.flatnonzero(np.bincount(filled, minlength=bins) == 0)
    values[empty] = values[
        filled[_densification_probe_order(bins)[empty][:, filled].argmin(axis=1)]
    ]
    return values


def confirm_links(
    edges: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the distinct ``edges`` (``doc_id``, ``hub``) that pass an exact Jaccard check.

    Each hub's edges are salted with a ``lane``, and its text is replicated once per salt in use.
    Tasks stream through their partitions, holding only the hub and one other text at a time.
    """
    n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = edges.filter("doc_id != hub").distinct()
    members = members.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id"), F.lit(n_partitions))
    )
    hubs = members.withColumn("doc_id", F.col("hub")).distinct()

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        current_key, hub_sets = None, []
        for batch in batches:
            keys = zip(*(batch[name].to_pylist() for name in ("doc_id", "hub", "lane")))
            match_mask = []
            for (member_id, *salted_key), text in zip(keys, batch["text"]):
                if salted_key != current_key:
                    current_key, hub_sets = salted_key, []
                shingles = _shingle_set(text.as_py(), similarity.shingle_words)
                if member_id == salted_key[0]:
                    hub_sets.append(shingles)
                matches = (
                    _meets_jaccard_threshold(shingles, hub_set, similarity.percent)
                    for hub_set in hub_sets
                )
                match_mask.append(member_id != salted_key[0] and any(matches))
            yield batch.select(["doc_id", "hub"]).filter(match_mask).columns

    sorted_hub_first = (
        members.union(hubs)
        .join(texts, "doc_id")
        .repartition(n_partitions, "hub", "lane")
        .sortWithinPartitions("hub", "lane", F.col("doc_id") != F.col("hub"))
    )
    return map_partitions(
        sorted_hub_first, verify_partition, "doc_id bigint, hub bigint"
    )


def _with_first_copy(sketches: DataFrame) -> DataFrame:
    canonical_ids = _find_shared_keys(sketches, "digest").select(
        "digest", F.col("hub").alias("first_copy")
    )
    joined = join_lookup(sketches, canonical_ids, ["digest"], "left")
    return joined.withColumn("first_copy", F.coalesce("first_copy", "doc_id"))


def _build_bucket_stars(sketches: DataFrame) -> DataFrame:
    members = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    return join_lookup(members, _find_shared_keys(members, "bucket"), ["bucket"])


def _find_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values shared by multiple documents, with the smallest id as ``hub``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    return id_ranges.filter("hub != last").drop("last")


def _find_unresolved_members(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets where an untested pair could still merge two components."""
    members = with_components(stars, "doc_id", components)
    spans_components = F.min("component_id") != F.max("component_id")
    buckets = members.groupBy("bucket").agg(
        (spans_components & (F.count("*") > 2)).alias("open")
    )
    unresolved = join_lookup(
        members, buckets.filter("open").drop("open"), ["bucket"], "semi"
    )
    return unresolved.select("doc_id", "component_id").distinct()


def _build_prefix_index(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Build an inverted index of prefix shingles for matching documents across components.

    With shingles ordered from rare to common, a similar pair's entire overlap lies at or after its
    first shared shingle (Xiao et al., 2008). A shingle is therefore indexed only if its ``reach``,
    the maximum overlap from that position on, meets the threshold. Boilerplate sorts last and is
    pruned, as is any shingle confined to one component, regardless of that component's size.
    """

    def hash_batch(batch: Texts) -> tuple:
        shingle_sets = _hash_shingles(batch, similarity.shingle_words)
        return ([hashes.view(np.int64) for hashes in shingle_sets],)

    shingle_sets = per_text(raw_text(), hash_batch, "shingles array<bigint>")[
        "shingles"
    ].alias("shingles")
    shingle_sets = texts.select(
        "doc_id", "component_id", F.hash("text").alias("text_hash"), shingle_sets
    )
    shingle_sets = materialize(
        shingle_sets.withColumn("size", F.size("shingles").cast("bigint")),
        "shingle-sets",
    )
    postings = shingle_sets.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    cross_component_shingles = (
        postings.groupBy("shingle", "component_id")
        .count()
        .groupBy("shingle")
        .agg(F.sum("count").alias("texts"), F.count("*").alias("components"))
        .filter("components > 1")
        .drop("components")
    )
    frequency_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        F.desc("texts"), "shingle"
    )
    return materialize(
        join_lookup(postings, cross_component_shingles, ["shingle"])
        .withColumn("reach", F.row_number().over(frequency_window).cast("bigint"))
        .filter(100 * F.col("reach") >= similarity.percent * F.col("size"))
        .select("shingle", "doc_id", "size", "reach"),
        "prefixes",
    )


def _merge_components_by_prefix(
    prefixes: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: MinHashConfig,
) -> DataFrame:
    """Merge components connected by similar documents that share a prefix shingle.

    One edge is enough to merge two components, so each pass samples more candidates, and only for
    documents still outside a shingle's most frequent component. The last pass checks them all.
    """
    percent = similarity.percent
    sample_size = PARTNER_GROWTH
    max_candidate_size = (
        (100 + percent) * F.col("reach") - percent * F.col("size")
    ) / percent
    entry = F.struct(
        "doc_id", "component_id", "size", max_candidate_size.alias("largest_partner")
    )
    while True:
        entries = with_components(prefixes, "doc_id", components).withColumn("a", entry)
        # Every cross-component pair has a document outside the shingle's most frequent component.
        shingle_stats = (
            entries.groupBy("shingle", "component_id")
            .agg(F.count("*").alias("texts"), F.min("size").alias("size"))
            .groupBy("shingle")
            .agg(
                F.max(F.struct("texts", "component_id"))["component_id"].alias("crowd"),
                F.sum("texts").alias("texts"),
                F.min("size").alias("smallest"),
            )
        )
        entries = join_lookup(entries, shingle_stats, ["shingle"])
        unmerged = entries.filter(
            "component_id != crowd AND a.largest_partner >= smallest"
        )
        unmerged = unmerged.selectExpr("shingle", "crowd", "texts", "a AS b")
        unmerged, n_bytes, max_doc_freq = materialize_measured(
            unmerged, "outsiders", size_bytes(unmerged), F.max("texts")
        )
        if max_doc_freq is None:
            return components
        candidates = entries.filter(
            hash_to_uniform("doc_id") * F.col("texts") <= sample_size
        )
        pairs = (
            join_lookup(
                candidates.select("shingle", "a"),
                Lookup(unmerged, n_bytes),
                ["shingle"],
            )
            .filter("a.component_id = crowd OR a.component_id < b.component_id")
            .filter("a.size <= b.largest_partner AND b.size <= a.largest_partner")
            .selectExpr("b.doc_id", "a.doc_id AS hub")
        )
        verified_edges = confirm_links(pairs, texts, similarity)
        verified_edges, n_edges = materialize_measured(
            verified_edges, "links", F.count("*")
        )
        if n_edges:
            components = connected_components(components.union(verified_edges))
        if sample_size >= max_doc_freq:
            return components
        sample_size *= PARTNER_GROWTH


def _hash_shingles(texts: Texts, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    lowercased = Texts(pa.array([text.lower() for text in texts.values], pa.binary()))
    hashes, counts = lowercased.tokens().shingles(shingle_words)
    sorted_hashes = (
        np.sort(hashes[start:end])
        for start, end in itertools.pairwise(sizes_to_offsets(counts))
    )
    return [values[run_start_mask(values)] for values in sorted_hashes]


def _shingle_set(text: bytes, shingle_words: int) -> set[tuple]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def _meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


@functools.cache
def _densification_probe_order(bins: int) -> np.ndarray:
    """Return a matrix of sort keys whose row ``i`` defines the probe order for empty bin ``i``."""
    return mix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins)
