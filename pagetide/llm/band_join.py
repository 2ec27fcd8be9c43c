"""Clusters near-duplicate documents using MinHash LSH banding, verified against the full shingle sets.

1. Documents with identical shingle sets are deduplicated, so exact duplicates add no further work.
2. Signatures are split into bands. Those that match on a band share a bucket, where candidate pairs are filtered.
   Bucket size is never capped (see `candidates`).
3. Only documents in a remaining candidate pair are reread, once each, and verified (see `confirmation`).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull
from xxhash import xxh3_128_digest

from pagetide.llm.candidates import (
    PairFilter,
    find_candidate_clusters,
    generate_node_id,
)
from pagetide.llm.confirmation import verify_links
from pagetide.llm.documents import document_key, make_text_udf
from pagetide.llm.exact_links import JaccardVerifier
from pagetide.llm.minhash import MinHasher
from pagetide.operators.components import find_connected_components
from pagetide.operators.joins import Lookup, salted_join, union_by_name
from pagetide.sources import scratch

_SKETCH_TYPE = pa.struct(
    {"set_hash": pa.binary(), "size": pa.int64(), "signature": pa.binary()}
)


@dataclass(frozen=True)
class BandSearch:
    """LSH parameters. Matching pairs share a band of `band_rows` values, pass `screen` and meet `threshold`."""

    hasher: MinHasher
    threshold: float
    band_rows: int
    screen: PairFilter

    def __post_init__(self):
        if not 1 <= self.band_rows <= self.hasher.permutations:
            raise ValueError(
                "A band needs at least one value, and can't have more than the signature."
            )


def find_similarity_classes(
    docs: DataFrame, search: BandSearch, count_links: bool = True
) -> DataFrame:
    """Return the `doc_id`, `class_id`, `n_links`, `representative` flag and `document` key of every input row.

    Two rows are linked if the search matches them or their shingle sets are identical. A class is a connected component
    of these links, identified by its smallest id. `n_links` is the number of other rows directly linked to a row.
    If `count_links` is False, fewer pairs are compared and a boolean `linked` column replaces `n_links`.
    """
    verifier = JaccardVerifier(search.hasher.shingles, search.threshold)
    sketches = scratch.save(_compute_sketches(docs, search.hasher))
    distinct_sets = scratch.save(
        sketches.groupBy(*_SKETCH_TYPE.names)
        .agg(F.min("document").alias("document"), count("*").alias("copies"))
        .withColumn("node", generate_node_id())
    )
    links = verify_links(
        find_candidate_clusters(
            _find_shared_buckets(distinct_sets, search), search.screen
        ),
        distinct_sets,
        docs,
        verifier,
        count_links,
    )
    components = find_connected_components(
        links.select("document", "root")
    ).withColumnRenamed("node", "document")

    doc_attributes = union_by_name(
        [
            distinct_sets.select("document", "set_hash", "copies"),
            links.select("document", "links"),
            components,
        ]
    )
    classes = doc_attributes.groupBy("document").agg(
        F.max("set_hash").alias("set_hash"),
        coalesce(F.min("root"), "document").alias("root"),
        (zeroifnull(F.sum("links")) + F.max("copies") - 1).alias("n_links"),
    )
    linked_sets = classes.filter(col("n_links") > 0).drop("document")
    root = coalesce("root", "document")
    class_assignments = salted_join(
        sketches.select("document", "set_hash"), linked_sets, ["set_hash"], "left"
    ).select(
        "document.doc_id",
        root["doc_id"].alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
        (col("document") == root).alias("representative"),
        "document",
    )
    return (
        class_assignments
        if count_links
        else class_assignments.withColumn("linked", col("n_links") > 0).drop("n_links")
    )


def _compute_sketches(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    """Compute sketches with one byte per MinHash value. Byte collisions can add candidates but never drop any."""

    def compute_sketch(text: str) -> tuple[bytes, int, bytes]:
        shingles = hasher.shingles(text)
        return (
            xxh3_128_digest(shingles),
            len(shingles),
            hasher.signature(shingles).astype(np.uint8).tobytes(),
        )

    return docs.select(
        document_key(),
        make_text_udf(compute_sketch, _SKETCH_TYPE)("text").alias("sketch"),
    ).select("document", "sketch.*")


def _find_shared_buckets(distinct_sets: DataFrame, search: BandSearch) -> DataFrame:
    """Return each `node` and its `signature` per LSH `bucket`, keeping only buckets with multiple `members`."""
    band_rows = search.band_rows
    band_starts = range(1, search.hasher.permutations - band_rows + 2, band_rows)
    bucket_keys_sql = ", ".join(
        f"xxhash64({start}, substring(signature, {start}, {band_rows}))"
        for start in band_starts
    )
    node_buckets = distinct_sets.selectExpr(
        "node", f"explode(array({bucket_keys_sql})) AS bucket"
    )
    shared_buckets = Lookup.of(
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return shared_buckets.attach(node_buckets, "bucket").join(
        distinct_sets.select("node", "signature"), "node"
    )
