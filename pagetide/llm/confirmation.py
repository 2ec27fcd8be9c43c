"""Verifies candidate links against full shingle sets, fetching each candidate's text only once.

Overlapping candidate clusters are merged into groups, and every pair within a group is verified exactly. For a large
group, such as pages from one template, a consensus shingle set (`centre`) is computed first, and each text is replaced
by its delta (`changes`) and a similarity penalty (`debt`); see `exact_links`. Members whose penalties sum to zero or
less are linked without comparison, and the rest are compared on a few dozen hashes instead of full texts. A poor
consensus set hurts performance but never loses a link.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    sort_array,
)

from pagetide.llm.documents import iter_texts, with_texts
from pagetide.llm.exact_links import JaccardVerifier
from pagetide.llm.tiling import in_tiles
from pagetide.operators.joins import Lookup, union_by_name
from pagetide.operators.ordering import top_n_per_group
from pagetide.sources import scratch

# These affect performance only. Group size above which a consensus set is used, and the number of sets sampled for it.
LARGE_GROUP = 32
CONSENSUS_SAMPLE_SIZE = 15
# Block capacity, in sets and in hashes.
BLOCK_SETS = 4096
HASHES_PER_BLOCK = 1_000_000
# A few passes merge a dense component into one group, but leave a long chain as short, overlapping groups.
_MERGING_PASSES = 3


def verify_links(
    clusters_df: DataFrame,
    sets_df: DataFrame,
    docs: DataFrame,
    verifier: JaccardVerifier,
    count_links: bool = False,
) -> DataFrame:
    """Return (`document`, `root`, `links`) rows with the same connectivity as the verified links in `clusters_df`.

    `clusters_df` has `node` and `group` columns. `sets_df` maps each node to its `document` in `docs`, its `size`, and
    the number of `copies` it represents. With `count_links`, a document's `links` sum to the total copies of all sets
    it is linked to. Otherwise fewer pairs are compared, and the sum only indicates whether any link exists.
    """
    groups_df = _merged(clusters_df)
    memberships_df = groups_df.groupBy("node").agg(
        sort_array(collect_list("group")).alias("groups")
    )
    candidates_df = scratch.save(
        memberships_df.join(
            sets_df.select("node", "document", "size", "copies"), "node"
        )
    )
    # A pair that occurs in several groups is verified in the first one.
    members = (
        scratch.save(with_texts(candidates_df, docs))
        .select("*", posexplode("groups").alias("place", "group"))
        .withColumn("earlier", F.slice("groups", 1, col("place")))
    )
    penalty = col("size") * verifier.debt(missing=0, added=1, centre=0)
    unencoded_df = members.withColumns(
        {"changes": lit(None).cast("binary"), "debt": penalty, "settled": lit(False)}
    )
    large_groups = Lookup.of(
        groups_df.groupBy("group")
        .count()
        .filter(col("count") > LARGE_GROUP)
        .select("group")
    )
    if not large_groups.size_bytes:
        return _compare_members(unencoded_df, verifier)

    encoded_df, core_links_df = _with_cores(
        _delta_encode(large_groups.restrict(members, "group"), verifier), count_links
    )
    return _compare_members(
        union_by_name(
            [large_groups.attach(unencoded_df, "group", how="left_anti"), encoded_df]
        ),
        verifier,
    ).union(core_links_df)


def get_consensus_shingles(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles in a majority of the sets. For edited copies these are the original's, even if it is absent."""
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * counts > len(shingle_sets)]


def _merged(clusters_df: DataFrame) -> DataFrame:
    """Merge overlapping clusters. Each pass relabels every group with the smallest group ID of any of its nodes."""
    groups_df = scratch.save(clusters_df.select("node", "group").distinct())
    for _ in range(_MERGING_PASSES):
        min_group_df = groups_df.withColumn(
            "first", F.min("group").over(Window.partitionBy("node"))
        )
        targets = Lookup.of(
            min_group_df.filter("first < group")
            .groupBy("group")
            .agg(F.min("first").alias("target"))
        )
        if not targets.size_bytes:
            break
        joined_df = targets.attach(groups_df, "group", how="left")
        groups_df = scratch.save(
            joined_df.select(
                "node", coalesce("target", "group").alias("group")
            ).distinct()
        )
    return groups_df


def _delta_encode(members: DataFrame, verifier: JaccardVerifier) -> DataFrame:
    """Replace each text with its `changes` and `debt` against the group consensus. `size` becomes the delta size."""

    def build_consensus(sample: pa.Table) -> pa.Table:
        consensus = get_consensus_shingles(
            [verifier.shingles(text) for text in iter_texts(sample["text"])]
        )
        return pa.table({"group": sample["group"][:1], "centre": [consensus.tobytes()]})

    @arrow_udf("struct<changes: binary, debt: long, size: long>")
    def compute_deltas(texts: pa.Array, consensus_sets: pa.Array) -> pa.Array:
        encoded = map(
            verifier.against,
            iter_texts(texts),
            (np.frombuffer(x.as_py(), np.uint64) for x in consensus_sets),
        )
        rows = [(delta.tobytes(), penalty, len(delta)) for delta, penalty in encoded]
        return pa.array(
            rows,
            pa.struct({"changes": pa.binary(), "debt": pa.int64(), "size": pa.int64()}),
        )

    sample_df = top_n_per_group(
        members.select("group", "node", "text"),
        ["group"],
        ["node"],
        CONSENSUS_SAMPLE_SIZE,
    )
    consensus_lookup = Lookup.of(
        sample_df.groupBy("group").applyInArrow(
            build_consensus, "group long, centre binary"
        )
    )
    encoded_df = consensus_lookup.attach(members, "group").withColumn(
        "against", compute_deltas("text", "centre")
    )
    return scratch.save(
        encoded_df.select("group", "node", "document", "copies", "earlier", "against.*")
    )


def _with_cores(
    encoded_df: DataFrame, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the members, flagged `settled` if they are in their group's core, and the links within each core.

    With `count_links`, a core must be a clique. Otherwise a link to the member with the lowest `debt` is sufficient.
    """
    if count_links:
        flagged_df = encoded_df.withColumn(
            "settled", (col("debt") <= 0) & (array_size("earlier") == 0)
        )
    else:
        min_penalties = Lookup.of(
            encoded_df.groupBy("group").agg(F.min("debt").alias("lowest"))
        )
        flagged_df = min_penalties.attach(encoded_df, "group").withColumn(
            "settled", col("debt") + col("lowest") <= 0
        )
    core_df = flagged_df.filter("settled").select("group", "document", "copies")
    cores = Lookup.of(
        core_df.groupBy("group").agg(
            F.min("document").alias("root"), F.sum("copies").alias("rows")
        )
    )
    return flagged_df, cores.attach(core_df, "group").selectExpr(
        "document", "root", "rows - copies AS links"
    )


def _compare_members(members: DataFrame, verifier: JaccardVerifier) -> DataFrame:
    columns = (
        "group",
        "node",
        "document",
        "copies",
        "earlier",
        "text",
        "changes",
        "size",
        "debt",
        "settled",
    )
    block_fraction = greatest(col("size") / HASHES_PER_BLOCK, lit(1 / BLOCK_SETS))
    key_type = members.schema["document"].dataType.simpleString()
    tiles_df = in_tiles(members.select(*columns), block_fraction, "document")
    return scratch.save(
        tiles_df.mapInArrow(
            verifier.linked_rows, f"document {key_type}, root {key_type}, links long"
        )
    )
