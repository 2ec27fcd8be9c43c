"""MinHash document fingerprints and near-duplicate detection with LSH banding."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, concat_ws, size, zip_with
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from pagetide.llm.band_join import BandSearch, find_similarity_classes
from pagetide.llm.documents import iter_texts, make_text_udf
from pagetide.llm.minhash import MinHasher

# The chance that a Jaccard estimate falls this many standard errors below the true value is under one in a million.
_STANDARD_ERRORS = 6


def fingerprint(text: Column | str = "text", hasher: MinHasher | None = None) -> Column:
    """Return the MinHash signature of the full text as an integer array.

    Texts with the same words have the same fingerprint, as do all null, empty and blank texts.
    """
    hasher = hasher or MinHasher()
    return make_text_udf(
        lambda value: hasher.signature(hasher.shingles(value)), pa.list_(pa.int32())
    )(text)


def with_fingerprints_in_order(
    df: DataFrame, hasher: MinHasher | None = None, **text_cols: str
) -> DataFrame:
    """Replace text columns, specified as `new_name="text column"`, with their fingerprints.

    Also adds `next_fingerprint`: the first fingerprint column of the next row in the partition, or null for the last
    row. This allows adjacent sorted revisions to be compared without rehashing the text or shuffling again.
    """
    hasher, signature_type = hasher or MinHasher(), pa.list_(pa.int32())
    new_cols = [*text_cols, "next_fingerprint"]
    passthrough_schema = df.drop(*text_cols.values(), *new_cols).schema

    def hash_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        shingle_sets = (
            map(hasher.shingles, iter_texts(batch[name])) for name in text_cols.values()
        )
        signatures = [
            pa.array(list(map(hasher.signature, column)), signature_type)
            for column in shingle_sets
        ]
        return [*(batch[name] for name in passthrough_schema.names), *signatures]

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, next_columns in pairwise(
            chain(map(hash_batch, filter(len, batches)), [None])
        ):
            lookahead = (
                next_columns[len(passthrough_schema)][:1]
                if next_columns
                else pa.nulls(1, signature_type)
            )
            next_fingerprints = pa.concat_arrays(
                [columns[len(passthrough_schema)][1:], lookahead]
            )
            yield pa.record_batch(
                [*columns, next_fingerprints], [*passthrough_schema.names, *new_cols]
            )

    fields = (StructField(name, from_arrow_type(signature_type)) for name in new_cols)
    return df.mapInArrow(add_fingerprints, StructType([*passthrough_schema, *fields]))


def serialize_fingerprint(column: str) -> Column:
    """Serialize fingerprints as comma-separated strings, for formats without array support."""
    return concat_ws(",", col(column).cast("array<string>"))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two fingerprints match."""
    return size(array_remove(zip_with(left, right, lambda x, y: x == y), False)) / size(
        left
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    hasher: MinHasher | None = None,
    band_rows: int = 5,
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` for every row, as defined by `find_similarity_classes`.

    Rows are linked if their fingerprints match in a band of `band_rows` values and their exact Jaccard similarity is
    at least `threshold`. With the defaults, a pair exactly at the threshold has a 1 in 20,000 chance of sharing no
    band. Duplicate rows are linked to each other, as are all rows without words.
    """
    hasher = hasher or MinHasher()
    expected_matches = threshold * hasher.permutations
    min_matches = expected_matches - _STANDARD_ERRORS * np.sqrt(
        abs(expected_matches * (1 - threshold))
    )

    def filter_candidates(
        signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = (signatures[left] == signatures[right]).sum(
            axis=1
        ) >= min_matches
        return left[is_candidate], right[is_candidate]

    classes = find_similarity_classes(
        docs, BandSearch(hasher, threshold, band_rows, filter_candidates)
    )
    return classes.select("doc_id", "class_id", "n_links")
