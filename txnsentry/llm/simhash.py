"""Detect near-duplicate documents with SimHash (Charikar, 2002) and a deletion-variant index (Zhang et al., 2013).

When split into ``distance // 2 + 1`` segments, two fingerprints within Hamming distance ``distance`` differ by at most
one bit in some segment. Each segment is indexed once per bit, with that bit as a wildcard, so close fingerprints share
a signature and match in an equi-join. Segments are twice as long as exact matching allows, so buckets are far smaller.
"""

from functools import reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from txnsentry.errors import InputError, require_columns
from txnsentry.llm.rows import (
    KEY,
    document_key,
    lookup_join,
    select_aliased,
    checkpoint_and_release,
    unused_column_name,
    text_bytes,
)
from txnsentry.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Buckets with more fingerprints than this are split by extending the signature instead of being self-joined.
MAX_BUCKET_SIZE = 1024

_SEED = 42
_SHINGLE_BATCH_SIZE = 100_000
_VARIANT_TYPE = pa.struct({"mask": pa.int64(), "must_differ": pa.int64()})


def simhash(data: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text's bytes by bitwise strict majority over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is treated as a
    single shingle, and a text with no words has fingerprint zero.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(data)


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected when their fingerprints are within ``max_distance`` bits. Null and empty texts have
    fingerprint zero and are matched like any other. Rows with a null or duplicate id are still grouped by text; a group
    with only null ids has a null ``component_id``. Other columns are ignored. Texts are never truncated, and empty
    input gives an empty result.
    """
    fingerprints_df, components_df, representatives_df = _cluster_documents(
        docs_df, shingle_words, max_distance
    )
    component_ids_df = components_df.join(representatives_df, "component").selectExpr(
        "fingerprint", "doc_id AS component_id"
    )
    return fingerprints_df.join(
        checkpoint_and_release(component_ids_df), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``group_near_duplicates`` group, preserving all columns.

    Null ids sort last, ties are broken by a hash of the text, and exact duplicates are reduced to a single row.
    """
    _, _, representatives_df = _cluster_documents(docs_df, shingle_words, max_distance)
    match_col = unused_column_name(docs_df, "leader")
    return lookup_join(
        docs_df, document_key(), representatives_df, match_col, one_per_fact=True
    ).drop(match_col)


def find_close_pairs(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs ``node`` < ``other`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Fingerprints in an oversized bucket share its masked bits, so the scheme is reapplied to their remaining bits until
    no bucket is oversized. No pair is missed, and no signature is compared with more than ``max_bucket`` others.
    """
    if max_distance < 0 or max_bucket < 2**max_distance:
        raise InputError(
            "max_distance must not be negative, and max_bucket must be at least 2 ** max_distance"
        )

    @arrow_udf("array<struct<mask: bigint, must_differ: bigint>>")
    def extend_masks(masks: pa.Array) -> pa.Array:
        encoded_masks = masks.dictionary_encode()
        variants = [
            deletion_variants(mask, max_distance)
            for mask in encoded_masks.dictionary.to_pylist()
        ]
        return pa.array(variants, pa.list_(_VARIANT_TYPE)).take(encoded_masks.indices)

    initial_variants = [
        struct(
            *[
                lit(value).cast("bigint").alias(name)
                for name, value in zip(_VARIANT_TYPE.names, variant)
            ]
        )
        for variant in deletion_variants(0, max_distance)
    ]
    variants_df = distinct_df.select("fingerprint", inline(array(*initial_variants)))
    pair_dfs = []
    while True:
        signatures_df = variants_df.withColumn("bits", expr("fingerprint & mask"))
        buckets_df = checkpoint_and_release(
            signatures_df.groupBy("mask", "bits")
            .agg(count("*").alias("size"))
            .filter("size > 1")
        )
        members_df = checkpoint_and_release(
            signatures_df.join(buckets_df, ["mask", "bits"])
        )
        pair_dfs.append(
            _verify_candidate_pairs(
                members_df.filter(col("size") <= max_bucket), max_distance
            )
        )
        oversized_df = members_df.filter(col("size") > max_bucket)
        if not oversized_df.count():
            return reduce(DataFrame.union, pair_dfs).distinct()
        extended_df = oversized_df.select("fingerprint", inline(extend_masks("mask")))
        variants_df = extended_df.groupBy("fingerprint", "mask").agg(
            bit_and("must_differ").alias("must_differ")
        )


def deletion_variants(base_mask: int, max_distance: int) -> list[tuple[int, int]]:
    """Return masks extending ``base_mask`` such that close fingerprints matching under it match under at least one.

    Each mask comes with the bit in which a pair must differ to be emitted, so a pair with an identical segment is
    emitted by only one of that segment's variants. For an even distance the last segment needs no wildcard: if every
    other segment differs by two bits, the last must match exactly.
    """
    free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
    n_segments, variants = max_distance // 2 + 1, []
    for segment_idx in range(n_segments):
        segment = free_bits[
            segment_idx
            * len(free_bits)
            // n_segments : (segment_idx + 1)
            * len(free_bits)
            // n_segments
        ]
        wildcards = [0] if 2 * segment_idx == max_distance else segment
        variants += [
            (base_mask | sum(segment) - bit, bit if idx else 0)
            for idx, bit in enumerate(wildcards)
        ]
    return [(_to_signed_int64(mask), _to_signed_int64(bit)) for mask, bit in variants]


def _verify_candidate_pairs(members_df: DataFrame, max_distance: int) -> DataFrame:
    left_df = members_df.selectExpr(
        "mask", "bits", "must_differ", "fingerprint AS node"
    )
    right_df = members_df.selectExpr("mask", "bits", "fingerprint AS other")
    is_close = f"bit_count(node ^ other) <= {max_distance} AND (node ^ other) & must_differ = must_differ"
    return (
        left_df.join(right_df, ["mask", "bits"])
        .filter(f"node < other AND {is_close}")
        .select("node", "other")
    )


def _cluster_documents(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each fingerprint's component, and each component's representative row."""
    require_columns(docs_df.columns, ["doc_id", "text"])
    columns = {
        "doc_id": col("doc_id"),
        "fingerprint": simhash(text_bytes(), shingle_words),
    }
    fingerprints_df = checkpoint_and_release(
        select_aliased(docs_df, document_key() | columns)
    )
    distinct_df = checkpoint_and_release(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(struct(*KEY, "doc_id")).alias("first")
        )
    )
    connected_df = connected_components(
        find_close_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled_df = distinct_df.join(connected_df, "fingerprint", "left")
    components_df = checkpoint_and_release(
        labelled_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives_df = (
        components_df.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("component", "first.*")
    )
    return fingerprints_df, components_df, checkpoint_and_release(representatives_df)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63
