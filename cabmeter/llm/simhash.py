"""Near-duplicate detection with SimHash and deletion-variant signatures.

Fingerprints are split into ``k // 2 + 1`` segments, so any pair within Hamming distance ``k`` has a segment that
differs in at most one bit. Each segment value is indexed once per bit, with that bit as a wildcard. An equi-join on
these variants finds the values that differ by one bit, and the candidate fingerprints are then compared in full.

Spark estimates the size of exploded rows from their source table, so it could collect many times that estimate to
the driver for a broadcast. Every join on exploded rows therefore uses a sort-merge join hint.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    to_json,
    when,
)
from xxhash import xxh64_intdigest

from cabmeter.llm.support.components import with_roots
from cabmeter.llm.support.ranks import pack_row_struct
from cabmeter.llm.support.selection import (
    among,
    with_row_key,
    row_key,
    exclude_documents,
)
from cabmeter.llm.support.workers import map_texts
from cabmeter.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_KEY_THRESHOLD = 32

_MAX_SUPPORTED_DISTANCE = 4
_SLICE_BYTES = 4 * 2**20
_HASH_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed 64-bit integer: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with too few words forms a single
    shingle, and a blank text has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict:
    fingerprints = [
        fingerprint(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return {"fingerprint": pa.array(fingerprints, pa.int64())}


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Grouping is transitive. Blank texts share fingerprint zero and are matched like any other. A document with a null
    id is grouped by its text but never supplies the ``component_id``, which is null only if all ids in the group are.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = materialize(
        map_texts(
            docs.select("doc_id", "text"),
            fingerprint_fn,
            "fingerprint long",
            _SLICE_BYTES,
        ),
        "prints",
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-prints",
    )
    components = with_roots(
        distinct_fingerprints,
        "fingerprint",
        link_similar_fingerprints(distinct_fingerprints, max_distance),
    )
    component_ids = components.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = components.join(component_ids.hint("merge"), "root")
    return fingerprints.join(component_lookup.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep a single copy of the document with the smallest id in each near-duplicate group, preserving all columns."""
    groups = group_near_duplicates(with_row_key(docs), shingle_words, max_distance)
    is_canonical = (col("doc_id") == col("component_id")).alias("stays")
    duplicates = materialize(
        groups.groupBy("doc_id", is_canonical).count().filter("NOT stays OR count > 1"),
        "surplus",
    )
    canonical_copies = among(docs, duplicates.filter("stays")).select(
        row_key().alias("key"), pack_row_struct(docs)
    )
    deduplicated = (
        canonical_copies.groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return exclude_documents(docs, duplicates).union(deduplicated)


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all fingerprint pairs within ``max_distance``.

    A segment value shared by more than ``hot_key_threshold`` fingerprints is a hot key. Matches between hot keys use
    ``_link_hot_key_fingerprints`` instead of pairwise comparison, which bounds the work per fingerprint without
    losing connectivity.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {_MAX_SUPPORTED_DISTANCE} bits"
        )
    segments = [
        part.tolist()
        for part in np.array_split(np.arange(FINGERPRINT_BITS), max_distance // 2 + 1)
    ]
    segment_values = array(
        *(col("fingerprint").bitwiseAND(_mask(bits)) for bits in segments)
    )
    segment_index = distinct_fingerprints.select(
        "fingerprint", posexplode(segment_values).alias("segment", "value")
    )
    value_counts = materialize(
        segment_index.groupBy("segment", "value").agg(count("*").alias("size")),
        "segments",
    )

    exact_matches = value_counts.filter("size > 1").selectExpr(
        "segment", "value AS smaller", "value AS larger", "size"
    )
    candidates = (
        exact_matches.unionByName(_find_one_bit_pairs(value_counts, segments))
        .filter(col("size") <= hot_key_threshold)
        .join(
            segment_index.toDF("a", "segment", "smaller").hint("merge"),
            ["segment", "smaller"],
        )
        .join(
            segment_index.toDF("b", "segment", "larger").hint("merge"),
            ["segment", "larger"],
        )
    )
    verified = candidates.filter("smaller != larger OR a < b").filter(
        expr("bit_count(a ^ b)") <= max_distance
    )
    hot_keys = value_counts.filter(col("size") > hot_key_threshold)
    hot_fingerprints = (
        segment_index.hint("merge")
        .join(hot_keys, ["segment", "value"])
        .select("fingerprint")
        .distinct()
    )
    return verified.select("a", "b").union(
        _link_hot_key_fingerprints(hot_fingerprints, max_distance)
    )


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    unsigned = sum(1 << bit for bit in bits)
    return unsigned - (unsigned >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _find_one_bit_pairs(
    value_counts: DataFrame, segments: list[list[int]]
) -> DataFrame:
    """Find pairs of segment values that differ by one bit, where ``smaller`` is the one with the lower ``size``.

    Each variant matches at most two values, so the join has no hot keys.
    """
    bits = array(
        *(sequence(lit(segment[0]), lit(segment[-1])) for segment in segments)
    )[col("segment")]
    wildcard = expr("shiftleft(1L, bit)")
    variants = value_counts.withColumn("bit", explode(bits)).withColumn(
        "variant", col("value").bitwiseOR(wildcard)
    )
    join_keys = ["segment", "bit", "variant"]
    bit_set = variants.filter("value = variant").select(
        *join_keys, col("size").alias("ones")
    )
    bit_unset = variants.filter("value != variant").select(
        *join_keys, col("size").alias("zeros")
    )
    rarer_value = col("variant").bitwiseXOR(
        when(col("zeros") < col("ones"), wildcard).otherwise(0)
    )
    return bit_set.join(bit_unset.hint("merge"), join_keys).select(
        "segment",
        rarer_value.alias("smaller"),
        rarer_value.bitwiseXOR(wildcard).alias("larger"),
        least("ones", "zeros").alias("size"),
    )


def _link_hot_key_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints through shared midpoints in Hamming space, without enumerating all pairs.

    Two fingerprints are within distance ``d`` if and only if some point is within ``floor(d / 2)`` of one and
    ``ceil(d / 2)`` of the other. Every fingerprint within a point's outer radius is linked to the smallest
    fingerprint within its inner radius.
    """
    representatives = (
        fingerprints.select("fingerprint", _explode_hamming_ball(max_distance // 2))
        .groupBy("point")
        .min("fingerprint")
    )
    probes = fingerprints.select(
        "fingerprint", _explode_hamming_ball((max_distance + 1) // 2)
    )
    return (
        probes.join(representatives.hint("merge"), "point")
        .drop("point")
        .toDF("a", "b")
        .filter("a != b")
    )


def _explode_hamming_ball(radius: int) -> Column:
    flip_masks = (
        _mask(bits)
        for num_bits in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), num_bits)
    )
    literals = ", ".join(f"{mask}L" for mask in flip_masks)
    return explode(
        expr(f"transform(array({literals}), flip -> flip ^ fingerprint)")
    ).alias("point")
