"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles.  Documents whose fingerprints differ in at most two bits are
linked, and links are followed to whole groups.

Linked fingerprints are found by keys.  The bits form three segments, so of two
differing bits at least one segment has none and the next one, in a circle, at
most one.  A key holds the first segment as it is and the second as the index of
a codeword of the binary Golay code near it.  Every 23-bit word is within three
bits of exactly one codeword; a word exactly three bits away gets the five
codewords four bits away as well.  Then two words that differ in one bit always
share a codeword that is nearest to one of them.  Pairs with a common key are
verified by counting their differing bits.

Where very many different fingerprints share a key, pairs would grow with the
square of their number.  Those fingerprints are linked through the values one
bit away from them instead: two fingerprints differ in at most two bits exactly
if they have such a value in common.  No candidate is left out either way.

Null text counts as empty; a text without words has fingerprint zero and is
linked like any other.  Only the id and the text are read, so other columns may
have any name; repeated rows get the same result.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.components import connected_components
from tesserae.llm.exact_dedup import once_per_id
from tesserae.session import materialize
from tesserae.sources.tables import read_table

SEED = 42
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # lowest bit and width
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: lower-cased A to Z, words between ASCII white space, repeated shingles counted."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for begin in range(0, total, 65_536):
        part = words[begin : begin + 65_536 + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(words) > shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprint_column(text: F.Column, shingle: int) -> F.Column:
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), shingle) for text in texts], pa.int64())

    return hashed(text)


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words, as polynomials over two elements, by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_GENERATOR << bit - 11, 0)
    return rest


@functools.cache
def _error_patterns() -> np.ndarray:
    """By remainder: the flips that lead to the nearest codeword, then those to further ones.

    Unused places repeat the first flips.
    """
    flips = [
        sum(1 << bit for bit in bits) for n in range(5) for bits in itertools.combinations(range(23), n)
    ]
    found: list[list[int]] = [[] for _ in range(2048)]
    for flip, rest in zip(flips, _remainders(np.array(flips)).tolist()):
        if not found[rest] or found[rest][0].bit_count() == 3:
            found[rest].append(flip)
    return np.array([(some * 6)[:6] if len(some) == 1 else some for some in found])


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, by segment and codeword; the nearest codeword comes first."""
    bits = fingerprints.astype(np.uint64)
    parts = [(bits >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        near = parts[(i + 1) % 3]
        codewords = near[:, None] ^ _error_patterns()[_remainders(near)]
        keys.append((i << 34) | (exact[:, None] << 12) | (codewords >> 11))
    return np.stack(keys, axis=1)


def _key_columns(value: F.Column) -> F.Column:
    """``nearest``: one key per segment; ``reached``: all keys."""

    @F.arrow_udf("struct<nearest: array<long>, reached: array<long>>")
    def keys(values: pa.Array) -> pa.Array:
        found = golay_keys(values.to_numpy(zero_copy_only=False).astype(np.int64))
        reached = [np.unique(row).tolist() for row in found.reshape(len(found), -1)]
        return pa.StructArray.from_arrays(
            [pa.array(found[:, :, 0].tolist(), pa.list_(pa.int64())), pa.array(reached, pa.list_(pa.int64()))],
            names=["nearest", "reached"],
        )

    return keys(value)


def fingerprint_links(nodes: DataFrame, max_distance: int, crowd: int = 1000) -> DataFrame:
    """Pairs ``a, b`` of nodes that connect all fingerprints at most ``max_distance`` bits apart.

    ``nodes`` has distinct values ``value`` and their ids ``node``.  ``crowd``
    is the number of values from which a key's values are linked through their
    neighbours instead of in pairs; it changes the work, not the groups.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    keyed = materialize(nodes.withColumn("keys", _key_columns(F.col("value"))))
    reached = keyed.select("node", "value", F.explode("keys.reached").alias("key"))
    crowded = reached.groupBy("key").count().filter(F.col("count") > crowd).select("key")
    left = keyed.select(
        F.col("node").alias("a"), F.col("value").alias("a_value"), F.explode("keys.nearest").alias("key")
    ).join(crowded, "key", "left_anti")
    differing = F.bit_count(F.col("a_value").bitwiseXOR(F.col("value")))
    pairs = (
        left.join(reached, "key")
        .filter((F.col("a_value") < F.col("value")) & (differing <= max_distance))
        .select("a", F.col("node").alias("b"))
    )
    dense = reached.join(crowded, "key", "left_semi").select("node", "value").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit if bit < 63 else -(1 << 63)) for bit in range(64)))
    around = dense.select("node", "value", F.explode(flips).alias("flip")).select(
        "node", F.col("value").bitwiseXOR(F.col("flip")).alias("point"), "flip"
    )
    # At most 65 values lie within one bit of a point.
    centre = F.min("node") if max_distance == 2 else F.min(F.when(F.col("flip") == 0, F.col("node")))
    stars = (
        around.groupBy("point")
        .agg(centre.alias("a"), F.collect_list("node").alias("nodes"))
        .filter(F.size("nodes") > 1)
        .select("a", F.explode("nodes").alias("b"))
    )
    return pairs.union(stars) if max_distance else pairs


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is in 16 hexadecimal digits; ``component_id`` is the
    smallest id among the documents linked to this one, itself included.
    """
    hashed = materialize(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("value")))
    nodes = materialize(hashed.groupBy("value").agg(F.min("doc_id").alias("node")))
    components = connected_components(fingerprint_links(nodes, max_distance))
    groups = nodes.join(components, "node", "left").select(
        "value", F.coalesce("component", "node").alias("component_id")
    )
    digits = F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint")
    return hashed.join(groups, "value").select("doc_id", digits, "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each group, that with the smallest id, with all its columns.

    Of rows that repeat both the id and the fingerprint one stays, whichever comes first.
    """
    groups = near_duplicate_groups(docs, shingle, max_distance)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("component_id")
    stays = docs.join(first, docs["doc_id"].eqNullSafe(first["component_id"]), "left_semi")
    return once_per_id(docs, stays, fingerprint_column(F.col("text"), shingle))


def near_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
