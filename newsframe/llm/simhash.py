"""Near-duplicate detection using SimHash with pigeonring filtering.

The bits of a fingerprint are split into `d + 1` segments arranged in a ring. If two fingerprints
are within Hamming distance `d`, there is a starting segment from which every chain of `n`
consecutive segments contains at most `n * d / (d + 1)` differing bits (Qin and Xiao, "Pigeonring",
2018). That starting segment must therefore match exactly, so it is used as the bucket key. Longer
chains prune candidate pairs within a bucket before the full Hamming distance check.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from newsframe.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_id,
    doc_key_exprs,
    select_distinct_documents,
    exclude_documents,
)
from newsframe.llm.words import split_text, iter_chunk_slices, decode_texts
from newsframe.scale.components import connected_components, union_sets
from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize

_HASH_SEED = 42
_ALL_BITS_MASK = -1
_MAX_SUPPORTED_DISTANCE = 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    Text is tokenized on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more
    than half of the XXH64 hashes of the space-joined shingles. Text with fewer than `shingle_words`
    words is treated as a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        decoded = (
            text
            for chunk in iter_chunk_slices(texts)
            for text in decode_texts(texts[chunk])
        )
        return pa.array(
            [
                _to_signed_int64(_compute_fingerprint(text, shingle_words))
                for text in decoded
            ],
            pa.int64(),
        )

    return simhash_udf(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Assign a `fingerprint` and `component_id` to every (`doc_id`, `text`) row.

    Two documents are connected if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest `doc_id` in the connected component. Null and empty texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with a null
    `doc_id` are included, and a component with only such rows has a null `component_id`. Other
    columns are ignored, and empty input yields empty output. `bucket_rows` limits how many rows a
    task compares at once and does not affect the result.
    """
    fingerprints = materialize(
        docs.select(doc_id(), simhash("text", shingle_words).alias("fingerprint"))
    )
    components = _assign_components(
        fingerprints, [F.min("doc_id").alias("lowest")], max_distance, bucket_rows
    )
    component_ids = components.groupBy("component").agg(
        F.min("lowest").alias("component_id")
    )
    assignments = skew_join(components, component_ids, ["component"], "fingerprint")
    return skew_join(fingerprints, assignments, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each of `near_duplicate_groups`, preserving all columns.

    Null ids sort last. If the selected row has exact duplicates, only one copy is kept.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(*doc_key_exprs(), fingerprint))
    doc_counts = fingerprints.groupBy("fingerprint", *DOC_KEY_COLUMNS).agg(
        F.count("*").alias("rows")
    )
    first_doc = F.min(F.struct(*DOC_KEY_COLUMNS, "rows")).alias("first")
    components = _assign_components(doc_counts, [first_doc], max_distance, bucket_rows)
    canonical_docs = (
        components.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    has_duplicates = F.col("rows") > 1
    deduplicated = exclude_documents(
        docs,
        fingerprints.join(
            canonical_docs.filter(~has_duplicates), DOC_KEY_COLUMNS, "left_anti"
        ),
    )
    if components.filter("first.rows > 1").isEmpty():
        return deduplicated
    return deduplicated.union(
        select_distinct_documents(docs, canonical_docs.filter(has_duplicates))
    )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Build edges (`a`, `b`) that connect distinct `fingerprint` values within `max_distance`.

    Each bucket emits a spanning forest instead of all matching pairs, which yields the same
    connected components. A bucket larger than `bucket_rows` is split recursively instead of being
    compared, using a ring over the bits that still vary within it. Each split fixes a fraction of
    those bits, so even a dense cluster of near duplicates needs only a few iterations.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    # A bucket above this size varies in more than `max_distance` bits, so no segment is empty.
    max_bucket_size = max(bucket_rows, 2**max_distance)

    @F.arrow_udf("array<array<long>>")
    def chain_masks_udf(ring_masks: pa.Array) -> pa.Array:
        chains = [
            _build_chain_masks(ring_mask, max_distance)
            for ring_mask in ring_masks.to_pylist()
        ]
        return pa.array(chains, pa.list_(pa.list_(pa.int64())))

    initial_chains = F.lit(_build_chain_masks(_ALL_BITS_MASK, max_distance)).cast(
        "array<array<long>>"
    )
    pending = fingerprints.withColumns({"bucket": F.lit(0), "chains": initial_chains})
    small_buckets = []
    while True:
        entries = _assign_buckets(pending)
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("rows"), varying_bits.alias("ring")
        )
        oversized_buckets = materialize(
            bucket_stats.filter(F.col("rows") > max_bucket_size)
        )
        if oversized_buckets.isEmpty():
            small_buckets.append(entries)
            break
        splits = oversized_buckets.select(
            "bucket", chain_masks_udf("ring").alias("chains")
        )
        entries = materialize(skew_join(entries, splits, ["bucket"], "fingerprint"))
        small_buckets.append(entries.filter(F.isnull("chains")).drop("chains"))
        pending = entries.filter(F.isnotnull("chains"))

    buckets = reduce(DataFrame.unionByName, small_buckets).repartition("bucket")
    build_edges = partial(_build_bucket_edges, max_distance=max_distance)
    return buckets.sortWithinPartitions("bucket").mapInArrow(
        build_edges, "a long, b long"
    )


def _assign_components(
    fingerprints: DataFrame,
    agg_exprs: list[Column],
    max_distance: int,
    bucket_rows: int,
) -> DataFrame:
    """Aggregate to one row per fingerprint with `agg_exprs` and add its `component` label."""
    nodes = materialize(fingerprints.groupBy("fingerprint").agg(*agg_exprs))
    edges = build_hamming_edges(nodes.select("fingerprint"), max_distance, bucket_rows)
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labeled_nodes = nodes.join(labels, "fingerprint", "left")
    return materialize(
        labeled_nodes.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _assign_buckets(fingerprints: DataFrame) -> DataFrame:
    """Explode to one row per chain, bucketed by the fingerprint bits in the chain's first segment."""
    entries = fingerprints.select(
        "fingerprint", "bucket", F.explode("chains").alias("chain")
    )
    segment_mask = F.col("chain")[0]
    bucket = F.xxhash64(
        "bucket", segment_mask, F.col("fingerprint").bitwiseAND(segment_mask)
    )
    return entries.withColumn("bucket", bucket)


def _build_chain_masks(ring_mask: int, max_distance: int) -> list[list[int]]:
    """Split `ring_mask` into segments and return the cumulative chain masks starting at each one."""
    bits = [1 << position for position in range(64) if ring_mask >> position & 1]
    num_segments = max_distance + 1
    boundaries = [len(bits) * i // num_segments for i in range(num_segments + 1)]
    segments = [
        sum(bits[boundaries[i] : boundaries[i + 1]]) for i in range(num_segments)
    ]
    rotations = (segments[start:] + segments[:start] for start in range(num_segments))
    return [
        [_to_signed_int64(mask) for mask in accumulate(chain)] for chain in rotations
    ]


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for batches sorted by bucket, buffering the last bucket as it may span batches."""
    buffered = []
    for batch in batches:
        entries = pa.concat_batches([*buffered, batch])
        buckets = entries["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _spanning_forest(entries[:last_bucket_start], max_distance)
        buffered = [entries[last_bucket_start:]]
    for entries in buffered:
        yield _spanning_forest(entries, max_distance)


def _spanning_forest(entries: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    buckets = entries["bucket"].to_numpy()
    fingerprints = entries["fingerprint"].to_numpy()
    num_segments = max_distance + 1
    chains = (
        entries["chain"].flatten().to_numpy().view(np.uint64).reshape(-1, num_segments)
    )
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    roots = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    offset = 1
    while len(active := active[active + offset < bucket_ends[active]]):
        left = active
        diff_bits = (fingerprints[active] ^ fingerprints[active + offset]).view(
            np.uint64
        )
        for length in range(2, num_segments):
            max_chain_distance = length * max_distance // num_segments
            is_candidate = (
                np.bitwise_count(diff_bits & chains[left, length - 1])
                <= max_chain_distance
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        roots = union_sets(roots, left, left + offset)
        offset += 1
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    bit_counts, shingle_count, words = np.zeros(64, np.int64), 0, []
    for _, chunk in split_text(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + chunk.encode().lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    if words and not shingle_count:
        return xxh64_intdigest(b" ".join(words), _HASH_SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > shingle_count).tobytes())


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)
