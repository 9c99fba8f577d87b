"""Detect benchmark passages in training documents, tolerating word substitutions.

A spaced seed is a mask over consecutive words; its hash ignores the words at zero positions (Ma,
Tromp and Li, "PatternHunter", 2002). Benchmark and document seeds are joined on their hash, and
each hit is verified by comparing the surrounding words. The masks are chosen so that at least one
hits every overlap within the substitution limit, so the search has no false negatives.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_id,
    doc_key_exprs,
    exclude_documents,
)
from newsframe.llm.words import (
    TokenizedTexts,
    folded,
    rechunk_batches,
    matrix_to_list_array,
    splitmix64_finalize,
)
from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize
from newsframe.scale.settings import BROADCAST_BYTES
from newsframe.scale.sizes import fits_broadcast

# Target Bloom filter bits per benchmark seed, subject to the broadcast size limit.
_BLOOM_BITS_PER_SEED = 256

# Maximum hits per Arrow batch returned to Spark, since each hit carries its context words.
_HITS_PER_BATCH = 2**15

# Maps (mask, whether it must span whole lines) to the item lengths that the mask searches for.
Probes = dict[tuple[str, bool], list[int]]


@dataclass(frozen=True)
class SeedFamily:
    """Overlap criteria, and spaced seed masks guaranteed to detect every such overlap.

    A document overlaps an item if at most `substitutions` words differ in some `window` of aligned
    words. For items shorter than the window, the limit is scaled proportionally and rounded down;
    `short_masks` are used where `masks` could miss such a match. Items with fewer than
    `min_item_words` words would occur inside sentences by chance, so they must match in full and
    span one or more whole lines.
    """

    window: int = 16
    substitutions: int = 4
    min_item_words: int = 8
    masks: tuple[str, ...] = (
        "1110111",
        "110010111",
        "11010001011",
        "1100100001011",
        "1111000010001",
    )
    short_masks: tuple[str, ...] = (
        "11111",
        "101111",
        "110111",
        "111011",
        "1100111",
        "1110101",
        "11010011",
    )

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 31:
            raise ValueError(
                "the window must be longer than its substitutions, and 31 at most"
            )
        all_masks = self.masks + self.short_masks
        if not self.masks or any(mask[0] + mask[-1] != "11" for mask in all_masks):
            raise ValueError("each mask must begin and end with 1")
        if min(map(len, all_masks)) > self.min_item_words:
            raise ValueError("no mask fits the shortest items")
        for num_words in (self.window, *range(self.min_item_words, self.window)):
            if uncovered := _find_uncovered_pattern(
                self._masks_for(num_words), num_words, self._allowed(num_words)
            ):
                raise ValueError(f"all masks miss substitutions at {uncovered}")

    @property
    def context(self) -> range:
        """Word offsets, relative to a hit's first word, covering all windows that can contain it."""
        return range(
            min(map(len, self.masks + self.short_masks)) - self.window, self.window
        )

    @property
    def full_length(self) -> int:
        """The word count at or above which all items use the same probes."""
        return max(self.window, self.min_item_words)

    def probes(self, item_lengths: Iterable[int]) -> Probes:
        """Return the probes for the given item lengths, which must not exceed `full_length`."""
        probes = {}
        for num_words in item_lengths:
            whole_lines = num_words < self.min_item_words
            for mask in (
                ["1" * num_words] if whole_lines else self._masks_for(num_words)
            ):
                probes.setdefault((mask, whole_lines), []).append(num_words)
        return probes

    def _allowed(self, num_words: int) -> int:
        return num_words * self.substitutions // self.window

    def _masks_for(self, num_words: int) -> tuple[str, ...]:
        use_short = num_words < self.window and _find_uncovered_pattern(
            self.masks, num_words, self._allowed(num_words)
        )
        return self.short_masks if use_short else self.masks


@cache
def _find_uncovered_pattern(
    masks: tuple[str, ...], num_words: int, substitutions: int
) -> str | None:
    """Return a substitution pattern that every mask misses (1 = substituted word), or None."""
    shifted_masks = [
        int(mask, 2) << shift
        for mask in masks
        for shift in range(num_words - len(mask) + 1)
    ]
    for positions in combinations(range(num_words), substitutions):
        pattern = sum(1 << position for position in positions)
        if all(mask & pattern for mask in shifted_masks):
            return f"{pattern:0{num_words}b}"
    return None


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return one row per alignment of a benchmark item with a document that overlaps it.

    Each row has the `DOC_KEY_COLUMNS`, the `item_id`, and the overlap's span in the document:
    `first_word` (zero-based offset) and `words` (length).
    """
    items_df = benchmark_df.select(F.col("item_id").cast("long"), "text").distinct()
    item_seeds_df = materialize(
        _extract_seeds(
            items_df, family, range(1, family.full_length + 1), filler=1
        ).withColumnsRenamed(
            {name: f"item_{name}" for name in ("at", "words", "context")}
        )
    )
    item_lengths = item_seeds_df.agg(
        F.collect_set(F.least("item_words", F.lit(family.full_length)))
    ).first()[0]
    texts_df = docs_df.select(*doc_key_exprs(), "text")
    hits_df = _extract_seeds(
        texts_df,
        family,
        item_lengths,
        filler=0,
        wanted=_build_bloom_filter(item_seeds_df),
    )
    if fits_broadcast(item_seeds_df, F.lit(64 + 4 * len(family.context))):
        candidates_df = hits_df.join(F.broadcast(item_seeds_df), "seed")
    else:
        candidates_df = skew_join(
            materialize(hits_df), item_seeds_df, ["seed"], "doc_key", "inner"
        )

    context_start = F.col("at") + family.context.start
    overlap_bits = F.col("overlap")
    span_start = F.min(
        context_start + F.bit_count(overlap_bits.bitwiseAND(-overlap_bits) - 1)
    )
    span_end = F.max(context_start + F.length(F.bin(overlap_bits)))
    return (
        _verify_candidates(candidates_df, family)
        .groupBy(
            *DOC_KEY_COLUMNS,
            "item_id",
            (F.col("at") - F.col("item_at")).alias("alignment"),
        )
        .agg(span_start.alias("first_word"), (span_end - span_start).alias("words"))
        .drop("alignment")
    )


def contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Report whether each (`doc_id`, `text`) row is `contaminated` by an (`item_id`, `text`) item.

    `items_found` is the number of overlapping items. `item_id` and `overlap_words` describe the
    longest overlap, with ties broken by lowest id. Words are case-insensitive alphanumeric runs, so
    changes to punctuation and line breaks do not prevent a match.

    Null and empty texts never match. Duplicate documents are preserved, and documents with a null
    id are checked like any other. Items sharing an id, including null, count as one item. Other
    columns are ignored. Empty input returns no rows; an empty benchmark leaves all documents clean.
    """
    item_overlaps_df = (
        find_benchmark_overlaps(docs_df, benchmark_df, family)
        .groupBy(*DOC_KEY_COLUMNS, "item_id")
        .agg(F.max("words").alias("words"))
    )
    doc_overlaps_df = item_overlaps_df.groupBy(DOC_KEY_COLUMNS).agg(
        F.count("*").alias("items_found"),
        F.min_by("item_id", F.struct(-F.col("words"), "item_id")).alias("item_id"),
        F.max("words").alias("overlap_words"),
    )
    joined_df = docs_df.select(*doc_key_exprs(), doc_id()).join(
        doc_overlaps_df, DOC_KEY_COLUMNS, "left"
    )
    return joined_df.select(
        "doc_id",
        F.isnotnull("items_found").alias("contaminated"),
        F.zeroifnull("items_found").alias("items_found"),
        "item_id",
        F.zeroifnull("overlap_words").alias("overlap_words"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows that `contamination_report` would flag, preserving all columns."""
    return exclude_documents(
        docs_df,
        find_benchmark_overlaps(docs_df, benchmark_df, family)
        .select(DOC_KEY_COLUMNS)
        .distinct(),
    )


def _verify_candidates(candidates_df: DataFrame, family: SeedFamily) -> DataFrame:
    """Keep hits in a window with enough matching words, adding their bitmask as `overlap`."""
    positions = range(len(family.context))
    match_bits_sql = " | ".join(
        f"if(context[{i}] = item_context[{i}], {1 << i}L, 0L)" for i in positions
    )
    compared_words = F.least("item_words", F.lit(family.window))
    min_matches = compared_words - F.floor(
        compared_words * family.substitutions / family.window
    )
    window_mask = (1 << family.window) - 1
    windows = [
        F.col("equal").bitwiseAND(window_mask << shift)
        for shift in range(1 - family.context.start)
    ]
    valid_windows = [
        F.when(F.bit_count(window) >= min_matches, window).otherwise(0)
        for window in windows
    ]
    overlap_bits = reduce(lambda acc, x: acc.bitwiseOR(x), valid_windows)
    # Filter via explode: a plain predicate would be pushed down into the join, with the `equal`
    # expression inlined into every term.
    nonzero_overlap = F.explode(F.filter(F.array(overlap_bits), lambda bits: bits != 0))
    return candidates_df.withColumn("equal", F.expr(match_bits_sql)).withColumn(
        "overlap", nonzero_overlap
    )


def _extract_seeds(
    texts_df: DataFrame,
    family: SeedFamily,
    item_lengths: Iterable[int],
    filler: int,
    wanted: Broadcast | None = None,
) -> DataFrame:
    """Explode `text` into seed rows: hash (`seed`), offset (`at`), text length (`words`), `context`.

    `context` holds hashes of the words around the seed, padded with `filler` beyond the text's
    bounds. For documents, `wanted` is the benchmark Bloom filter, and seeds that pass it are emitted
    for all `item_lengths`. Without `wanted`, the texts are benchmark items, and each emits only the
    seeds for its own length.
    """
    key_ddl = texts_df.drop("text").schema.toDDL()
    schema = f"{key_ddl}, seed long, at int, words int, context array<int>"
    probes = family.probes(item_lengths)
    hash_seeds = partial(
        _hash_seeds, family=family, probes=probes, filler=filler, wanted=wanted
    )
    return texts_df.mapInArrow(hash_seeds, schema)


def _hash_seeds(
    batches: Iterator[pa.RecordBatch],
    family: SeedFamily,
    probes: Probes,
    filler: int,
    wanted: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.array(family.context)
    for batch in rechunk_batches(batches):
        tokens = TokenizedTexts(batch["text"], folded)
        truncated_hashes = tokens.hashes.astype(np.int32) | 2
        for starts, seeds in _masked_hashes(tokens, family, probes, wanted):
            rows, positions = tokens.rows[starts], starts[:, None] + context_offsets
            in_bounds = (positions >= tokens.first[rows, None]) & (
                positions < tokens.first[rows + 1, None]
            )
            context = np.where(
                in_bounds, truncated_hashes.take(positions, mode="clip"), filler
            )
            key_columns = {
                name: batch[name].take(rows)
                for name in batch.column_names
                if name != "text"
            }
            seed_columns = {
                "seed": seeds.view(np.int64),
                "at": (starts - tokens.first[rows]).astype(np.int32),
                "words": tokens.counts[rows].astype(np.int32),
                "context": matrix_to_list_array(context),
            }
            yield pa.record_batch(key_columns | seed_columns)


def _masked_hashes(
    tokens: TokenizedTexts, family: SeedFamily, probes: Probes, wanted: Broadcast | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of start offsets and hashes for every mask placement, filtered by `wanted`."""
    if not probes:
        return
    line_breaks = (
        _find_line_breaks(tokens)
        if any(whole_lines for _, whole_lines in probes)
        else None
    )
    all_starts, all_seeds = [], []
    for (mask, whole_lines), item_lengths in probes.items():
        is_selected = tokens.fits(len(mask))
        if whole_lines:
            is_selected &= line_breaks[: len(is_selected)] & line_breaks[len(mask) :]
        if wanted is None:
            matches_length = np.isin(
                np.minimum(tokens.counts, family.full_length), item_lengths
            )
            is_selected &= matches_length[tokens.rows[: len(is_selected)]]
        probe_salt = (int(mask, 2) << 8) | (whole_lines << 7)
        multipliers = (
            splitmix64_finalize(np.arange(len(mask), dtype=np.uint64) + probe_salt) | 1
        )
        seeds = np.zeros(len(is_selected), np.uint64)
        for position, mask_bit in enumerate(mask):
            if mask_bit == "1":
                seeds += (
                    tokens.hashes[position : position + len(seeds)]
                    * multipliers[position]
                )
        if wanted is not None:
            block_index, bits = _bloom_filter_positions(seeds, len(wanted.value))
            is_selected &= wanted.value[block_index.view(np.int64)] & bits == bits
        all_starts.append(np.flatnonzero(is_selected))
        all_seeds.append(seeds[is_selected])
    starts = np.concatenate(all_starts)
    seeds = np.concatenate(all_seeds)
    for offset in range(0, len(starts), _HITS_PER_BATCH):
        yield starts[offset : offset + _HITS_PER_BATCH], seeds[
            offset : offset + _HITS_PER_BATCH
        ]


def _find_line_breaks(tokens: TokenizedTexts) -> np.ndarray:
    """Return a boolean array marking line boundaries before each word and after the last word."""
    newline_offsets = [match.start() for match in re.finditer("\n", tokens.joined.text)]
    line_breaks = np.zeros(len(tokens.starts) + 1, bool)
    line_breaks[np.searchsorted(tokens.starts, [0, *newline_offsets])] = True
    return line_breaks


def _build_bloom_filter(seeds_df: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter that sets two bits per benchmark seed, within the broadcast limit.

    Documents produce several seeds per word. The filter drops nearly all non-matching seeds before
    they leave their task, with no false negatives. A very large benchmark only raises the false
    positive rate.
    """
    spark = seeds_df.sparkSession
    max_blocks = min(
        seeds_df.count() * _BLOOM_BITS_PER_SEED // 32, BROADCAST_BYTES.get(spark) // 16
    )
    bitmap = np.zeros(1 << max(max_blocks.bit_length() - 1, 0), np.int64)
    block_index = F.expr(f"(seed >>> 16) & {len(bitmap) - 1}")
    bits = F.expr("(1L << int(seed >>> 58)) | (1L << int((seed >>> 52) & 63))")
    blocks = (
        seeds_df.groupBy(block_index.alias("cell"))
        .agg(F.bit_or(bits).alias("bits"))
        .toArrow()
    )
    bitmap[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return spark.sparkContext.broadcast(bitmap.view(np.uint64))


def _bloom_filter_positions(
    seeds: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and the bits that `_build_bloom_filter` sets for each seed."""
    return (seeds >> 16) & (num_blocks - 1), (1 << (seeds >> 58)) | (
        1 << ((seeds >> 52) & 63)
    )
