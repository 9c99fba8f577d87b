"""Language identification by interpolated Kneser-Ney character models (Chen and Goodman, 1999).

Spark counts the character n-grams of all labelled documents and derives the Kneser-Ney statistics
from them. Models small enough to broadcast are collected as sorted arrays of n-gram hashes; larger
ones remain a DataFrame that is joined to the texts' n-grams. In both cases, each text is assigned
the language with the lowest cross-entropy per character.

A word is a lowercased run of letters followed by an end symbol; contexts never cross a word
boundary. Symbols are 16 bits wide, so an n-gram packs into one long whose low bits are its suffixes.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsframe.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    attach,
    doc_key_exprs,
)
from newsframe.llm.words import (
    ConcatenatedTexts,
    encode,
    rechunk_batches,
    split_text,
    iter_chunk_slices,
    splitmix64_finalize,
)
from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize
from newsframe.scale.sizes import fits_broadcast

UNDETERMINED_LANGUAGE = "und"

_SYMBOL_BITS = 16
_MAX_ORDER = 64 // _SYMBOL_BITS
_UNIFORM_PROBABILITY = 2.0**-_SYMBOL_BITS

# Letters that need more than 16 bits map to the 2,048 surrogate code points, which no text uses.
_SURROGATES = range(0xD800, 0xE000)

# The model stores a hash and a float for each n-gram, and the same for its context.
_BYTES_PER_NGRAM = 32

# Distinct n-grams are looked up once per chunk, so larger chunks amortize the lookups.
_CHUNK_SIZE = 2**21

# Bin width, in bits, of the held-out cross-entropy histogram.
_ENTROPY_BIN_WIDTH = 1 / 64

_PREDICTION_SCHEMA = "lang string, score double, cross_entropy double, typicality double, rejected boolean"


@dataclass(frozen=True)
class DistributedNgrams:
    """N-gram models of any size, kept in the DataFrame `rows` (`lang`, `length`, `gram`, `share`)."""

    rows: DataFrame
    languages: list[str]
    order: int

    def measure(self, docs: DataFrame) -> DataFrame:
        """Return the symbol count (`symbols`) and per-language surprisal (`bits`) of each document.

        The result is keyed by `DOC_KEY_COLUMNS` and omits documents with no letters.
        """
        texts = docs.select(*doc_key_exprs(), "text").distinct()
        schema = f"{DOC_KEY_SCHEMA}, gram long, seen long"
        counts = materialize(
            texts.mapInArrow(partial(_count_ngrams_per_text, order=self.order), schema)
        )
        surprisals = materialize(
            self._surprisals(materialize(counts.select("gram").distinct()))
        )
        bits = [
            F.sum(F.col("seen") * F.col("bits")[i]) for i in range(len(self.languages))
        ]
        return (
            skew_join(counts, surprisals, ["gram"], "doc_key", "inner")
            .groupBy(DOC_KEY_COLUMNS)
            .agg(F.sum("seen").alias("symbols"), F.array(*bits).alias("bits"))
        )

    def _surprisals(self, wanted: DataFrame) -> DataFrame:
        """Compute `_surprisal` on Spark for each `gram` in `wanted`, as a per-language `bits` array.

        Each n-gram length builds on the previous one, so a join key has at most one row per symbol.
        """
        context = F.shiftrightunsigned("gram", _SYMBOL_BITS).alias("context")
        # Sum in the same order as `_build_ngram_tables` so that floating-point rounding matches.
        sorted_shares = F.sort_array(F.collect_list(F.struct("gram", "share")))["share"]
        backoff_weight = 1 - F.aggregate(
            sorted_shares, F.lit(0.0), lambda acc, share: acc + share
        )
        backoff_probability = F.coalesce("weight", F.lit(1.0)) * F.col("probability")
        probability = (F.coalesce("share", F.lit(0.0)) + backoff_probability).alias(
            "probability"
        )
        uniform_columns = {
            "lang": F.explode(F.lit(self.languages)),
            "probability": F.lit(_UNIFORM_PROBABILITY),
        }

        level = None
        for length in range(1, self.order + 1):
            ngrams = wanted.select(_ngram_suffix(length).alias("gram")).distinct()
            ngrams = ngrams.select(
                "gram", context, _ngram_suffix(length - 1).alias("suffix")
            )
            if level is None:
                ngrams = ngrams.withColumns(uniform_columns)
            else:
                ngrams = ngrams.join(
                    level.withColumnRenamed("gram", "suffix"), "suffix"
                )
            shares = self.rows.filter(F.col("length") == length)
            backoff_weights = shares.groupBy("lang", context).agg(
                backoff_weight.alias("weight")
            )
            level = (
                ngrams.join(backoff_weights, ["lang", "context"], "left")
                .join(shares, ["lang", "gram"], "left")
                .select("lang", "gram", probability)
            )

        @F.arrow_udf("double")
        def surprisal_udf(probabilities: pa.Array) -> pa.Array:
            return pa.array(_quantized_surprisal(probabilities.to_numpy()))

        bits_by_language = F.sort_array(F.collect_list(F.struct("lang", "bits")))[
            "bits"
        ]
        level = level.withColumn("bits", surprisal_udf("probability"))
        return level.groupBy("gram").agg(bits_by_language.alias("bits"))


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram models and their held-out cross-entropy distributions.

    `tables[language][n - 1]` holds the sorted n-gram hashes, their discounted probabilities, the
    sorted context hashes, and each context's backoff weight. `held_out[language]` holds ascending
    cross-entropies and the number of held-out texts at or above each.

    Models larger than `spark.newsframe.broadcastBytes` leave `tables` empty and use `stored`.
    """

    tables: dict[str, list[tuple[np.ndarray, ...]]]
    held_out: dict[str, tuple[np.ndarray, np.ndarray]]
    stored: DistributedNgrams | None = None

    def judge(self, docs: DataFrame, false_rejection_rate: float = 0.01) -> DataFrame:
        """Add a `verdict` column, as described in `identify`, to every (`doc_id`, `text`) row.

        Supports models of any size. Other columns are preserved; an existing `verdict` is replaced.
        """
        if self.stored is None:
            return docs.withColumn(
                "verdict", self.identify("text", false_rejection_rate)
            )
        languages = self.stored.languages
        held_out = self.held_out

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(bits: pa.Array, symbol_counts: pa.Array) -> pa.Array:
            bits_by_language = bits.flatten().to_numpy().reshape(-1, len(languages)).T
            return _predict_from_surprisal(
                bits_by_language,
                symbol_counts.to_numpy(),
                languages,
                held_out,
                false_rejection_rate,
            )

        bits = F.coalesce("bits", F.lit([0.0] * len(languages)))
        row = F.col("row").withField(
            "verdict", predict_udf(bits, F.zeroifnull("symbols"))
        )
        return (
            attach(docs, self.stored.measure(docs))
            .select(row.alias("row"))
            .select("row.*")
        )

    def identify(
        self, text: Column | str, false_rejection_rate: float = 0.01
    ) -> Column:
        """Return a struct with the `lang` that has the lowest `cross_entropy`, in bits per symbol.

        `score` is that language's probability among the trained languages; ties are broken by code
        point order. `typicality` is the fraction of the language's held-out texts with at least the
        same cross-entropy. A text is `rejected`, as probably in none of the languages, if that
        fraction is at most `false_rejection_rate`. A language needs `1 / false_rejection_rate`
        held-out texts before it can reject any.

        Null texts and texts with no letters are `und` and rejected, with score 0, as is every text
        if no language was trained. A column expression cannot join, so use `judge` for `stored`
        models.
        """
        if self.stored is not None:
            raise ValueError("these models are too large to broadcast; use judge(docs)")
        broadcast_models = SparkSession.active().sparkContext.broadcast(
            (self.tables, self.held_out)
        )

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(texts: pa.Array) -> pa.Array:
            return _predict_languages(
                texts, *broadcast_models.value, false_rejection_rate
            )

        return predict_udf(text)


def train_language_models(
    docs: DataFrame, order: int = 4, calibration_fraction: float = 0.1
) -> LanguageModels:
    """Train on all (`text`, `lang`) rows that have a language and at least one letter.

    Rejection is calibrated on a hash-based holdout of `calibration_fraction` of the texts, scored
    by calibration (`twin`) models trained without them. The returned models are trained on every
    text and are not pruned. Duplicate rows each count, and other columns are ignored.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {_MAX_ORDER}")
    is_held_out = F.pmod(F.xxhash64("text"), 1000) < 1000 * calibration_fraction
    labelled = docs.select(
        F.col("lang").cast("string"), "text", is_held_out.alias("calibrating")
    )
    labelled = labelled.dropna()

    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, order=order),
        "lang string, calibrating boolean, gram long, seen long",
    )
    counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("seen").alias("in_all"),
        F.sum(F.when(~F.col("calibrating"), F.col("seen"))).alias("in_twin"),
    )
    unpivot_expr = "stack(2, false, in_all, true, in_twin) AS (twin, seen)"
    counts = materialize(counts.selectExpr("lang", "gram", unpivot_expr).dropna())
    ngrams = materialize(compute_kneser_ney_probabilities(counts, order))

    held_out = _calibrate(
        _build_models(ngrams.filter("twin"), order), labelled.filter("calibrating")
    )
    return replace(_build_models(ngrams.filter("NOT twin"), order), held_out=held_out)


def compute_kneser_ney_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Compute the discounted probability (`share`) of the n-grams of every `length`.

    `counts` has columns (`twin`, `lang`, `gram`, `seen`). Lower orders use continuation counts: the
    number of distinct symbols that precede the n-gram. The discount for each length is
    `n1 / (n1 + 2 * n2)`, based on the numbers of n-grams with counts 1 and 2.
    """
    model_keys = ["twin", "lang"]
    levels = [
        counts.withColumnRenamed("seen", "count").withColumn("length", F.lit(order))
    ]
    for length in range(order - 1, 0, -1):
        continuation_counts = (
            levels[-1].groupBy(*model_keys, _ngram_suffix(length).alias("gram")).count()
        )
        levels.append(continuation_counts.withColumn("length", F.lit(length)))
    ngrams = materialize(reduce(DataFrame.unionByName, levels))

    n1, n2 = (F.count_if(F.col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = ngrams.groupBy(*model_keys, "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    # A context has one row per following symbol, so a window partition has at most 65,536 rows.
    context_window = Window.partitionBy(
        *model_keys, "length", F.shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    return ngrams.join(materialize(discounts), [*model_keys, "length"]).select(
        *model_keys,
        "length",
        "gram",
        (
            (F.col("count") - F.col("discount")) / F.sum("count").over(context_window)
        ).alias("share"),
    )


def _build_models(ngrams: DataFrame, order: int) -> LanguageModels:
    """Build uncalibrated models, collecting them to the driver if small enough to broadcast."""
    if fits_broadcast(ngrams, F.lit(_BYTES_PER_NGRAM)):
        return LanguageModels(_build_ngram_tables(ngrams, order), {})
    languages = sorted(
        language for (language,) in ngrams.select("lang").distinct().collect()
    )
    return LanguageModels(
        {}, {}, DistributedNgrams(ngrams.drop("twin"), languages, order)
    )


def _build_ngram_tables(
    ngrams: DataFrame, order: int
) -> dict[str, list[tuple[np.ndarray, ...]]]:
    rows = ngrams.select("lang", "length", "gram", "share").toArrow().sort_by("gram")

    def build_table(language: str, length: int) -> tuple[np.ndarray, ...]:
        subset = rows.filter(
            (pc.field("lang") == language) & (pc.field("length") == length)
        )
        packed_ngrams = subset["gram"].to_numpy().view(np.uint64)
        shares = subset["share"].to_numpy()
        hashes, sort_indices = np.unique(
            splitmix64_finalize(packed_ngrams), return_index=True
        )
        context_hashes, context_indices = np.unique(
            splitmix64_finalize(packed_ngrams >> _SYMBOL_BITS), return_inverse=True
        )
        return (
            hashes,
            shares[sort_indices],
            context_hashes,
            1 - np.bincount(context_indices, shares),
        )

    languages = sorted(rows["lang"].unique().to_pylist())
    return {
        language: [build_table(language, length + 1) for length in range(order)]
        for language in languages
    }


def _calibrate(
    models: LanguageModels, docs: DataFrame
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Compute `held_out` from `docs`: a bounded-size cross-entropy histogram for each language."""
    predictions = models.judge(
        docs.select(F.xxhash64("text").alias("doc_id"), "lang", "text")
    )
    entropy_bin = (
        F.ceil(F.col("verdict.cross_entropy") / _ENTROPY_BIN_WIDTH) * _ENTROPY_BIN_WIDTH
    )
    histogram = (
        predictions.groupBy("lang", entropy_bin.alias("entropy"))
        .count()
        .toArrow()
        .drop_null()
    )
    held_out = {}
    for language in models.stored.languages if models.stored else models.tables:
        language_bins = histogram.filter(pc.field("lang") == language).sort_by(
            "entropy"
        )
        tail_counts = np.cumsum(np.append(language_bins["count"].to_numpy(), 0)[::-1])[
            ::-1
        ]
        held_out[language] = language_bins["entropy"].to_numpy(), tail_counts
    return held_out


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch.drop_columns("text")).append_column(
            "row", [np.arange(len(batch))]
        )
        groups = indexed.group_by(["lang", "calibrating"]).aggregate([("row", "list")])
        for group in groups.to_pylist():
            texts = batch["text"].take(group.pop("row_list"))
            for chunk_slice in iter_chunk_slices(texts, _CHUNK_SIZE):
                occurrences = pa.chunked_array(
                    [ngrams for _, ngrams in _iter_ngrams(texts[chunk_slice], order)]
                )
                ngrams, counts = occurrences.value_counts().flatten()
                labels = {
                    name: pa.repeat(value, len(ngrams)) for name, value in group.items()
                }
                yield pa.record_batch(
                    labels | {"gram": ngrams.view(pa.int64()), "seen": counts}
                )


def _count_ngrams_per_text(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        for symbol_counts, ngrams in _iter_ngrams(batch["text"], order):
            row_indices = np.repeat(np.arange(len(symbol_counts)), symbol_counts)
            occurrences = pa.table({"row": row_indices, "gram": ngrams.view(np.int64)})
            ngram_counts = occurrences.group_by(["row", "gram"]).aggregate(
                [([], "count_all")]
            )
            for count_batch in ngram_counts.to_batches():
                keys = {
                    name: batch[name].take(count_batch["row"])
                    for name in DOC_KEY_COLUMNS
                }
                yield pa.record_batch(
                    keys
                    | {"gram": count_batch["gram"], "seen": count_batch["count_all"]}
                )


def _predict_languages(
    texts: pa.Array, tables: dict, held_out: dict, false_rejection_rate: float
) -> pa.Array:
    bits = np.zeros((max(len(tables), 1), len(texts)))
    symbol_counts = np.zeros(len(texts))
    order = max(map(len, tables.values()), default=0)
    for chunk_slice in iter_chunk_slices(texts, _CHUNK_SIZE) if tables else ():
        for counts, ngrams in _iter_ngrams(texts[chunk_slice], order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct_ngrams = encoded.dictionary.to_numpy()
            ngram_indices = encoded.indices.to_numpy()
            row_indices = np.repeat(np.arange(len(counts)), counts)
            symbol_counts[chunk_slice] += counts
            for language_bits, model in zip(bits, tables.values()):
                surprisal = _surprisal(model, distinct_ngrams)[ngram_indices]
                language_bits[chunk_slice] += np.bincount(
                    row_indices, surprisal, len(counts)
                )
    return _predict_from_surprisal(
        bits, symbol_counts, list(tables), held_out, false_rejection_rate
    )


def _predict_from_surprisal(
    bits: np.ndarray,
    symbol_counts: np.ndarray,
    languages: list,
    held_out: dict,
    false_rejection_rate: float,
) -> pa.Array:
    """Build a prediction for each text from its symbol count and `bits` (one row per language)."""
    has_symbols = symbol_counts > 0
    best_index = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    entropy = min_bits / np.maximum(symbol_counts, 1)
    typicality = has_symbols.astype(float)
    for index, language in enumerate(languages):
        if language in held_out:
            (bin_edges, tail_counts), is_predicted = held_out[language], has_symbols & (
                best_index == index
            )
            num_at_or_above = tail_counts[
                np.searchsorted(bin_edges, entropy[is_predicted])
            ]
            typicality[is_predicted] = (1 + num_at_or_above) / (1 + tail_counts[0])
    fields = {
        "lang": pa.array([*languages, UNDETERMINED_LANGUAGE]).take(
            np.where(has_symbols, best_index, len(languages))
        ),
        "score": has_symbols / sum(np.exp2(min_bits - bits)),
        "cross_entropy": pa.array(entropy, mask=~has_symbols),
        "typicality": typicality,
        "rejected": typicality <= false_rejection_rate,
    }
    return pa.StructArray.from_arrays(fields.values(), fields)


def _surprisal(model: list[tuple[np.ndarray, ...]], ngrams: np.ndarray) -> np.ndarray:
    """Return the surprisal, in bits, of each n-gram's last symbol.

    Interpolation starts from the uniform distribution and proceeds to the highest order.
    """
    probability = np.full(len(ngrams), _UNIFORM_PROBABILITY)
    for length, (hashes, shares, context_hashes, backoff_weights) in enumerate(
        model, 1
    ):
        suffixes = ngrams & _suffix_mask(length)
        backoff_weight = _lookup_values(
            context_hashes, backoff_weights, suffixes >> _SYMBOL_BITS, 1.0
        )
        probability = (
            _lookup_values(hashes, shares, suffixes, 0.0) + backoff_weight * probability
        )
    return _quantized_surprisal(probability)


def _quantized_surprisal(probability: np.ndarray) -> np.ndarray:
    """Return surprisals rounded to multiples of 2**-20, so that sums are exact in any order."""
    return np.round(-np.log2(probability) * 2**20) / 2**20


def _lookup_values(
    hashes: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(hashes):
        return np.full(len(keys), default)
    key_hashes = splitmix64_finalize(keys)
    indices = np.minimum(np.searchsorted(hashes, key_hashes), len(hashes) - 1)
    return np.where(hashes[indices] == key_hashes, values[indices], default)


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk, yield the symbol count per text and the n-gram ending at each symbol."""
    concatenated = ConcatenatedTexts(texts)
    for offset, chunk in split_text(concatenated.text, _CHUNK_SIZE // 2):
        symbols = encode(chunk, _encode_symbol).astype(np.uint64)
        in_word = np.append(False, symbols[:-1] > 0)
        ngrams = symbols
        for _ in range(order - 1):
            ngrams = symbols | (np.roll(ngrams, 1) << _SYMBOL_BITS) * in_word
        positions = np.flatnonzero(in_word | (symbols > 0))
        yield np.diff(
            np.searchsorted(positions, concatenated.offsets - offset)
        ), ngrams[positions]


def _encode_symbol(character: str) -> int:
    if unicodedata.category(character)[0] != "L":
        return 0
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < 2**_SYMBOL_BITS
        else _SURROGATES[code_point % len(_SURROGATES)]
    )


def _ngram_suffix(length: int) -> Column:
    """Return the last `length` symbols of `gram`."""
    return F.col("gram").bitwiseAND(_suffix_mask(length) if length < _MAX_ORDER else -1)


def _suffix_mask(length: int) -> int:
    return 2 ** (_SYMBOL_BITS * length) - 1
