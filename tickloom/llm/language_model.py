"""Hidden Markov language model, trained on a full corpus, for scoring how typical a text is.

A text is tokenized into ASCII-lowercased words followed by one end token. The hidden states emit
*symbols*: each frequent token has a dedicated symbol, and the rest are bucketed into spelling
classes. Within a class, token probabilities are exact corpus counts with add-one smoothing. The
model therefore covers the full vocabulary while the model data that tasks receive and return has a
fixed size: counts for the most frequent tokens are broadcast, and the rest are joined from a table.
"""

from __future__ import annotations

import logging
import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import batches, hmm
from tickloom.llm.batches import EncodedWords
from tickloom.llm.columns import select_texts
from tickloom.llm.staging import staging, materialize_to_storage

# Words are never empty, so the empty string is safe to use as the end token.
END = ""
SPELLING_CLASSES = 2048
MAX_LEXICON_TOKEN_BYTES = 64
# Pseudocounts per observed symbol, smoothing each state's emissions toward the corpus distribution.
EMISSION_PRIOR = 1.0

# Much of a sub-batch's cost is fixed overhead: hashing the lexicon, and one step per lane position.
_SUB_BATCH_BYTES = 6 * 2**20
_TOKEN_COUNT_SCHEMA = "token string, spelling int, count bigint"
_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, log_counts double, score double, unlisted array<string>"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and stopping criteria for Baum-Welch training. Each pass scans all texts.

    Training converges when a pass improves the log10 likelihood per token by less than
    ``tolerance``; the default is about a 0.25% change in perplexity. A warning is logged if the
    ``passes`` limit is reached first.

    Up to ``own_symbols`` tokens with at least ``min_count`` occurrences get a dedicated symbol.
    Counts for up to ``listed_tokens`` tokens are broadcast; this limit only affects how many are
    looked up with a join instead.
    """

    states: int = 8
    passes: int = 50
    tolerance: float = 0.001
    own_symbols: int = 8192
    min_count: int = 10
    listed_tokens: int = 2**18
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0
            <= self.own_symbols
            <= min(self.listed_tokens, 2**16 - SPELLING_CLASSES)
        ):
            raise ValueError(
                "own symbols must be among the listed tokens, and fit 16 bits"
            )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens with their counts and symbols, and every symbol's smoothed count."""

    tokens: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count, using a count of 0 for out-of-lexicon tokens."""
        indices = pc.index_in(tokens, self.tokens)
        in_lexicon = indices.is_valid().to_numpy(False)
        matched_indices = indices.drop_null().to_numpy()
        symbols = np.empty(len(tokens), "<u2")
        counts = np.zeros(len(tokens), np.int64)
        symbols[in_lexicon], counts[in_lexicon] = (
            self.symbols[matched_indices],
            self.counts[matched_indices],
        )
        symbols[~in_lexicon] = _spelling_classes(tokens.filter(indices.is_null()))
        return symbols, counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` holds every training ``token`` and its ``count``; the other fields have a fixed size.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    chain: hmm.Hmm


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the text of every row, including duplicates. Empty input gives an empty vocabulary."""
    partial_counts = _map_texts(docs, _count_tokens, _TOKEN_COUNT_SCHEMA)
    counts = materialize_to_storage(
        partial_counts.groupBy("token", "spelling").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.selectExpr(
        "zeroifnull(sum(count))", "count(*)"
    ).first()
    lexicon = _build_lexicon(counts, config)

    def encode_batch(piece: pa.RecordBatch) -> dict:
        tokens = _tokenize(piece["text"])
        symbols, _ = lexicon.look_up(tokens.distinct)
        return {"symbols": batches.to_binary(symbols[tokens.codes], tokens.offsets)}

    with staging(docs.sparkSession) as stage:
        sequences = stage(_map_texts(docs, encode_batch, "symbols binary"))
        hmm_model = _baum_welch(sequences, n_tokens, lexicon, config)
    return LanguageModel(counts, n_tokens, n_distinct, lexicon, hmm_model)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two scores per row.

    ``score`` is the model's log10 likelihood, marginalised exactly over all state paths.
    ``base_score`` is a baseline: the log10 likelihood under a unigram model of the same counts with
    add-one smoothing.

    A null or empty text consists of only the end token. Null and duplicate ids are passed through,
    and equal texts get equal scores. Other columns are ignored, and empty input returns no rows.
    """
    lexicon, hmm_model = model.lexicon, model.chain

    def score_batch(piece: pa.RecordBatch) -> dict:
        tokens = _tokenize(piece["text"])
        starts = tokens.offsets[:-1]
        lengths = np.diff(tokens.offsets)
        symbols, counts = lexicon.look_up(tokens.distinct)
        conditional_log_probs = np.log10((counts + 1) / lexicon.masses[symbols])[
            tokens.codes
        ]
        hmm_log_likelihoods = hmm.log10_likelihoods(
            hmm_model, symbols[tokens.codes], lengths
        )
        is_out_of_lexicon = (counts == 0)[tokens.codes]
        out_of_lexicon_tokens = tokens.distinct.take(tokens.codes[is_out_of_lexicon])
        out_of_lexicon_offsets = batches.lengths_to_offsets(is_out_of_lexicon)[
            tokens.offsets
        ]
        return {
            "doc_id": piece["doc_id"],
            "n_tokens": lengths,
            "log_counts": np.add.reduceat(np.log10(counts + 1)[tokens.codes], starts),
            "score": hmm_log_likelihoods
            + np.add.reduceat(conditional_log_probs, starts),
            "unlisted": batches.list_array(
                out_of_lexicon_tokens, out_of_lexicon_offsets
            ),
        }

    with staging(docs.sparkSession) as stage:
        # Tasks score out-of-lexicon tokens as unseen; joining their counts then corrects the score.
        partial_scores = _map_texts(docs, score_batch, _SCORE_SCHEMA)
        partial_scores = stage(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        rare_token_stats = (
            partial_scores.select("row", F.explode("unlisted").alias("token"))
            .join(model.counts, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("worth"),
            )
        )
        correction = F.coalesce("worth", F.lit(0.0))
        smoothed_total = model.n_tokens + model.n_distinct + 1
        base_score = (
            F.col("log_counts")
            + correction
            - F.col("n_tokens") * math.log10(smoothed_total)
        )
        return materialize_to_storage(
            partial_scores.withColumn(
                "n_listed", F.col("n_tokens") - F.size("unlisted")
            )
            .join(rare_token_stats, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_listed") + F.zeroifnull("n_rare")).alias("n_known"),
                base_score.alias("base_score"),
                (F.col("score") + correction).alias("score"),
            )
        )


def _map_texts(
    docs: DataFrame, batch_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    return batches.map_sub_batches(
        select_texts(docs), "text", batch_fn, schema, _SUB_BATCH_BYTES
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    words = EncodedWords.of(pc.ascii_lower(texts))
    return EncodedWords(
        pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([END])]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _spelling_classes(tokens: pa.Array) -> np.ndarray:
    """Hash each token to a spelling class by its first two characters and its last.

    These characters indicate the token's language and punctuation.
    """
    affixes = pc.utf8_slice_codeunits(tokens, 0, 2), pc.utf8_slice_codeunits(tokens, -1)
    affix_keys = pc.binary_join_element_wise(*affixes, "").dictionary_encode()
    distinct_keys = affix_keys.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(zlib.crc32, distinct_keys), np.int64)
    return np.int32(hashes % SPELLING_CLASSES)[affix_keys.indices.to_numpy()]


def _count_tokens(piece: pa.RecordBatch) -> dict:
    tokens = _tokenize(piece["text"])
    class_ids = _spelling_classes(tokens.distinct)
    return {
        "token": tokens.distinct,
        "spelling": class_ids,
        "count": np.bincount(tokens.codes),
    }


def _build_lexicon(counts: DataFrame, config: TrainingConfig) -> Lexicon:
    # Rank the distinct counts, at most sqrt(2 N) of them, to avoid sorting the vocabulary.
    short_tokens = counts.filter(F.octet_length("token") <= MAX_LEXICON_TOKEN_BYTES)
    rank = F.sum("tokens").over(Window.orderBy(F.desc("count"))).alias("rank")
    count_ranks = (
        short_tokens.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .select("count", rank)
    )
    limits = config.listed_tokens, config.own_symbols
    lexicon_cutoff, symbol_cutoff = count_ranks.selectExpr(
        *(f"zeroifnull(max(count) FILTER (WHERE rank > {limit}))" for limit in limits)
    ).first()
    lexicon_table = (
        short_tokens.filter(F.col("count") > lexicon_cutoff).toArrow().sort_by("token")
    )
    lexicon_counts = lexicon_table["count"].to_numpy()
    class_ids = lexicon_table["spelling"].to_numpy()
    has_own_symbol = lexicon_counts > max(symbol_cutoff, config.min_count - 1)
    symbols = np.where(
        has_own_symbol, SPELLING_CLASSES + np.cumsum(has_own_symbol) - 1, class_ids
    )

    # Reserve one pseudocount per class for unseen tokens.
    class_totals = (
        counts.groupBy("spelling")
        .agg(F.sum(F.col("count") + 1).alias("mass"))
        .toArrow()
    )
    smoothed_counts = np.concatenate(
        [np.ones(SPELLING_CLASSES), lexicon_counts[has_own_symbol] + 1]
    )
    smoothed_counts[class_totals["spelling"].to_numpy()] += class_totals[
        "mass"
    ].to_numpy()
    np.subtract.at(
        smoothed_counts, class_ids[has_own_symbol], lexicon_counts[has_own_symbol] + 1
    )
    tokens = lexicon_table["token"].combine_chunks().cast(pa.string())
    return Lexicon(tokens, lexicon_counts, symbols, smoothed_counts)


def _baum_welch(
    sequences: DataFrame, n_tokens: int, lexicon: Lexicon, config: TrainingConfig
) -> hmm.Hmm:
    hmm_model = _init_hmm(lexicon, config)
    prev_mean_log_likelihood = -math.inf
    for iteration in range(config.passes):
        counts, log_likelihood = _expected_counts(sequences, hmm_model)
        hmm_model = _estimate_parameters(counts, lexicon)
        mean_log_likelihood = log_likelihood / max(n_tokens, 1)
        log.info(
            "after %d passes: log10 probability %.4f per token",
            iteration,
            mean_log_likelihood,
        )
        if mean_log_likelihood - prev_mean_log_likelihood < config.tolerance:
            return hmm_model
        prev_mean_log_likelihood = mean_log_likelihood
    log.warning("the language model has not converged in %d passes", config.passes)
    return hmm_model


def _init_hmm(lexicon: Lexicon, config: TrainingConfig) -> hmm.Hmm:
    """Initialise an HMM with high self-transition probabilities and randomly perturbed emissions."""
    n_states = config.states
    rng = np.random.default_rng(config.seed)
    emission = lexicon.masses * rng.gamma(2.0, size=(n_states, len(lexicon.masses)))
    transition = 0.99 * np.eye(n_states) + 0.01 / n_states
    return hmm.Hmm(
        np.full(n_states, 1 / n_states), transition, hmm.normalised(emission)
    )


def _expected_counts(sequences: DataFrame, hmm_model: hmm.Hmm) -> tuple[hmm.Hmm, float]:
    """Run the E-step: sum expected counts per partition, then aggregate by parameter index."""
    vector_size = len(hmm_model.flattened()) + 1
    # Single precision is enough for per-token counts. Scoring uses double precision.
    float32_model = hmm_model.refilled(np.float32(hmm_model.flattened()))

    def sum_partition_counts(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(vector_size)
        for piece in batches.split_batches(partition, "symbols"):
            symbols, offsets = batches.from_binary(piece["symbols"], "<u2")
            counts, log_likelihood = hmm.expected_counts(
                float32_model, symbols, np.diff(offsets)
            )
            sums += np.append(counts.flattened(), log_likelihood)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "value": sums[sums != 0]})

    partial_sums = sequences.mapInArrow(
        sum_partition_counts, "cell bigint, value double"
    )
    aggregated = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    totals = np.zeros(vector_size)
    totals[aggregated["cell"].to_numpy()] = aggregated["value"].to_numpy()
    return hmm_model.refilled(totals[:-1]), totals[-1]


def _estimate_parameters(counts: hmm.Hmm, lexicon: Lexicon) -> hmm.Hmm:
    """Run the M-step: normalise the expected counts, with smoothing to avoid zero probabilities."""
    prior_weight = EMISSION_PRIOR * (np.count_nonzero(lexicon.masses > 1) + 1)
    emission = counts.emission + prior_weight * hmm.normalised(lexicon.masses)
    return hmm.Hmm(
        *map(hmm.normalised, (counts.start + 1, counts.transition + 1, emission))
    )
