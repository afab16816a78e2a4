"""Text scoring with a log-bilinear language model trained on the whole corpus.

Texts are tokenized into words, with A-Z lowercased, plus an end-of-text token. Token counts grow
with the corpus, so they stay in a DataFrame and only the most frequent are broadcast. The network
models the top tokens and a single out-of-vocabulary (OOV) token, whose probability is distributed
over the remaining tokens according to their counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from pricetrail.llm.log_bilinear import LogBilinear, ModelShape, Trainer
from pricetrail.llm.tasks import (
    Batches,
    sanitize_text,
    partial_counts,
    map_partitions,
    apply_text_udf,
    sum_over_partitions,
    text_chunks,
)
from pricetrail.llm.text import RaggedArray, as_signed, word_hashes
from pricetrail.session import materialize

_END_OF_TEXT = 0
_PARTIAL_SCORES_SCHEMA = "struct<n_tokens: bigint, n_known: bigint, base: double, model: double, rare: array<bigint>>"


def token_keys(texts: pa.Array) -> RaggedArray:
    """Return each text's word hashes, followed by the end-of-text token."""
    words = word_hashes(texts)
    keys = np.insert(as_signed(words.values), words.bounds[1:], _END_OF_TEXT)
    return RaggedArray.of_sizes(keys, words.sizes + 1)


@dataclass(frozen=True)
class Vocabulary:
    """The `keys` and `counts` of the most frequent tokens. The first `modelled` have embeddings.

    `total` and `distinct` are token counts over the whole training corpus.
    """

    keys: np.ndarray
    counts: np.ndarray
    modelled: int
    total: int
    distinct: int

    @property
    def mass(self) -> int:
        """The total count after add-one smoothing, including one for unseen tokens."""
        return self.total + self.distinct + 1

    @property
    def other_mass(self) -> int:
        """The portion of `mass` assigned to tokens without an embedding."""
        return self.mass - int(self.counts[: self.modelled].sum()) - self.modelled

    @property
    def unigrams(self) -> np.ndarray:
        return np.append(self.counts[: self.modelled] + 1, self.other_mass) / self.mass

    def ranks(self, tokens: RaggedArray) -> np.ndarray:
        """Return each token's index in `keys`, or `len(keys)` if it is missing."""
        indices = self._index.get_indexer(tokens.values)
        return np.where(indices < 0, len(self.keys), indices)

    @cached_property
    def log_counts(self) -> np.ndarray:
        """`log10(count + 1)`, indexed by token rank."""
        return np.log10(np.append(self.counts, 0) + 1)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its vocabulary, and the materialized `counts` of all training tokens."""

    shape: ModelShape
    parameters: Broadcast[np.ndarray]
    vocabulary: Broadcast[Vocabulary]
    counts: DataFrame

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the `text` of each row without truncation.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two
        log10 probabilities: `base_score` from add-one smoothed unigrams, and the model's `score`.

        Null and empty texts contain only the end-of-text token. Each input row produces one output
        row, including duplicates and rows with a null id. Other columns are ignored, and empty
        input produces empty output.
        """
        partial_scores = _partial_scores(
            self.shape, self.parameters, self.vocabulary
        ).alias("partial")
        scored = documents.select("doc_id", partial_scores).select(
            "doc_id", "partial.*"
        )
        scored = materialize(
            scored.withColumn("row", monotonically_increasing_id()), "scores"
        )
        rare_tokens = scored.select("row", explode("rare").alias("key")).join(
            self.counts, "key"
        )
        rare_totals = rare_tokens.groupBy("row").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("n") + 1)).alias("rare_counts"),
        )
        joined = scored.join(rare_totals, "row", "left").fillna(
            0, ["rare_known", "rare_counts"]
        )
        return joined.selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + rare_known AS n_known",
            f"{self.vocabulary.value.total}L AS train_tokens",
            "base + rare_counts AS base_score",
            "model + rare_counts AS score",
        )


def fit_language_model(
    documents: DataFrame,
    *,
    modelled_tokens: int = 9_215,
    broadcast_tokens: int = 250_000,
    dimensions: int = 16,
    context: int = 2,
    passes: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in the `text` column of `documents` and train a language model on them.

    Texts are sharded by hash across `passes` training rounds. In each round, every task trains a
    model replica on its partition, and the replicas are averaged. The top `modelled_tokens` tokens
    get embeddings; including the OOV token, the default fills 96 classes of 96. `broadcast_tokens`
    only controls how many counts are looked up in memory rather than through a join.

    Null texts are treated as empty, rows are not deduplicated, and frequency ties are broken by
    token hash. With empty input, every token is unseen and has probability 1.
    """
    texts = documents.select(sanitize_text("text").alias("text"))

    def count_tokens(batches: Batches) -> Batches:
        keys = (
            ("", token_keys(batch["text"]).values) for batch in text_chunks(batches)
        )
        return (
            count_batch.drop_columns("label") for count_batch in partial_counts(keys)
        )

    partition_counts = map_partitions(texts, count_tokens, "key bigint, count bigint")
    counts = materialize(
        partition_counts.groupBy("key").agg(F.sum("count").alias("n")), "tokens"
    )
    broadcast = documents.sparkSession.sparkContext.broadcast
    vocabulary = broadcast(_build_vocabulary(counts, modelled_tokens, broadcast_tokens))

    shape = ModelShape(vocabulary.value.modelled + 1, dimensions, context)
    initial_model = LogBilinear.from_unigrams(shape, vocabulary.value.unigrams, seed)
    parameters = broadcast(initial_model.parameters)
    for pass_index in range(passes):
        shard = texts.where(pmod(xxhash64("text"), lit(passes)) == pass_index)
        parameters = broadcast(
            _train(shard, shape, parameters, vocabulary, (seed, pass_index))
        )
    return LanguageModel(shape, parameters, vocabulary, counts)


def _build_vocabulary(
    counts: DataFrame, modelled_tokens: int, broadcast_tokens: int
) -> Vocabulary:
    limit = max(modelled_tokens, broadcast_tokens)
    # Derive a minimum count from a log2 histogram, so tasks emit few tokens outside the top-k.
    histogram = (
        counts.groupBy(floor(log2("n")))
        .agg(F.min("n"), count("*"), F.sum("n"))
        .collect()
    )
    min_count = total = distinct = 0
    for _, bucket_min, num_tokens, occurrences in sorted(histogram, reverse=True):
        min_count = bucket_min if distinct < limit else min_count
        total = total + occurrences
        distinct = distinct + num_tokens
    top_tokens = (
        counts.where(col("n") >= min_count)
        .orderBy(desc("n"), "key")
        .limit(limit)
        .toArrow()
    )
    keys = top_tokens["key"].to_numpy()
    frequencies = top_tokens["n"].to_numpy()
    return Vocabulary(
        keys, frequencies, min(modelled_tokens, len(keys)), total, distinct
    )


def _train(
    texts: DataFrame,
    shape: ModelShape,
    parameters: Broadcast[np.ndarray],
    vocabulary: Broadcast[Vocabulary],
    seed: tuple[int, int],
) -> np.ndarray:
    """Train one replica per partition and average their parameters, weighted by token count."""

    def compute_weighted_update(batches: Batches) -> np.ndarray:
        vocab = vocabulary.value
        model = LogBilinear(shape, parameters.value.copy())
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        trainer = Trainer(model, vocab.unigrams, rng)
        num_tokens = 0
        for batch in text_chunks(batches):
            tokens = token_keys(batch["text"])
            trainer.learn(
                RaggedArray(
                    np.minimum(vocab.ranks(tokens), vocab.modelled), tokens.bounds
                )
            )
            num_tokens += len(tokens.values)
        return np.append(model.parameters - parameters.value, 1) * num_tokens

    totals = sum_over_partitions(texts, compute_weighted_update, shape.size + 1)
    return parameters.value + totals[:-1] / max(totals[-1], 1)


def _partial_scores(
    shape: ModelShape,
    parameters: Broadcast[np.ndarray],
    vocabulary: Broadcast[Vocabulary],
) -> Column:
    """Compute both scores, treating non-broadcast tokens as unseen and returning them in `rare`."""

    def score_texts(texts: pa.Array) -> pa.Array:
        vocab = vocabulary.value
        model = LogBilinear(shape, parameters.value)
        tokens = token_keys(texts)
        ranks = vocab.ranks(tokens)
        is_rare = ranks == len(vocab.keys)
        log_counts = vocab.log_counts[ranks]
        token_ids = RaggedArray(np.minimum(ranks, vocab.modelled), tokens.bounds)
        model_log_probs = model.log_probabilities(
            model.contexts(token_ids), token_ids.values
        ) / math.log(10)
        oov_log_probs = (ranks >= vocab.modelled) * (
            log_counts - math.log10(vocab.other_mass)
        )
        fields = {
            "n_tokens": pa.array(tokens.sizes),
            "n_known": pa.array(tokens.sums(~is_rare)),
            "base": pa.array(tokens.sums(log_counts - math.log10(vocab.mass))),
            "model": pa.array(tokens.sums(model_log_probs + oov_log_probs)),
            "rare": tokens.where(is_rare).to_arrow(),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return apply_text_udf(score_texts, _PARTIAL_SCORES_SCHEMA, "text")
