"""Score documents by the number of bits needed to encode them with a context-mixing model trained on the corpus.

Each text is ASCII-lowercased and tokenized into its words followed by an end token. The model in `bit_model` predicts
the tokens' bytes, with a space after each word and a line feed for the end token. A unigram model with add-one
smoothing over the same tokens serves as a baseline. Tokens are identified by a 64-bit hash.

The prediction for a byte depends only on its context window, so Spark counts the corpus's distinct windows once, and
both training and scoring process each distinct window rather than each byte.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.llm.batches import (
    sizes_to_offsets,
    iter_chunks,
    find_sorted,
    hash_strings,
    limit_arrow_batch_size,
    to_byte_buffer,
    mix64,
    split_words,
    aggregate_table,
)
from carelines.llm.bit_model import (
    BitModel,
    CostCache,
    update_bit_counts,
    initial_parameters,
    build_context_windows,
)
from carelines.llm.columns import text_or_empty
from carelines.operators.joins import salted_join
from carelines.operators.staging import repartition_for_fan_out, materialise

# Each task trains the mixer on about this many distinct windows; parameters are averaged across tasks after each epoch.
WINDOWS_PER_LEARNER = 100_000
TRAINING_EPOCHS = 2


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `token_counts` has each token's `key` and count `n`; `slots` and `parameters` define a `BitModel`."""

    token_counts: DataFrame
    slots: Broadcast
    parameters: np.ndarray


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: distinct token `keys` and `windows`, the codes indexing them, and per-text offsets."""

    keys: np.ndarray
    token_codes: np.ndarray
    token_bounds: np.ndarray
    windows: np.ndarray
    window_codes: np.ndarray
    window_bounds: np.ndarray


def fit_language_model(docs: DataFrame, slot_bits: int = 23) -> LanguageModel:
    """Train a model on every byte of `docs`. With no training data, the model costs 8 bits per byte.

    Token and window counts grow with the corpus and stay distributed. Only the 2 ** `slot_bits` slots, 8 bytes each,
    are broadcast; for a large corpus, use as many as executor memory allows.
    """

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokenized = _tokenize(chunk["text"])
            for is_token, keys, codes in (
                (True, tokenized.keys, tokenized.token_codes),
                (False, tokenized.windows, tokenized.window_codes),
            ):
                key_counts = np.bincount(codes, minlength=len(keys))
                yield pa.record_batch(
                    {
                        "is_token": np.full(len(keys), is_token),
                        "key": keys.view(np.int64),
                        "n": key_counts,
                    }
                )

    def add_windows(table: np.ndarray, batch: pa.RecordBatch) -> None:
        update_bit_counts(
            table.reshape(-1, 2),
            batch["key"].to_numpy().view(np.uint64),
            batch["n"].to_numpy(),
        )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_keys, "is_token boolean, key long, n long"
    )
    counts = materialise(
        partial_counts.groupBy("is_token", "key").agg(F.sum("n").alias("n"))
    )
    windows = counts.where("NOT is_token").drop("is_token")
    table = aggregate_table(windows, 2 << slot_bits, add_windows).astype(np.float32)
    slots = docs.sparkSession.sparkContext.broadcast(
        _compress_for_broadcast(table.reshape(-1, 2))
    )
    return LanguageModel(
        counts.where("is_token").drop("is_token"), slots, _train_mixer(windows, slots)
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, common_tokens: int = 1 << 19
) -> DataFrame:
    """Return each document's `score` (log10 probability), `bits`, `bits_per_byte` and baseline metrics.

    The baseline metrics are `n_tokens`, `n_known` (tokens seen in training), the model's `train_tokens`, and
    `base_score`, the sum of log10((count + 1) / (total tokens + distinct tokens + 1)). An empty or null text consists
    of the end token only.

    Counts for the `common_tokens` most frequent tokens are broadcast. The rest use a salted join, to handle skew from
    tokens that are rare in the model but frequent in `docs`. The cutoff does not affect results.
    """
    total_tokens, vocab_size = model.token_counts.agg(
        F.expr("coalesce(sum(n), 0)"), F.count("*")
    ).first()
    top_tokens = (
        model.token_counts.orderBy(F.desc("n"), "key")
        .limit(common_tokens)
        .toArrow()
        .sort_by("key")
    )
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        (top_tokens["key"].to_numpy(), np.log10(top_tokens["n"].to_numpy() + 1))
    )
    slots, parameters = model.slots, model.parameters

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bit_model = CostCache(BitModel(slots.value, parameters))
        return (
            _score_chunk(chunk, bit_model, *common_broadcast.value)
            for chunk in iter_chunks(batches)
        )

    schema = "doc_id long, n_tokens long, n_bytes long, bits double, known long, log_counts double, rare array<long>"
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    scored = materialise(
        texts.mapInArrow(score_batches, schema).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    rare_token_stats = (
        salted_join(
            scored.select("number", F.explode("rare").alias("key")),
            model.token_counts,
            "key",
        )
        .groupBy("number")
        .agg(
            F.expr("count(*) AS rare_known"),
            F.expr("sum(log10(n + 1)) AS rare_log_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0))
    return scored.join(rare_token_stats, "number", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("known + coalesce(rare_known, 0) AS n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            log_counts - F.col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        "bits",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


class _DeferredCall:
    """A wrapper that unpickles to the result of `func(*args)`."""

    def __init__(self, func: Callable, *args: object):
        self._call = func, args

    def __reduce__(self) -> tuple:
        return self._call


def _compress_for_broadcast(table: np.ndarray) -> _DeferredCall:
    """Compress the table, since every executor stores the pickled broadcast on disk and many slots are empty."""
    return _DeferredCall(
        np.ndarray,
        table.shape,
        table.dtype,
        _DeferredCall(zlib.decompress, zlib.compress(table, 1)),
    )


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    vocabulary, codes, bounds = split_words(pc.ascii_lower(texts))
    token_strings = pa.concat_arrays(
        [
            pc.binary_join_element_wise(vocabulary.cast(pa.string()), "", " "),
            pa.array(["\n"]),
        ]
    )
    codes = np.insert(codes, bounds[1:], len(vocabulary))
    bounds = bounds + np.arange(len(bounds))
    stream, starts = to_byte_buffer(token_strings.take(codes))
    windows = pa.array(
        build_context_windows(stream, starts, starts[bounds])
    ).dictionary_encode()
    keys = hash_strings(token_strings).view(np.int64)
    return _TokenizedTexts(
        keys,
        codes,
        bounds,
        windows.dictionary.to_numpy(),
        windows.indices.to_numpy(),
        starts[bounds],
    )


def _train_mixer(windows: DataFrame, slots: Broadcast) -> np.ndarray:
    """Hash-partition the windows across learners, train each online in hash order, and average their parameters."""
    num_learners = -(-windows.count() // WINDOWS_PER_LEARNER)
    parameters = initial_parameters()

    def train_partition(partition: pa.Table) -> pa.Table:
        keys = partition["key"].to_numpy().view(np.uint64)
        order = np.argsort(mix64(keys))
        local_parameters = BitModel(slots.value, parameters).learn(
            keys[order], partition["n"].to_numpy()[order]
        )
        return pa.table(
            {"place": np.arange(len(local_parameters)), "value": local_parameters}
        )

    for epoch in range(TRAINING_EPOCHS if num_learners else 0):
        partitioned = repartition_for_fan_out(
            windows.withColumn(
                "learner", F.pmod(F.xxhash64("key", F.lit(epoch)), num_learners)
            ),
            "learner",
        )
        learner_parameters = partitioned.groupBy("learner").applyInArrow(
            train_partition, "place long, value float"
        )
        means = (
            learner_parameters.groupBy("place")
            .agg(F.avg("value").alias("value"))
            .toArrow()
            .sort_by("place")
        )
        parameters = means["value"].to_numpy().astype(np.float32)
    return parameters


def _score_chunk(
    chunk: pa.RecordBatch,
    model: CostCache,
    common_keys: np.ndarray,
    log_counts: np.ndarray,
) -> pa.RecordBatch:
    """Return each text's bit cost, the baseline sums over its common tokens, and the keys of its rare tokens."""
    tokenized = _tokenize(chunk["text"])
    is_common, indices = find_sorted(common_keys, tokenized.keys)
    log_count_by_code = np.zeros(len(tokenized.keys))
    log_count_by_code[is_common] = log_counts[indices]
    is_rare = ~is_common[tokenized.token_codes]
    rare_bounds = sizes_to_offsets(is_rare)[tokenized.token_bounds]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(tokenized.token_bounds),
            "n_bytes": np.diff(tokenized.window_bounds),
            "bits": np.add.reduceat(
                model.costs(tokenized.windows)[tokenized.window_codes],
                tokenized.window_bounds[:-1],
            ),
            "known": np.diff(tokenized.token_bounds - rare_bounds),
            "log_counts": np.add.reduceat(
                log_count_by_code[tokenized.token_codes], tokenized.token_bounds[:-1]
            ),
            "rare": pa.ListArray.from_arrays(
                rare_bounds.astype(np.int32),
                tokenized.keys[tokenized.token_codes[is_rare]],
            ),
        }
    )
