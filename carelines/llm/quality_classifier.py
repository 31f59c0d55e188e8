"""Score document quality with a small neural network over pooled random-indexing word vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.llm.batches import to_binary_array, to_byte_buffer
from carelines.llm.columns import pack_row, unpack_row, text_or_empty
from carelines.llm.network import MlpClassifier
from carelines.llm.word_vectors import (
    POOLED_SIZE,
    WORD_ROWS,
    fit_word_vectors,
    pool_word_vectors,
)
from carelines.operators.staging import materialise

MAX_LABELLED = 50_000


@dataclass(frozen=True)
class QualityClassifier:
    vectors: Broadcast
    network: MlpClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1. Uses only the text and requires no shuffle.

        Empty and null texts all get the score of the zero vector.
        """
        network, vectors = self.network, self.vectors

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(pool_word_vectors(texts, vectors.value))
            )

        score = F.arrow_udf(predict_probabilities, "double")(text_or_empty())
        return unpack_row(docs.select(pack_row(docs), score.alias("score")), "score")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    word_rows: int = WORD_ROWS,
) -> QualityClassifier:
    """Fit `word_rows` word vectors on all of `docs`, then train the network on `labels` (`doc_id`, 0 or 1 `label`).

    The network is trained on the driver with at most `max_labelled` labelled documents, sampled by id hash; each uses
    about 500 bytes of driver memory. Null labels, conflicting labels and labels with no matching document are dropped,
    and duplicate documents count once. With no labels, every score is 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(
        fit_word_vectors(docs, word_rows)
    )
    sampled_labels = materialise(
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.expr("int(min(label)) AS label"),
            F.expr("min(label) = max(label) AS agreed"),
        )
        .where("agreed")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
        .drop("agreed")
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = pool_word_vectors(batch["text"], vectors.value).ravel()
            features = to_binary_array(
                pooled, np.arange(len(batch) + 1) * POOLED_SIZE
            ).cast(pa.binary())
            yield batch.drop_columns("text").append_column("features", features)

    examples = (
        docs.select("doc_id", text_or_empty())
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(F.xxhash64("doc_id").alias("draw"), "label", "text")
        .mapInArrow(extract_features, "draw long, label int, features binary")
        .groupBy("draw", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        to_byte_buffer(examples["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, POOLED_SIZE)
    )
    return QualityClassifier(
        vectors, MlpClassifier.fit(features, examples["label"].to_numpy())
    )
