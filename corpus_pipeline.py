"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a session, the output of the previous stage, and the input table directory. All stages except the
last preserve their input columns, regardless of column names. Every stage processes full texts of any length and
returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelines.llm.columns import pack_row, unpack_row
from carelines.llm.jaccard_join import JaccardJoin
from carelines.llm.mixing import MAX_COPIES, cyclic_weights, mix_sources, explode_copies
from carelines.llm.packing import pack_pieces
from carelines.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    read_table,
    training_pieces,
    with_quality_score,
)
from carelines.llm.secret_scan import redact, scan_secrets
from carelines.operators.staging import materialise_with_cleanup


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality classifier score is at or above the threshold.

    Null text is treated as empty. Identical texts and duplicate rows are kept or dropped together. If there are no
    labels, all documents are kept.
    """
    scored_df = with_quality_score(
        docs.select(pack_row(docs), "doc_id", "text"),
        read_table(spark, sf_dir, "labels"),
    )
    return unpack_row(scored_df.where(F.col("score") >= QUALITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, only once if its row is duplicated.

    Documents with no words or a null id belong to no group and are kept.
    """
    return JaccardJoin().deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars` if that column exists.

    All rows are kept, including duplicates. Rows without secrets, including those with null text, are unchanged.
    """
    scanned_df = scan_secrets(docs.select(pack_row(docs), "doc_id", "text"))
    redacted_row = F.col("row").withField("text", F.col("clean"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("clean").cast(docs.schema["n_chars"].dataType)
        )
    redacted_df = scanned_df.withColumn("clean", redact(F.col("text"), F.col("spans")))
    return unpack_row(
        redacted_df.withColumn(
            "row", F.when(F.size("spans") > 0, redacted_row).otherwise(F.col("row"))
        )
    )


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample and upsample documents to match source weights that cycle through 1, 2 and 3.

    Null counts as a source, and copies keep their id. Null text has no words. Rows that tie in rank, such as
    duplicates, get the same number of copies.
    """
    mixed_df = mix_sources(
        docs.select(pack_row(docs), "doc_id", "text", "source"), cyclic_weights(docs)
    )
    return unpack_row(explode_copies(mixed_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with their token ids and sequence positions. Only `doc_id` and `text` are read.

    Null text is encoded as just the end token. Duplicate rows are all packed, and upsampled copies of a piece go
    into different sequences. Pieces of equal length are packed in storage order.
    """
    piece_key = ["doc_id", "piece", "ids_crc32"]
    return pack_pieces(
        training_pieces(docs),
        SEQUENCE_TOKENS,
        copies_share=piece_key,
        min_lots=MAX_COPIES,
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", resample_by_source_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each leaves only its output in the shared scratch directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
