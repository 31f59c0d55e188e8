"""Per-language collocation mining from exact phrase counts over the whole corpus.

An FM-index of each text shard enumerates its phrases and their counts. A phrase that is rare in every shard may still
be frequent overall, so all counts are summed. Most phrases occur once, and per-row overhead would exceed the size of
the phrase itself, so they are shuffled as newline-delimited word codes, in one row per shard and hash bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelines.llm.batches import (
    sizes_to_offsets,
    iter_chunks,
    to_binary_array,
    hash_strings,
    limit_arrow_batch_size,
    to_byte_buffer,
    mix64,
)
from carelines.llm.columns import text_or_empty
from carelines.llm.fm_index import BREAK, FmIndex
from carelines.llm.word_codes import MAX_CODES, WordCodec
from carelines.operators.joins import skew_join, salted_join
from carelines.operators.staging import materialise, get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"
MAX_WORDS = 4
MIN_COUNT = 30

# Each bucket aggregates the phrases of about this much text. A task processes several buckets sequentially.
BYTES_PER_BUCKET = 4 << 20
_BUCKETS_PER_TASK = 4
_LINE_BYTES_PER_BYTE = 4

# Phrases are bucketed by this many leading words, so longer phrases sit next to their prefix and compress well.
_ROUTING_WORDS = 3

# Salt buckets per stage of the per-language top-k, so that each task ranks only a bounded set of candidates.
_FREQUENCY_TIERS = (1024, 32, 1)

# Phrases never span these punctuation marks or a line break.
_IS_DELIMITER_BYTE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IS_WORD_BYTE = ~_IS_DELIMITER_BYTE & ~np.isin(np.arange(256), list(b" \t"))
_NEWLINE_BYTE = ord("\n")

# To qualify for a short code, a word must reach this count in at least one chunk and fit within this many bytes.
_MIN_CODED_WORD_COUNT = 3
_MAX_CODED_WORD_LENGTH = 100


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsumption_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the `top` phrases per language, with their `rank` and the columns from `score_phrases`.

    A phrase is dropped if a longer frequent phrase accounts for at least `subsumption_percent` of its occurrences.
    Ties in `score` are broken by higher count, then by byte order of the phrase. Edge cases are handled as in
    `count_phrases`; a language with no frequent phrases produces no rows.
    """
    scored_df = score_phrases(materialise(count_phrases(docs, max_words, min_count)))
    is_subsumed = f"100BD * greatest(left_extension, right_extension) >= {subsumption_percent}BD * count"
    top_df = scored_df.where(f"({is_subsumed}) IS NOT TRUE")
    for num_salts in _FREQUENCY_TIERS:
        salt = F.pmod(F.xxhash64("phrase"), F.lit(num_salts))
        rank_window = Window.partitionBy("lang", salt).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        top_df = top_df.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= top
        )
    return top_df


def count_phrases(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    bytes_per_bucket: int = BYTES_PER_BUCKET,
) -> DataFrame:
    """Return, per `lang`, each `phrase` of up to `max_words` words whose `count` is at least `min_count`.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases end at line breaks and `.,;:!?`.
    Overlapping occurrences are all counted. The empty phrase holds the language's total word count.

    A null language becomes 'und', null and empty texts add nothing, a very long text forms its own shard, and duplicate
    rows are each counted. Only `lang` and `text` are read. `bytes_per_bucket` does not affect the result.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts_df = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), text_or_empty()
    )
    num_buckets = (
        1
        + texts_df.selectExpr("zeroifnull(sum(octet_length(text)))").first()[0]
        // bytes_per_bucket
    )
    codec = WordCodec(_find_frequent_words(texts_df))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for lang in chunk["lang"].unique():
                shard = chunk["text"].filter(pc.equal(chunk["lang"], lang))
                shard_counts = _count_shard_phrases(
                    shard, codec, max_words, num_buckets
                )
                yield shard_counts.append_column(
                    "lang", pa.repeat(lang, len(shard_counts))
                )

    def aggregate_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lines, totals = _merge_bucket_counts(
            batches, _LINE_BYTES_PER_BYTE * bytes_per_bucket
        )
        frequent = np.flatnonzero(totals >= min_count)
        phrases = pa.array(
            [codec.decode(line[:-1]) for line in lines.take(frequent).to_pylist()],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(key[1], len(frequent)),
                "phrase": phrases,
                "count": totals[frequent],
            }
        )

    return (
        texts_df.mapInArrow(
            count_partition, "bucket long, lines binary, counts binary, lang string"
        )
        .repartition(
            max(get_shuffle_partitions(spark), num_buckets // _BUCKETS_PER_TASK),
            "bucket",
            "lang",
        )
        .groupBy("bucket", "lang")
        .applyInArrow(aggregate_bucket, "lang string, phrase binary, count long")
        .withColumn("phrase", F.col("phrase").cast("string"))
    )


def score_phrases(counts_df: DataFrame) -> DataFrame:
    """Score each multi-word phrase in the materialised output of `count_phrases` by its lowest-scoring split.

    `score` is the Dice coefficient, in integer millionths, of the parts before and after the split point `cut`, whose
    counts are `head_count` and `tail_count`. Ties go to the first split. `left_extension` and `right_extension` are the
    highest counts of the phrase extended by one word on that side, or null if no extension is frequent. `total_words`
    is the language's word count. Parts such as 'the' and large languages are hot keys, so the joins handle skew.
    """
    multiword_df = counts_df.withColumn("words", F.split("phrase", " ")).where(
        "size(words) > 1"
    )

    def subphrase_sql(start: str, length: str) -> str:
        return f"named_struct('lang', lang, 'phrase', array_join(slice(words, {start}, {length}), ' '))"

    head_tail_sql = f"true, {subphrase_sql('1', 'cut')}, false, {subphrase_sql('cut + 1', 'size(words)')}"
    parts_df = multiword_df.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    ).selectExpr(
        *counts_df.columns, "cut", f"stack(2, {head_tail_sql}) AS (is_head, part)"
    )
    splits_df = (
        salted_join(
            parts_df,
            counts_df.selectExpr("struct(lang, phrase) AS part", "count AS own"),
            "part",
        )
        .groupBy(*counts_df.columns, "cut")
        .agg(
            F.expr("sum(IF(is_head, own, 0)) AS head_count"),
            F.expr("sum(IF(is_head, 0, own)) AS tail_count"),
        )
    )
    score_sql = "(2000000BD * count) div (1BD * head_count + tail_count) AS score"
    split_scores_df = splits_df.selectExpr(
        "lang",
        "phrase",
        f"struct({score_sql}, cut, count, head_count, tail_count) AS weakest",
    )
    suffix_prefix_sql = f"{subphrase_sql('2', 'size(words)')}, count, NULL, {subphrase_sql('1', 'size(words) - 1')}, NULL, count"
    extensions_df = (
        multiword_df.where("size(words) > 2")
        .selectExpr(
            f"stack(2, {suffix_prefix_sql}) AS (shorter, left_extension, right_extension)"
        )
        .select("shorter.*", "left_extension", "right_extension")
    )
    scored_df = (
        split_scores_df.unionByName(extensions_df, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(
            F.min("weakest").alias("weakest"),
            *(F.max(name).alias(name) for name in extensions_df.columns[2:]),
        )
        .select("lang", "phrase", "weakest.*", "left_extension", "right_extension")
    )
    return skew_join(
        scored_df,
        counts_df.where("phrase = ''").selectExpr("lang", "count AS total_words"),
        "lang",
    )


def _find_frequent_words(texts_df: DataFrame) -> list[bytes]:
    """Return the words to assign short codes to, most frequent first. The selection only affects shuffle size."""

    def count_repeated_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ids, vocabulary = _encode_word_ids(chunk["text"])
            counts = np.bincount(ids)[1:]
            yield pa.record_batch(
                {"word": vocabulary.cast(pa.binary()), "count": counts}
            ).filter(counts >= _MIN_CODED_WORD_COUNT)

    counts_df = texts_df.select("text").mapInArrow(
        count_repeated_words, "word binary, count long"
    )
    totals_df = (
        counts_df.where(F.length("word") <= _MAX_CODED_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return (
        totals_df.orderBy(F.desc("count"), "word")
        .limit(MAX_CODES)
        .toArrow()["word"]
        .to_pylist()
    )


def _encode_word_ids(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the word IDs, with a `BREAK` after each delimited segment, and the vocabulary. Word IDs start at 1."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], _NEWLINE_BYTE)
    in_word = _IS_WORD_BYTE[data]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    segment_ids = np.searchsorted(np.flatnonzero(_IS_DELIMITER_BYTE[data]), starts)
    words = to_binary_array(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    ids = np.insert(
        words.indices.to_numpy() + 1,
        np.append(np.flatnonzero(np.diff(segment_ids)) + 1, len(starts)),
        BREAK,
    )
    return ids, words.dictionary


def _count_shard_phrases(
    texts: pa.Array, codec: WordCodec, max_words: int, num_buckets: int
) -> pa.RecordBatch:
    """Count one shard's phrases, returning a row per `bucket` with the encoded `lines` and their uint32 `counts`."""
    ids, vocabulary = _encode_word_ids(texts)
    encoded_vocab = pa.concat_arrays(
        [pa.array([b"\n"], vocabulary.type), codec.encode(vocabulary)]
    )
    levels = [
        (phrases.words, phrases.counts)
        for phrases in FmIndex(ids, max_words).all_phrases()
    ]
    levels.append((np.full((1, 1), BREAK, ids.dtype), [np.count_nonzero(ids)]))
    words = np.vstack(
        [
            np.pad(ngrams, ((0, 0), (0, max_words + 1 - ngrams.shape[1])))
            for ngrams, _ in levels
        ]
    )
    word_hashes = hash_strings(encoded_vocab)
    prefix_hashes = np.zeros(len(words), np.uint64)
    for column in words.T[:_ROUTING_WORDS]:
        prefix_hashes = mix64(prefix_hashes + word_hashes[column])
    order = np.argsort(prefix_hashes)
    words = words[order]
    counts = np.concatenate([ngram_counts for _, ngram_counts in levels])[order].astype(
        np.uint32
    )
    unpadded_ids = words[
        np.pad(words[:, :-1] != BREAK, ((0, 0), (1, 0)), constant_values=True)
    ]
    lines, word_offsets = to_byte_buffer(encoded_vocab.take(unpadded_ids))
    line_offsets = np.append(0, word_offsets[1:][unpadded_ids == BREAK])
    bucket_ids = ((prefix_hashes[order] >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.int64
    )
    bucket_offsets = np.append(
        np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(words)
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_offsets[:-1]],
            "lines": to_binary_array(lines, line_offsets[bucket_offsets]).cast(
                pa.binary()
            ),
            "counts": to_binary_array(counts, bucket_offsets).cast(pa.binary()),
        }
    )


def _merge_bucket_counts(
    batches: Iterator[pa.RecordBatch], max_buffered_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a bucket's distinct lines and their totals. Buckets skewed by a common phrase are merged incrementally."""

    def merge_parts(
        parts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[pa.Array, np.ndarray]:
        lines, counts = map(np.concatenate, zip(*parts))
        encoded = to_binary_array(
            lines, np.append(0, np.flatnonzero(lines == _NEWLINE_BYTE) + 1)
        ).dictionary_encode()
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(totals, encoded.indices.to_numpy(), counts.astype(np.int64))
        return encoded.dictionary, totals

    parts, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes > max_buffered_bytes:
            lines, totals = merge_parts(parts)
            parts, buffered_bytes = [(to_byte_buffer(lines)[0], totals)], 0
        parts.append(
            (
                to_byte_buffer(batch["lines"])[0],
                to_byte_buffer(batch["counts"])[0].view(np.uint32),
            )
        )
        buffered_bytes += len(parts[-1][0])
    return merge_parts(parts)
