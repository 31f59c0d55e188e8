import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from carelines.llm.collocations import count_phrases, mine_collocations, score_phrases
from carelines.llm.fm_index import BREAK, LEFT, RIGHT, FmIndex
from carelines.llm.queries import TOP_COLLOCATIONS_SQL, top_collocations
from carelines.llm.word_codes import MAX_CODES, WordCodec
from carelines.operators import joins
from carelines.operators.staging import create_local_frame
from tests.building import override_conf
from tests.comparing import assert_same_rows
from tests.conftest import sample_folder
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)


def reference_counts(rows: list[tuple], max_words: int = 4) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = split_words(segment, lower=True)
            for length in range(max_words + 1):
                starts = range(len(words) - max(length, 1) + 1)
                counts.update(
                    (
                        "und" if lang is None else lang,
                        " ".join(words[start : start + length]),
                    )
                    for start in starts
                )
    return counts


@pytest.mark.parametrize("seed", range(20))
def test_fm_index_counts_all_phrases_when_extending_left_or_right(seed):
    rng = random.Random(seed)
    ids = [*rng.choices(range(rng.randint(1, 7)), k=rng.randint(0, 300)), BREAK]
    index = FmIndex(np.array(ids, np.int32), 6)
    phrases = index.single_words()
    for length in range(2, 7):
        phrases = index.extend(phrases, rng.choice([LEFT, RIGHT]))
        windows = (tuple(ids[start : start + length]) for start in range(len(ids)))
        expected = Counter(window for window in windows if BREAK not in window)
        assert sorted(
            zip(map(tuple, phrases.words.tolist()), phrases.counts.tolist())
        ) == sorted(expected.items())


def test_word_codec_round_trips_common_and_out_of_vocabulary_words():
    common_words = [b"w%d" % i for i in range(MAX_CODES)]
    words = [
        *common_words,
        b"rare",
        b"\x00",
        b"\xff\x80",
        "é😀".encode(),
        *common_words[::-1],
    ]
    codec = WordCodec(common_words)
    encoded = b"".join(codec.encode(pa.array(words, pa.large_binary())).to_pylist())
    assert (
        b"\n" not in encoded
        and len(encoded) < 4 * MAX_CODES
        and codec.decode(encoded) == b" ".join(words)
    )


@pytest.mark.parametrize(
    "max_words, min_count, bytes_per_bucket",
    [(4, 1, 1 << 30), (5, 3, 5000), (1, 2, 5000)],
)
def test_phrase_counts_are_exact_across_shards(
    spark, max_words, min_count, bytes_per_bucket
):
    texts = [
        *((seed, generate_text(seed)) for seed in range(60)),
        *edge_case_rows(),
        (77, "A a\tA  a;a:a!a?a\x0ba\x0ca\ra É é"),
    ]
    rows = [(*row, ["en", None, "und", "", "de"][i % 5]) for i, row in enumerate(texts)]
    counts_df = count_phrases(
        make_documents(spark, rows).repartition(7),
        max_words,
        min_count,
        bytes_per_bucket,
    )
    expected = [
        (*key, count)
        for key, count in reference_counts(rows, max_words).items()
        if count >= min_count
    ]
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert sort_rows(counts_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_top_collocations_match_reference_sql(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    data_dir = sample_folder("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    actual = top_collocations(spark, data_dir).toArrow()
    assert actual.num_rows > 100
    assert_same_rows(actual, connection.sql(TOP_COLLOCATIONS_SQL))


def test_drops_subsumed_phrases_breaks_ties_and_limits_to_top_k(spark):
    text = "a b c. " * 4 + "a b. " + "b c. " * 2 + "é z. z é. " * 4 + "rare pair. " * 3
    collocations_df = mine_collocations(
        make_documents(spark, [(1, text, "xx")]), min_count=4, top=3
    )
    columns = (
        "rank",
        "phrase",
        "count",
        "head_count",
        "tail_count",
        "score",
        "left_extension",
        "total_words",
    )
    assert sort_rows(collocations_df.select(*columns).collect()) == [
        (1, "b c", 6, 7, 6, 923_076, 4, 40),
        (2, "a b c", 4, 5, 6, 727_272, None, 40),
        (3, "z é", 4, 8, 8, 500_000, None, 40),
    ]


def test_scores_are_exact_when_products_overflow_int64(spark):
    phrase_count = 3 * 10**18 + 1
    head_count = 9 * 10**18
    tail_count = 9 * 10**18 + 7
    counts = [
        ("xx", "", tail_count),
        ("xx", "a", head_count),
        ("xx", "b", tail_count),
        ("xx", "a b", phrase_count),
    ]
    scored_df = score_phrases(
        create_local_frame(spark, counts, "lang string, phrase string, count long")
    )
    assert scored_df.first().score == 2_000_000 * phrase_count // (
        head_count + tail_count
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, ""), (3, " .,\n")]])
def test_corpus_without_words_returns_no_phrases(spark, rows):
    assert mine_collocations(make_documents(spark, rows), min_count=1).isEmpty()
