import json
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, combinations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from carelines.llm import queries, token_files, tokenizing
from carelines.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from carelines.llm.token_files import read_token_files, write_token_files
from carelines.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.building import rows
from tests.conftest import sample_folder
from tests.llm.corpus import make_documents, sort_rows, edge_case_rows, generate_text

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [*" \n\t\r.,'-1aZé́  　\x85\x1cΣ😀", "  ", "'s", "the", "<|endoftext|>"]
CORPUS = [
    *((doc_id, generate_text(doc_id, 3 + doc_id * 7 % 200)) for doc_id in range(60)),
    *edge_case_rows(),
]


@cache
def read_tokenizer_json(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def load_tokenizer_and_encoder(name: str) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_str(read_tokenizer_json(name)), Encoder(
        read_tokenizer_json(name)
    )


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [
        *load_tokenizer_and_encoder(name)[0]
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_id,
    ]


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder = load_tokenizer_and_encoder(name)[1]
    ids, offsets = encoder.encode(pa.array(texts), 7)
    assert encoder.by_word
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text, 7) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_trailing_whitespace_encoding_is_independent_of_next_text(name):
    suffixes = [
        "".join(spaces)
        for length in range(5)
        for spaces in product(" \n\t", repeat=length)
    ]
    next_texts = ["Next", "", " x", ".", "\n", "é"]
    texts = [
        text
        for suffix, next_text in product(suffixes, next_texts)
        for text in (f"A story.{suffix}", next_text, suffix, "x")
    ]
    texts += [f"A story.{suffix}<|endoftext|>{suffix}Next" for suffix in suffixes]
    ids, offsets = load_tokenizer_and_encoder(name)[1].encode(pa.array(texts), 7)
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text, 7) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_unicode_character_encoding_matches_reference_tokenizer(name):
    chars = list(map(chr, range(0x21, 0x600)))
    text = "".join(
        f" {char} {char}{other}x x{char}" for char, other in zip(chars, reversed(chars))
    )
    assert load_tokenizer_and_encoder(name)[1].encode(pa.array([text]), 7)[
        0
    ].tolist() == reference_token_ids(name, text, 7)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 6000)
    encoder = Encoder(read_tokenizer_json(BYTE_BPE))
    for text in map(generate_text, range(6)):
        assert encoder.encode(pa.array([text]), 2)[0].tolist() == reference_token_ids(
            BYTE_BPE, text, 2
        )


def test_add_prefix_space_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer_json(BYTE_BPE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    encoder = Encoder(json.dumps(config))
    assert not encoder.by_word
    assert encoder.encode(pa.array(["", generate_text(1)]), 2)[0].tolist() == [
        2,
        *tokenizer.encode(generate_text(1)).ids,
        2,
    ]


def test_best_two_fit_swaps_shortest_item_for_better_fitting_pair():
    lengths = [5, 4, 3, 3, 3, 2]
    assert [
        [lengths[item] for item in bin_items] for bin_items in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 3, 3]]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_each_bin_is_at_least_as_full_as_greedy_fill_with_best_swap(lengths):
    remaining = set(range(len(lengths)))
    for bin_items in best_two_fit(lengths, 30):
        greedy, skipped = [], []
        for length in sorted((lengths[item] for item in remaining), reverse=True):
            (greedy if sum(greedy) + length <= 30 else skipped).append(length)
        swap_fills = [
            sum(greedy[:-1]) + a + b
            for a, b in combinations(skipped, 2)
            if len(greedy) > 1
        ]
        assert (
            max(fill for fill in [sum(greedy), *swap_fills] if fill <= 30)
            <= sum(lengths[item] for item in bin_items)
            <= 30
        )
        assert len(set(bin_items)) == len(bin_items) and set(bin_items) <= remaining
        remaining -= set(bin_items)
    assert not remaining


def test_packing_keeps_each_token_once_and_splits_only_long_documents(spark):
    capacity = 512
    pieces_df = tokenize_and_split(
        make_documents(spark, CORPUS), resolve_tokenizer_path(WORD_BPE), 1, capacity
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS number", "'extra' AS offset"),
        capacity,
        pieces_per_lot=100,
    )
    expected = []
    for doc_id, text in CORPUS:
        ids = reference_token_ids(WORD_BPE, text, 1)
        chunks = [
            ids[start : start + capacity] for start in range(0, len(ids), capacity)
        ]
        expected += [
            (doc_id, i, i * capacity, len(chunk), as_bytes(chunk))
            for i, chunk in enumerate(chunks)
        ]
    assert rows(packed_df, *pieces_df.columns) == sort_rows(expected)

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert 4 * offset == len(sequences[sequence_id])
        sequences[sequence_id] += ids
    assert dict(rows(assemble_sequences(packed_df), "sequence_id", "ids")) == sequences
    assert max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) <= 1.03 * sum(row[3] for row in expected) / capacity


def test_duplicate_pieces_are_distributed_evenly_across_packing_groups(spark):
    packed_df = pack_pieces(
        spark.range(3000).selectExpr("1 AS doc_id", "5 AS length"),
        100,
        pieces_per_lot=1000,
    )
    assert all(
        800 < size < 1200
        for (size,) in rows(
            packed_df.groupBy(packed_df.sequence_id % 3).count(), "count"
        )
    )


def test_duplicates_can_be_packed_into_separate_sequences(spark):
    pieces_df = spark.range(600).selectExpr(
        "id % 200 AS doc_id", "1 + id % 200 % 7 AS length"
    )
    packed_df = pack_pieces(pieces_df, 100, copies_share=["doc_id"], min_lots=3)
    assert len(set(rows(packed_df, "doc_id", "sequence_id"))) == 600
    assert (
        len(set(rows(packed_df, "sequence_id")))
        <= sum(length for (length,) in rows(pieces_df, "length")) // 100 + 3
    )


@pytest.mark.parametrize("length", ["0", "11", "NULL"])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(PySparkException, match="does not fit"):
        pack_pieces(spark.range(1).selectExpr(f"bigint({length}) AS length"), 10)


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "TOKENS_PER_BATCH", 700)
    folder = tmp_path / "a corpus é"
    write_token_files(
        make_documents(spark, CORPUS[::-1]),
        str(folder),
        resolve_tokenizer_path(BYTE_BPE),
        2,
        shards=5,
    )
    encoded = [
        (doc_id, reference_token_ids(BYTE_BPE, text, 2))
        for doc_id, text in sort_rows(CORPUS)
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), as_bytes(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert rows(read_token_files(spark, str(folder))) == expected

    shards = sorted(folder.glob("*.tokens"))
    stored_tokens = np.concatenate([np.memmap(shard, "<u2", "r") for shard in shards])
    assert len(shards) == 5 and stored_tokens.tolist() == [
        token for _, ids in encoded for token in ids
    ]
    assert all(
        np.fromfile(shard.with_suffix(".offsets"), "<u8")[-1] * 2
        == shard.stat().st_size
        for shard in shards
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, []), str(folder), resolve_tokenizer_path(BYTE_BPE), 2
        )


@pytest.mark.parametrize("texts, shards", [(40, 8), (240, 12), (480, 24)])
def test_shard_count_scales_with_corpus_size(
    spark, tmp_path, monkeypatch, texts, shards
):
    monkeypatch.setattr(token_files, "TEXT_BYTES_PER_SHARD", 200)
    input_rows = [(doc_id, "café bars") for doc_id in range(texts)]
    write_token_files(
        make_documents(spark, input_rows),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE),
        2,
    )
    length = len(reference_token_ids(BYTE_BPE, input_rows[0][1], 2))
    assert len(list(tmp_path.glob("*.tokens"))) == shards
    assert rows(read_token_files(spark, str(tmp_path)), "doc_id", "start") == [
        (i, i * length) for i in range(texts)
    ]


def test_large_ids_use_32_bits_and_reader_ignores_unlisted_and_rejects_truncated_shards(
    spark, tmp_path
):
    write_token_files(
        make_documents(spark, [(1, "one")]),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE),
        70_000,
    )
    (shard,) = tmp_path.glob("*.tokens")
    (tmp_path / "shard-000000-of-a-lost-task.tokens").write_bytes(b"\1")
    assert rows(read_token_files(spark, str(tmp_path)), "ids") == [
        (as_bytes(reference_token_ids(BYTE_BPE, "one", 70_000)),)
    ]
    shard.write_bytes(shard.read_bytes()[:-4])
    with pytest.raises(PySparkException, match="listed sizes"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_yields_no_pieces_or_shards(spark, tmp_path):
    assert (
        pack_pieces(queries.training_pieces(make_documents(spark, [])), 10).count() == 0
    )
    write_token_files(
        make_documents(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_BPE), 2
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_corpus_checksums_match_reference_tokenizers(spark):
    folder = sample_folder("sf0.001")
    texts = dict(rows(queries.read_table(spark, folder, "documents"), "doc_id", "text"))
    expected_checksums = [
        (doc_id, zlib.crc32(as_bytes(reference_token_ids(BYTE_BPE, text, 2))))
        for doc_id, text in texts.items()
    ]
    assert (
        rows(queries.token_file_contents(spark, folder), "doc_id", "ids_crc32")
        == expected_checksums
    )
    pieces = queries.packed_pieces(spark, folder).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(
                reference_token_ids(WORD_BPE, texts[piece.doc_id], 1)[piece.start :][
                    :4096
                ]
            )
        )
    assert (
        len({piece.sequence_id for piece in pieces})
        <= sum(piece.length for piece in pieces) // 4096 + 1
    )
