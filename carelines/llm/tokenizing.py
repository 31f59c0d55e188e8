"""Tokenize texts inside Spark tasks, with a cache so that each distinct word is encoded only once."""

import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from carelines.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    limit_arrow_batch_size,
    to_byte_buffer,
)

# Maximum size of each worker's cache of encoded words.
CACHE_BYTES = 64 << 20

_WORDS_PER_CALL = 4096

# Latin, Greek and Cyrillic letters, none of which combines with its neighbour when a text is normalised.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

# Non-ASCII whitespace begins with one of these bytes in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_SPACE_BYTE = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)

# Covers every kind of boundary at which `_find_word_boundaries` splits.
_PROBE_TEXT = "It's a test,  of words.\nNew line.\n\n\tThe U.S. pays 12,50   for e.g.,'the café'... os.path, x.y \r\nend. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Most tokenizers never merge across a word boundary, so a text's ids are the concatenated ids of its words, most of
    which are already cached. If the tokenizer splits a probe text differently, whole texts are encoded instead.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self.by_word = self._respects_words()
        added_first_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = _IS_NON_SPACE_BYTE & ~np.isin(
            np.arange(256), added_first_bytes
        )
        self._spelling = self._letter_spelling() if self.by_word else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_plain = re.compile(f" [{letters}]+" if letters else "(?!)").fullmatch
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with `eos_id` after each text, and the text offsets."""
        data, text_offsets = to_byte_buffer(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets, self._opens_word)
            if self.by_word
            else np.unique(text_offsets)
        )
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], eos_id)
        return ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, tokenizing cache misses.

        The cache never evicts: once full, it keeps the words seen first, which include the common ones.
        """
        cache_hits = pc.index_in(self._words, value_set=words)
        positions = np.full(len(words), -1)
        positions[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid()
        )
        is_new = positions < 0
        new_words = words.filter(is_new)
        positions[is_new] = len(self._words) + np.arange(len(new_words))
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._tokenize(new_words.slice(i, _WORDS_PER_CALL))
                    for i in batch_starts
                ),
            ]
        )
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(positions)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize uncached words.

        Nearly all are a space followed by letters. These take a fast path: they are translated to the model's
        alphabet and passed directly to the model.
        """
        tokenizer = self._tokenizer
        model_tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids = [
            (
                [token.id for token in model_tokenize(word.translate(char_map))]
                if self._is_plain(word)
                else tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in (
                raw.decode(errors="replace")
                for raw in words.to_numpy(zero_copy_only=False)
            )
        ]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes), np.fromiter(chain.from_iterable(ids), np.uint32)
        )

    def _pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenize `text` into the pieces that the tokenizer passes to its model."""
        normalizer = self._tokenizer.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _respects_words(self) -> bool:
        def breaks_word_splitting(token: AddedToken) -> bool:
            return (
                token.lstrip
                or token.rstrip
                or token.content.strip().isalpha()
                or len(_pretokenize(token.content)) > 1
            )

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._tokenizer.pre_tokenizer is None or any(
            map(breaks_word_splitting, added_tokens)
        ):
            return False
        return self._pieces(_PROBE_TEXT) == [
            piece for word in _pretokenize(_PROBE_TEXT) for piece in self._pieces(word)
        ]

    def _letter_spelling(self) -> dict[int, str]:
        """Map a leading space, and each letter that does not split a word, to its form in the model's alphabet."""
        first_piece, *rest = self._pieces(" a")
        if rest or not first_piece.endswith("a"):
            return {}
        probes = {letter: self._pieces(f" a{letter}a") for letter in _LETTERS}
        letter_map = {
            ord(letter): pieces[0][len(first_piece) : -1]
            for letter, pieces in probes.items()
            if len(pieces) == 1
        }
        return {ord(" "): first_piece[:-1], **letter_map}


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast the tokenizer file and return a function that tasks call to get their worker's cached `Encoder`."""
    limit_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        state = broadcast.value
        if "encoder" not in state:
            # A task has one core; the tokenizer would otherwise start a thread for each core of the machine.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    return get_encoder


def _find_word_boundaries(
    data: np.ndarray,
    text_offsets: np.ndarray,
    is_word_start: np.ndarray = _IS_NON_SPACE_BYTE,
) -> np.ndarray:
    """Return the byte offsets at which to split `data` into words.

    Splits fall between texts, before the last whitespace preceding a word, and between a letter and a period or comma.
    Trailing whitespace never counts as preceding a word, whatever the next text begins with. An added token also acts
    as the end of a text, so `is_word_start` excludes the first bytes of added tokens.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[spaces] = is_word_start[data[spaces + 1]]
    is_boundary[text_offsets - 1] = False
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = (data[before_punctuation] | 0x20) - np.uint8(
        ord("a")
    ) < 26
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _pretokenize(text: str) -> list[str]:
    data, offsets = to_byte_buffer(pa.array([text]))
    return [
        word.decode()
        for word in to_binary_array(
            data, _find_word_boundaries(data, offsets)
        ).to_pylist()
    ]
