"""Dictionary encoding of the common words of a corpus, to reduce the shuffle size of phrases."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

# A code is either one byte below 128 or two bytes, the first of which is at least 128. Out-of-vocabulary words are
# stored literally between two spaces. No code contains a line feed, which terminates a phrase.
_CODE_BYTES = [bytes([value]) for value in range(256) if value not in b"\n "]
_TOKEN_RE = re.compile(rb" [^ ]+ |[\x80-\xff].|.", re.DOTALL)
MAX_CODES = 126 + 128 * len(_CODE_BYTES)


class WordCodec:
    """Assigns codes to up to `MAX_CODES` `words`, shortest codes first. Encoding is lossless for any word list."""

    def __init__(self, words: Sequence[bytes]):
        self._word_of = dict(zip(_codes(), words))
        self._words = pa.array(self._word_of.values(), pa.large_binary())
        self._codes = pa.array(self._word_of.keys(), pa.large_binary())

    def encode(self, words: pa.Array) -> pa.Array:
        empty, space = (pa.scalar(value, words.type) for value in (b"", b" "))
        literals = pc.binary_join_element_wise(empty, words, empty, space)
        return pc.coalesce(self._codes.take(pc.index_in(words, self._words)), literals)

    def decode(self, line: bytes) -> bytes:
        """Decode one phrase into its space-separated words."""
        return b" ".join(
            self._word_of.get(token) or token[1:-1] for token in _TOKEN_RE.findall(line)
        )


def _codes() -> Iterator[bytes]:
    yield from (first for first in _CODE_BYTES if first < b"\x80")
    yield from (
        first + second
        for first in _CODE_BYTES
        if first >= b"\x80"
        for second in _CODE_BYTES
    )
