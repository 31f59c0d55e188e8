"""Fuzzy matching of short license notices, tolerant of typos and text extraction errors.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. An Aho-Corasick
automaton finds the seeds of all notices in a single pass. Only the few candidate spans around each seed are then
verified, using the `regex` library's fuzzy matching with a bounded edit distance.
"""

import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from carelines.llm.batches import limit_arrow_batch_size
from carelines.llm.columns import with_text_analysis

# Words consist of ASCII letters, digits and any non-ASCII characters. Only A-Z are lowercased.
_WORD_RE = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_MATCH_CACHE_SIZE = 1 << 16

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


@dataclass(frozen=True)
class LicenseNotice:
    """A `phrase` that identifies a license, and the maximum Levenshtein distance allowed when matching it."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if self.phrase.encode() != b" ".join(
            self.phrase.encode().translate(_NORMALIZATION_TABLE).split()
        ):
            raise ValueError(
                f"a phrase is written as lower-case words with single spaces, unlike {self.phrase!r}"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} is too short for {self.max_edits} edits")

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Split the phrase into `max_edits + 1` seeds, each paired with its end offset in the phrase."""
        num_seeds = self.max_edits + 1
        offsets = (len(self.phrase) * i // num_seeds for i in range(num_seeds + 1))
        return ((self.phrase[start:end], end) for start, end in pairwise(offsets))


# Standard phrases of common licenses. About one edit per ten characters is allowed, and none in abbreviations.
BASE_NOTICES = (
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("apache-2", "apache license version 2", 2),
    LicenseNotice("cc-by-nc", "cc by nc"),
)
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mit", "spdx license identifier mit", 1),
    LicenseNotice("apache-2", "spdx license identifier apache 2", 2),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("bsd", "under the bsd license", 1),
    LicenseNotice("gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("cc-by", "cc by 4 0"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 4),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc0", "cc0 1 0 universal", 1),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 1),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add `n_words` and the `notices` matched in each document, ordered by position in the text.

    A match is a span of whole words within `max_edits` of a notice's phrase, ignoring case and punctuation, that
    also contains the phrase's numbers. It has the notice's `label` and `phrase`, the index of its first `word`, its
    `start` and exclusive `end` in code points, its `edits`, and a `similarity` of 1 minus the edits per character.
    All exact matches are returned. A fuzzy match is dropped in favour of an overlapping match with more unedited
    characters; ties are broken by fewest edits, earliest start, earliest end, then order in `notices`.

    Null and empty texts have no words or matches, and long texts are not truncated. Rows are scanned independently,
    including duplicates and null ids, so there is no shuffle and empty input gives empty output. Existing `n_words`
    and `notices` columns are overwritten; all other columns are preserved.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(notices)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py()) for text in texts.cast(pa.large_binary())],
                _SCAN_RESULT_TYPE,
            )

    if not notices:
        raise ValueError("a scan needs at least one notice")
    limit_arrow_batch_size(docs.sparkSession)
    return with_text_analysis(docs, scan_batches, _SCAN_RESULT_TYPE)


class _Match(NamedTuple):
    """A verified span of the normalized text (words delimited by single spaces). `number` is the notice index."""

    start: int
    end: int
    number: int
    edits: int


class _LicenseScanner:
    """Matches notices using one automaton over all seeds and one fuzzy pattern per notice and edit distance."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = notices
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        ]
        self._edits = lru_cache(_MATCH_CACHE_SIZE)(self._fewest_edits)
        seed_index = defaultdict(list)
        for notice_idx, notice in enumerate(notices):
            for seed, end in notice.seeds():
                seed_index[seed].append((notice_idx, end))
        self._automaton = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._automaton.add_word(seed, entries)
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> dict:
        words = text.translate(_NORMALIZATION_TABLE).split()
        normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
        candidates = (
            _Match(*span, self._edits(span[2], normalized[span[0] : span[1]]))
            for span in self._seeded(normalized)
        )
        matches = [match for match in candidates if match.edits is not None]
        records = (
            self._located(
                self._best(matches, len(normalized)), text.decode(errors="replace")
            )
            if matches
            else ()
        )
        return {"n_words": len(words), "notices": list(records)}

    def _seeded(self, normalized: str) -> set[tuple[int, int, int]]:
        """Return (start, end, notice index) for whole-word spans that align with a seed hit within the edit budget."""
        alignments = {
            (idx, last + 1 - end)
            for last, entries in self._automaton.iter(normalized)
            for idx, end in entries
        }
        spans = set()
        for idx, start in alignments:
            length = len(self._notices[idx].phrase)
            max_edits = self._notices[idx].max_edits
            for left_space in _find_nearby_spaces(normalized, start - 1, max_edits):
                ends = _find_nearby_spaces(
                    normalized, start + length, max_edits - abs(left_space + 1 - start)
                )
                spans.update(
                    (left_space + 1, end, idx) for end in ends if end > left_space
                )
        return spans

    def _fewest_edits(self, notice_idx: int, candidate: str) -> int | None:
        patterns = self._patterns[notice_idx]
        words = self._notices[notice_idx].phrase.split(" ")
        if any(
            word.isdigit() and word not in candidate for word in words
        ) or not patterns[-1].fullmatch(candidate):
            return None
        return next(
            edits
            for edits, pattern in enumerate(patterns)
            if pattern.fullmatch(candidate)
        )

    def _best(self, matches: list[_Match], text_length: int) -> list[_Match]:
        def sort_key(match: _Match) -> tuple:
            return (
                match.edits - len(self._notices[match.number].phrase),
                match.edits,
                match,
            )

        selected, covered = [], bytearray(text_length)
        for match in sorted(matches, key=sort_key):
            if match.edits == 0 or not any(covered[match.start : match.end]):
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                selected.append(match)
        return sorted(selected)

    def _located(self, matches: list[_Match], text: str) -> Iterator[dict]:
        spans = [word.span() for word in _WORD_RE.finditer(text)]
        normalized_starts = list(
            accumulate((end - start + 1 for start, end in spans), initial=1)
        )
        for match in matches:
            notice = self._notices[match.number]
            start_idx = bisect_left(normalized_starts, match.start)
            end_idx = bisect_left(normalized_starts, match.end)
            yield {
                "label": notice.label,
                "phrase": notice.phrase,
                "word": start_idx,
                "start": spans[start_idx][0],
                "end": spans[end_idx - 1][1],
                "edits": match.edits,
                "similarity": 1 - match.edits / len(notice.phrase),
            }


def _find_nearby_spaces(text: str, position: int, radius: int) -> list[int]:
    return [
        i
        for i in range(max(position - radius, 0), min(position + radius + 1, len(text)))
        if text[i] == " "
    ]
