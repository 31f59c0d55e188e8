"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelines.operators.staging import create_local_frame

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that operators use for intermediate or output columns. Every test corpus includes them to expose collisions.
CONFLICTING_COLUMNS = (
    "row size key rank band copies score spans rules tree words lines kept x group groups number length ids node other "
    "shingles component_id candidate page place shared next range text_hash n_words dotted.name"
).split()

_SYLLABLES = "ka lo mi ren tu sa vel do in or é ßa".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, length: int = 80) -> str:
    """Generate sentences and paragraphs with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    words, is_sentence_start = [], True
    for _ in range(length):
        word = "".join(
            rng.choices(_SYLLABLES, range(len(_SYLLABLES), 0, -1), k=rng.randint(1, 4))
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\tWORDS \n",
    "no break or\x1fsplit \x00 İß 😀é́ \U0010ffff",
    "x" * 20_000,
    generate_text(99, 30_000),
]


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with the edge-case texts, the min and max 64-bit ids, a null id, and three copies of one row."""
    rows = [(first_id + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (-(2**63), generate_text(96)),
        (2**63 - 1, generate_text(97)),
        (None, generate_text(98)),
        *[(first_id - 1, generate_text(95))] * 3,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of id, text and optionally language and source."""
    return with_conflicting_columns(
        create_local_frame(spark, [(*row, None, None)[:4] for row in rows], SCHEMA)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
