"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold` out of `num_folds` deterministic folds. A null ID is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Uses O(log n) passes, because appending one element at a time would take O(n^2) steps.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def pack_row(df: DataFrame) -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct(df["*"]).alias("row")


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the columns packed by `pack_row`, followed by `added_cols`, which replace any with the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *added_cols)


def with_text_analysis(
    docs: DataFrame, analyze_fn: Callable, result_type: pa.StructType
) -> DataFrame:
    """Apply `analyze_fn` to each text as an Arrow UDF and add the fields of its result struct to `docs`.

    The UDF is marked non-deterministic only so that Spark keeps it in a separate projection. It could not be evaluated
    if inlined into higher-order array functions, and it would run twice if copied into a pushed-down filter.
    """
    result = F.arrow_udf(analyze_fn, from_arrow_type(result_type)).asNondeterministic()(
        text_or_empty()
    )
    return unpack_row(
        docs.select(pack_row(docs), result.alias("found")).select("row", "found.*"),
        *result_type.names
    )
