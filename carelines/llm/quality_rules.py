"""Reject documents that are statistical outliers for their language and source, using only DataFrame functions."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelines.llm.columns import WORD_PATTERN, text_or_empty, words
from carelines.llm.robust_covariance import fit_robust_covariance, squared_mahalanobis
from carelines.operators.joins import broadcast_if_small
from carelines.operators.staging import materialise

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
COUNT_COLUMNS = (
    *BASE_COUNT_COLUMNS,
    "n_lines",
    "n_capitals",
    "n_marks",
    "n_fresh_words",
)

# Features that vary across all texts, with variance-stabilising transforms: mean word length and the ratios of
# punctuation, capitals and locally distinct words. None drifts with length, so long documents are not penalised.
FEATURE_EXPRESSIONS = (
    "ln(word_chars / n_words)",
    "asin(sqrt(n_marks / word_chars))",
    "asin(sqrt(n_capitals / word_chars))",
    "asin(sqrt(n_fresh_words / n_words))",
)

# Prose features have heavier tails than a normal distribution, under which only 1 in 10,000 would exceed 4.85.
MAX_DISTANCE = 7.0

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_DECIMALS = 3


def text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and the following counts, all 0 for empty or null text. Requires no shuffle.

    - `n_words`, `word_chars`: words and the code points in them.
    - `n_marks`, `n_symbols`, `n_capitals`: ASCII punctuation, characters in `#*$%&|<>`, and letters A to Z.
    - `n_lines`, `n_dup_lines`: lines containing a word, and those among them that duplicate an earlier line.
    - `n_fresh_words`: distinct words per 50-word chunk, summed over the chunks.
    - `n_repeat_words`: words covered by a trigram that occurs more than once. Trigrams are compared by 64-bit hash,
      with one sort per text.
    """
    text = F.col("text")
    trigrams_expr = """sort_array(transform(slice(words, 3, size(words)), (third, at) ->
        struct(xxhash64(words[at], words[at + 1], third) AS hash, at AS at)))"""
    repeated_trigrams_expr = "filter(windows, (own, i) -> own.hash = get(windows, i - 1).hash OR own.hash = get(windows, i + 1).hash)"
    repeated_positions_expr = f"array_distinct(flatten(transform({repeated_trigrams_expr}, own -> array(own.at, own.at + 1, own.at + 2))))"
    distinct_words_expr = """aggregate(sequence(1, size(words) + 1, 50), 0, (total, first) ->
        total + size(array_distinct(slice(words, first, 50))))"""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return (
        docs.select(F.struct(*passthrough_cols).alias("kept"), text_or_empty())
        .withColumns({"words": words(text), "lines": lines})
        .select(
            "kept",
            F.size("words").alias("n_words"),
            F.length(F.concat_ws("", "words")).alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
            F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"),
            F.regexp_count(text, F.lit(r"\p{Punct}")).alias("n_marks"),
            F.expr(distinct_words_expr).alias("n_fresh_words"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            F.expr(trigrams_expr).alias("windows"),
        )
        .withColumn("n_repeat_words", F.size(F.expr(repeated_positions_expr)))
        .select("kept.*", *(F.col(name).cast("long") for name in COUNT_COLUMNS))
    )


def screen_documents(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_distance: float = MAX_DISTANCE,
    prior_documents: float = 100,
) -> DataFrame:
    """Return `doc_id`, the `text_statistics` counts, `base_failed`, `distance` and the `kept` flag per document.

    A document fails the base rules and gets a null distance if it is too short (including empty and null text) or has
    too many repeated words. The remaining documents are used to fit a minimum covariance determinant (MCD) estimate
    per `lang` and `source`, and are kept if their Mahalanobis distance from it is at most `max_distance`. Short texts
    have higher sampling variance, so the covariance is scaled by (1 + m / n) / 2 for a text of n words, where m is the
    typical length in the corpus.

    Each group's estimate is shrunk towards that of its language, with a prior weight of `prior_documents` documents.
    Each language is likewise shrunk towards the corpus medians and quartiles. Null is treated as a regular language or
    source. Duplicate rows and texts get the same result but count only once in the fit, so they cannot bias it.
    """
    base_failed_expr = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    stats = text_statistics(docs, "doc_id", "lang", "source")
    features = (
        materialise(
            stats.select(
                "doc_id",
                *COUNT_COLUMNS,
                _group_id("lang").alias("parent"),
                _group_id("lang", "source"),
            )
        )
        .withColumn("base_failed", F.expr(base_failed_expr))
        .withColumn(
            "x",
            F.expr(f"IF(base_failed, NULL, array({', '.join(FEATURE_EXPRESSIONS)}))"),
        )
    )
    typical_length, corpus_prior = _estimate_corpus_prior(
        features.where("NOT base_failed")
    )
    features = features.withColumn(
        "weight", F.expr(f"2 * n_words / (n_words + {typical_length})")
    )
    points = materialise(
        features.where("NOT base_failed")
        .select("parent", "group", "x", "weight")
        .distinct()
    )

    def fit_estimates(group_points: DataFrame, priors: DataFrame) -> DataFrame:
        return materialise(
            fit_robust_covariance(
                group_points, priors, len(FEATURE_EXPRESSIONS), prior_documents
            )
        )

    language_points = points.selectExpr("parent AS group", "x", "weight")
    language_estimates = fit_estimates(
        language_points,
        language_points.select("group").distinct().withColumns(corpus_prior),
    )
    priors = (
        points.select("parent", "group")
        .distinct()
        .join(language_estimates.withColumnRenamed("group", "parent"), "parent")
    )
    return (
        features.join(
            broadcast_if_small(fit_estimates(points, priors)), "group", "left"
        )
        .withColumn("distance", F.sqrt(squared_mahalanobis(len(FEATURE_EXPRESSIONS))))
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "distance")
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
    )


def _group_id(*keys: str) -> Column:
    return F.xxhash64(F.to_json(F.struct(*keys))).alias("group")


def _estimate_corpus_prior(eligible_docs: DataFrame) -> tuple[int, dict[str, Column]]:
    """Return the geometric mean word count and a prior: median `centre` and IQR-based diagonal `covariance`.

    Exact quartiles are computed on rounded values to bound the histogram size, and standard deviations are floored at
    the rounding precision.
    """
    dims = range(len(FEATURE_EXPRESSIONS))
    quartile_exprs = (
        f"percentile(round(x[{i}], {_DECIMALS}), array(0.25, 0.5, 0.75))" for i in dims
    )
    typical_length, *quartiles = eligible_docs.selectExpr(
        "bigint(round(exp(avg(ln(n_words)))))", *quartile_exprs
    ).first()
    lower, medians, upper = zip(*(values or (0.0, 0.0, 0.0) for values in quartiles))
    stddevs = [
        max((high - low) / _IQR_PER_STDDEV, 10**-_DECIMALS)
        for low, high in zip(lower, upper)
    ]
    covariance = [stddevs[i] ** 2 * (i == j) for i, j in product(dims, dims)]
    return typical_length or 1, {
        "centre": F.lit(list(medians)),
        "covariance": F.lit(covariance),
    }
