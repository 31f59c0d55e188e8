"""Queries that run the corpus operators with production settings, given a Spark session and a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelines.llm.collocations import mine_collocations
from carelines.llm.columns import in_fold, text_or_empty, word_count
from carelines.llm.jaccard_join import JaccardJoin
from carelines.llm.language_model import fit_language_model, score_texts
from carelines.llm.license_scan import BASE_NOTICES, scan_licenses
from carelines.llm.mixing import cyclic_weights, mix_sources
from carelines.llm.packing import tokenize_and_split, pack_pieces
from carelines.llm.page_differencing import extract_main_text
from carelines.llm.periodic_runs import find_periodic_runs
from carelines.llm.quality_classifier import fit_quality_classifier
from carelines.llm.quality_rules import BASE_COUNT_COLUMNS, screen_documents
from carelines.llm.secret_scan import BASE_RULES, scan_secrets
from carelines.llm.token_files import read_token_files, write_token_files
from carelines.llm.tokenizing import resolve_tokenizer_path
from carelines.operators.staging import materialise
from carelines.sources.folders import new_scratch_path

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2

# Unoptimised reference implementation of `near_duplicate_groups` in DuckDB SQL.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda place: array_to_string(words[place:place + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a.doc_id AS node, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    JOIN sizes x ON x.doc_id = a.doc_id JOIN sizes y ON y.doc_id = b.doc_id
    GROUP BY node, other, x.n, y.n HAVING 100 * count(*) >= 80 * (x.n + y.n - count(*))),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.node = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

# Unoptimised reference implementation of `top_collocations` in DuckDB SQL.
TOP_COLLOCATIONS_SQL = r"""
WITH
pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3, 4]) AS size FROM pieces),
places AS (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM split),
counts AS (
    SELECT lang, size, array_to_string(words[place:place + size - 1], ' ') AS phrase, count(*) AS f
    FROM places GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30),
cuts AS (
    SELECT *, unnest(range(1, size)) AS k FROM candidates own
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = own.lang AND longer.size > own.size AND 100 * longer.f >= 80 * own.f
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))),
scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text under a context-mixing model and a unigram baseline, holding out one of seven folds."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(2, 7)
    scores = score_texts(docs, fit_language_model(docs.where(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a mix whose source weights cycle through 1, 2 and 3."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = materialise(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    mixed = mix_sources(doc_sizes, cyclic_weights(doc_sizes), size=F.col("size"))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum instead of token ids."""
    return pack_pieces(
        training_pieces(read_table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` into pieces that fit in one sequence, and add a checksum of each piece's token ids."""
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_lines",
        "n_shared_lines",
        "n_marked_lines",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 80% Jaccard similarity of five-word shingles."""
    return JaccardJoin().components(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out the labels of one of five folds."""
    scored = with_quality_score(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_label_held_out().alias("held_out"), "score", predicted
    )


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a `score` column from a classifier fitted on `docs` and the `quality` labels that are not held out."""
    training_labels = labels.where(~_is_label_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_quality_classifier(docs, training_labels).score(docs)


def outlier_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    screened = screen_documents(read_table(spark, folder, "documents"))
    return screened.select(
        "doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def token_file_contents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files to `output` or a scratch path, then read them back and list their contents."""
    output = output or new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        output,
        resolve_tokenizer_path(FILE_TOKENIZER),
        FILE_END_ID,
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans of secrets in each document, with counts and a digest of those matched by the base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, its longest run, and digests of the runs and the collapsed text."""
    formatted_runs_expr = r"concat_ws('', transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')))"
    return (
        find_periodic_runs(docs.select("doc_id", "text"))
        .selectExpr(
            "*",
            "array_min(transform(runs, run -> struct(-run.length, run))).run AS longest",
        )
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length div longest.period AS exponent_milli",
            f"sha2({formatted_runs_expr}, 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2000 highest-scoring collocations per language, with the counts used to score them."""
    return mine_collocations(read_table(spark, folder, "documents")).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "head_count AS l",
        "tail_count AS r",
        "total_words AS n",
        "score",
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of exact matches of the base notices."""

    def format_labels(notices_col: str) -> Column:
        return F.concat_ws(
            ",", F.array_sort(F.array_distinct(F.col(notices_col)["label"]))
        )

    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    return (
        scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
        .withColumn(
            "base",
            F.filter(
                "notices",
                lambda notice: notice["phrase"].isin(base_phrases)
                & (notice["edits"] == 0),
            ),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.word").alias("first_word"),
            F.array_max("base.word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("notices").alias("labels"),
            F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
            F.expr(
                "concat_ws(',', transform(notices, it -> concat_ws(':', it.label, it.start, it.end))) AS spans"
            ),
        )
    )


def _is_label_held_out() -> Column:
    return in_fold(0, 5)
