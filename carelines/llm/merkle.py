"""Document fingerprinting with Merkle trees over sections and paragraphs, using only built-in DataFrame functions.

Paragraphs are delimited by line feeds. Sections use content-defined chunking: a section ends at an empty paragraph or
after one whose hash is below a threshold (one in eight on average), so an insertion does not affect other sections.
Sentences are the leaves, so a document with one long paragraph still scores as similar to an edited version of it.
"""

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelines.llm.columns import pack_row, let, unpack_row, prefix_scan, text_or_empty

_SECTION_BOUNDARY_THRESHOLD = "2"
_HASH_DIGITS = 64

# Matches the space after a full stop, exclamation mark or question mark.
_SENTENCE_BOUNDARY_PATTERN = " (?<=[.!?] )"


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text: a `root` hash and nested `sections`, `paragraphs` and `sentences`.

    Each node has a `hash`, and paragraphs and sentences also have `n_chars`. Hashes are hex-encoded SHA-256, so roots
    are equal if and only if the texts are. Null text is treated as a single empty paragraph.
    """

    def build_root(sections: Column) -> Column:
        return F.struct(
            _hash_node("root", F.concat_ws("", sections["hash"])).alias("root"),
            sections.alias("sections"),
        )

    return let(
        let(
            F.transform(
                F.split(F.coalesce(text, F.lit("")), "\n"), _build_paragraph_node
            ),
            _build_section_nodes,
        ),
        build_root,
    )


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add a `tree` column with each document's Merkle tree. Does not shuffle."""
    return unpack_row(
        docs.select(pack_row(docs), build_merkle_tree(text_or_empty()).alias("tree")),
        "tree",
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Jaccard similarity (0 to 1) of the distinct sentences in two trees."""

    def get_leaf_keys(tree: Column) -> Column:
        sentences = F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])
        return F.transform(
            sentences,
            lambda leaf: F.concat(leaf["hash"], leaf["n_chars"].cast("string")),
        )

    def sum_lengths(keys: Column) -> Column:
        lengths = F.transform(
            keys, lambda key: F.substr(key, F.lit(_HASH_DIGITS + 1)).cast("double") + 1
        )
        return F.aggregate(lengths, F.lit(0.0), lambda acc, length: acc + length)

    leaf_keys = (get_leaf_keys(left), get_leaf_keys(right))
    jaccard = sum_lengths(F.array_intersect(*leaf_keys)) / sum_lengths(
        F.array_union(*leaf_keys)
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(jaccard)


def count_changed_sections(old_tree: Column, new_tree: Column) -> Column:
    """Count the distinct sections in `new_tree` that are not in `old_tree`."""
    return F.size(
        F.array_except(new_tree["sections"]["hash"], old_tree["sections"]["hash"])
    )


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the paragraphs in `new_df` that are missing from the same document in `old_df`.

    Swap the arguments to find removed paragraphs. Both inputs need only `doc_id` and `tree`, not the text. Only roots
    and sections whose hashes differ are exploded. The result has `doc_id`, `section`, `paragraph` (0-based within the
    section), and `start` and `end` in code points. If a document is missing from `old_df` or has a null id, all of its
    paragraphs are returned.
    """
    old_df, new_df = (df.select("doc_id", "tree.*") for df in (old_df, new_df))
    old_df, new_df = (
        _explode_sections(df) for df in _find_unmatched_nodes(old_df, new_df, "root")
    )
    old_df, new_df = (
        _explode_paragraphs(df) for df in _find_unmatched_nodes(old_df, new_df, "hash")
    )
    return new_df.join(old_df, ["doc_id", "hash"], "left_anti").drop("hash")


def _hash_node(level: str, content: Column) -> Column:
    """Hash `content` prefixed with its tree level, so that a paragraph cannot collide with a section."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _build_paragraph_node(text: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return F.struct(
            _hash_node("sentence", sentence).alias("hash"),
            F.length(sentence).alias("n_chars"),
        )

    def build_node(sentences: Column) -> Column:
        digest = _hash_node("paragraph", F.concat_ws("", sentences["hash"]))
        return F.struct(
            digest.alias("hash"),
            F.length(text).alias("n_chars"),
            sentences.alias("sentences"),
        )

    return let(
        F.transform(F.split(text, _SENTENCE_BOUNDARY_PATTERN), build_leaf), build_node
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_boundary(end: Column) -> Column:
        last = paragraphs[end - 1]
        return (
            (end == F.size(paragraphs))
            | (last["n_chars"] == 0)
            | (last["hash"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    def build_node(children: Column) -> Column:
        return F.struct(
            _hash_node("section", F.concat_ws("", children["hash"])).alias("hash"),
            children.alias("paragraphs"),
        )

    def split_at(ends: Column) -> Column:
        starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(paragraphs, start + 1, end - start)
        )

    return F.transform(
        let(F.filter(F.sequence(F.lit(1), F.size(paragraphs)), is_boundary), split_at),
        build_node,
    )


def _find_unmatched_nodes(
    old_df: DataFrame, new_df: DataFrame, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    join_keys = ["doc_id", hash_col]
    return old_df.join(new_df, join_keys, "left_anti"), new_df.join(
        old_df, join_keys, "left_anti"
    )


def _with_offsets(nodes_col: str, lengths_expr: str) -> Column:
    """Explode an array of nodes, with each node's index and start offset (the total length of preceding nodes)."""
    starts = F.slice(
        F.array_prepend(prefix_scan(F.expr(lengths_expr), add), 0), 1, F.size(nodes_col)
    )
    return F.posexplode(
        F.zip_with(
            nodes_col,
            starts,
            lambda node, start: F.struct(node.alias("node"), start.alias("at")),
        )
    )


def _explode_sections(trees: DataFrame) -> DataFrame:
    lengths_expr = "transform(sections, own -> aggregate(own.paragraphs, 0, (total, leaf) -> total + leaf.n_chars + 1))"
    exploded = trees.select(
        "doc_id", _with_offsets("sections", lengths_expr).alias("section", "child")
    )
    return exploded.selectExpr("doc_id", "section", "child.at AS start", "child.node.*")


def _explode_paragraphs(sections: DataFrame) -> DataFrame:
    paragraphs = _with_offsets(
        "paragraphs", "transform(paragraphs, leaf -> leaf.n_chars + 1)"
    ).alias("paragraph", "child")
    return sections.select(
        "doc_id", "section", F.col("start").alias("base"), paragraphs
    ).selectExpr(
        "doc_id",
        "section",
        "paragraph",
        "child.node.hash",
        "base + child.at AS start",
        "base + child.at + child.node.n_chars AS end",
    )
