"""Document fingerprints as Merkle trees: equal root hashes mean equal texts, and differing subtrees locate edits.

A *paragraph* is a line plus its trailing line breaks. A *section* starts at a Markdown heading, or after one in eight
paragraphs, chosen by hash (content-defined chunking), so an insertion only affects local boundaries. A paragraph's
hash is the SHA-256 of its text, a section's is that of its paragraph hashes, and the root is that of the section
hashes. The leaves are *phrases* (sentences or chunks of long ones), whose cheap 64-bit hashes only refine an edit's
location.

Every node is a struct of ``hash``, ``length`` in code points and, except for phrases, ``children``. Trees are plain
values that can be stored and compared without their texts. Everything is built from row-level Spark expressions: only
``compare_versions`` shuffles, and a text with ``n`` nodes takes ``O(n log n)`` time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.control import evaluate_once, first_matching_case, let
from workflow_audit.operators.keyed import union_all
from workflow_audit.operators.prefilter import bloom_join
from workflow_audit.session import materialize

_PARAGRAPH_PATTERN = r"[^\r\n]++[\r\n]*+|[\r\n]++"
_PHRASE_PATTERN = r"[^.!?]{1,64}+[.!?]*+\s*+|[.!?]++\s*+"
_HEADING_PREFIX = "#"
# A paragraph ends its section if its hex digest sorts before this value.
_SECTION_BREAK = "2"


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree for a text of any length. Null is treated as empty, and invalid UTF-8 as U+FFFD."""

    def build_phrase(phrase: Column) -> Column:
        return F.struct(
            F.xxhash64(phrase).alias("hash"), F.length(phrase).alias("length")
        )

    def build_paragraph(line: Column) -> Column:
        return _build_node(
            "paragraph",
            line,
            F.length(line),
            F.transform(_extract_matches(line, _PHRASE_PATTERN), build_phrase),
        )

    def build_sections(lines: Column, paragraphs: Column) -> Column:
        def is_section_start(index: Column) -> Column:
            return lines[index].startswith(_HEADING_PREFIX) | (
                paragraphs[index - 1]["hash"] < _SECTION_BREAK
            )

        def build_section(first: Column, last: Column) -> Column:
            return _build_parent_node(
                "section",
                F.transform(F.sequence(first, last), lambda index: paragraphs[index]),
            )

        return _map_runs(F.size(paragraphs), is_section_start, build_section)

    def build_root(lines: Column) -> Column:
        return _build_parent_node(
            "document",
            let(
                F.transform(lines, build_paragraph),
                lambda nodes: build_sections(lines, nodes),
            ),
        )

    return let(
        _extract_matches(
            F.coalesce(F.make_valid_utf8(text), F.lit("")), _PARAGRAPH_PATTERN
        ),
        build_root,
    )


def diff_trees(old: Column, new: Column) -> Column:
    """Return the phrases found in only one tree, as ``is_new`` plus ``start`` and ``end`` offsets in code points.

    Only nodes with no match in the other tree are traversed. Moved nodes still match, while surplus occurrences of a
    repeated node do not. Pass columns that already hold the trees, since each is referenced several times.
    """

    def build_root_entry(tree: Column, is_new: bool) -> Column:
        return _placed(F.lit(is_new), F.lit(0), tree)

    def to_span(entry: Column) -> Column:
        end = entry["start"] + entry["node"]["length"]
        return F.struct(
            entry["is_new"].alias("is_new"),
            entry["start"].alias("start"),
            end.alias("end"),
        )

    unmatched = let(
        F.array(build_root_entry(old, False), build_root_entry(new, True)),
        _find_unmatched_nodes,
    )
    for _level in ("sections", "paragraphs", "phrases"):
        unmatched = let(
            F.flatten(F.transform(unmatched, _children_with_offsets)),
            _find_unmatched_nodes,
        )
    return F.transform(unmatched, to_span)


def likeness(old: Column, new: Column) -> Column:
    """Return the Dice similarity of two trees' distinct nodes across all levels. It is 1 only for equal roots."""

    def get_hashes_by_level(tree: Column) -> list[Column]:
        paragraphs = F.flatten(tree["children"]["children"])
        return [
            nodes["hash"]
            for nodes in (
                tree["children"],
                paragraphs,
                F.flatten(paragraphs["children"]),
            )
        ]

    pairs = [
        (F.array(old["hash"]), F.array(new["hash"])),
        *zip(get_hashes_by_level(old), get_hashes_by_level(new)),
    ]
    intersection_size, union_size = (
        sum(F.size(set_op(*pair)) for pair in pairs)
        for set_op in (F.array_intersect, F.array_union)
    )
    return 2 * intersection_size / (intersection_size + union_size)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root hash in hexadecimal) and ``tree`` for each input row.

    The fingerprint depends only on the full ``text``, so ids may be null or duplicated. A null text has the same
    fingerprint as an empty one. Empty input produces empty output.
    """
    trees = docs.select("doc_id", evaluate_once(tree=build_merkle_tree(F.col("text"))))
    return trees.select("doc_id", F.col("tree.hash").alias("fingerprint"), "tree")


def compare_texts(
    df: DataFrame, passthrough_cols: list[Column | str], **other_texts: Column
) -> DataFrame:
    """Compare each row's ``text`` with other texts in the same row, passed as keyword arguments.

    Returns ``passthrough_cols``, the text's ``n_chars`` and ``fingerprint``, and for each other text its
    ``<name>_fingerprint`` and its ``likeness`` score as ``near_<name>``. Edge cases are handled as in
    ``fingerprint_documents``.
    """
    trees = {
        f"{name}_tree": build_merkle_tree(text) for name, text in other_texts.items()
    }
    with_trees = df.select(
        F.struct(*passthrough_cols).alias("kept"),
        evaluate_once(tree=build_merkle_tree(F.col("text")), **trees),
    )
    return with_trees.select(
        "kept.*",
        F.col("tree.length").cast("long").alias("n_chars"),
        F.col("tree.hash").alias("fingerprint"),
        *(
            F.col(f"{name}_tree.hash").alias(f"{name}_fingerprint")
            for name in other_texts
        ),
        *(
            likeness(F.col("tree"), F.col(f"{name}_tree")).alias(f"near_{name}")
            for name in other_texts
        ),
    )


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two outputs of ``fingerprint_documents`` by ``doc_id``, without reading the texts.

    ``change`` is added, removed, unchanged or edited, and ``likeness`` ranges from 0 to 1. ``removed`` and ``added``
    list the maximal edited spans of the old and new text. A text that was only reordered is edited but has no spans.
    Ids are matched null-safely, and duplicate ids resolve to the row with the smallest fingerprint.

    Root hashes are compared first, so only the trees of changed documents are shuffled and traversed. This reads both
    inputs twice, so they should be materialized tables.
    """

    def union_versions(column: str) -> DataFrame:
        # Wrap the id in a struct to make the join key null-safe.
        key = F.struct("doc_id").alias("key")
        return union_all(
            [
                old.select(key, F.col(column).alias("old")),
                new.select(key, F.col(column).alias("new")),
            ]
        )

    roots = materialize(
        union_versions("tree.hash")
        .groupBy("key")
        .agg(F.min("old").eqNullSafe(F.min("new")).alias("is_same"))
    )
    changed = bloom_join(
        union_versions("tree"), roots.where("NOT is_same").select("key"), ["key"]
    )
    unchanged_cols = {
        "change": F.lit("unchanged"),
        "likeness": F.lit(1.0),
        "removed": F.array(),
        "added": F.array(),
    }
    return _locate_edits(changed).unionByName(
        roots.where("is_same").select("key.doc_id").withColumns(unchanged_cols)
    )


def _locate_edits(versions: DataFrame) -> DataFrame:
    """Build the ``compare_versions`` rows for documents whose ``old`` and ``new`` trees differ."""

    def get_edited_spans(is_new: bool) -> Column:
        return let(
            F.sort_array(F.filter("differing", lambda span: span["is_new"] == is_new)),
            _merge_adjacent_spans,
        )

    paired = versions.groupBy("key").agg(
        *(F.min_by(name, f"{name}.hash").alias(name) for name in ("old", "new"))
    )
    change = first_matching_case(
        added=F.isnull("old"), removed=F.isnull("new")
    ).otherwise("edited")
    coalesced_trees = {
        name: F.coalesce(name, build_merkle_tree(F.lit(""))) for name in ("old", "new")
    }
    trees = paired.select(
        "key.doc_id", change.alias("change"), evaluate_once(**coalesced_trees)
    )
    return trees.select(
        "*", evaluate_once(differing=diff_trees(F.col("old"), F.col("new")))
    ).select(
        "doc_id",
        "change",
        likeness(F.col("old"), F.col("new")).alias("likeness"),
        get_edited_spans(is_new=False).alias("removed"),
        get_edited_spans(is_new=True).alias("added"),
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _build_node(
    level: str, content: Column, length: Column, children: Column
) -> Column:
    """Build a tree node. The level is hashed too (domain separation), so text cannot collide with a list of hashes."""
    digest = F.sha2(F.concat(F.lit(f"{level}:"), content), 256)
    return F.struct(
        digest.alias("hash"), length.alias("length"), children.alias("children")
    )


def _build_parent_node(level: str, children: Column) -> Column:
    return let(
        children,
        lambda nodes: _build_node(
            level, F.array_join(nodes["hash"], ""), _array_sum(nodes["length"]), nodes
        ),
    )


def _placed(is_new: Column, start: Column, node: Column) -> Column:
    return F.struct(is_new.alias("is_new"), start.alias("start"), node.alias("node"))


def _children_with_offsets(entry: Column) -> Column:
    def build_child_entry(child: Column, end: Column) -> Column:
        return _placed(entry["is_new"], entry["start"] + end - child["length"], child)

    children = entry["node"]["children"]
    return F.zip_with(children, _prefix_sums(children["length"]), build_child_entry)


def _find_unmatched_nodes(entries: Column) -> Column:
    """Return the entries that remain after matching equal nodes one-to-one between the two trees.

    Sorting by hash groups equal nodes into a run: old nodes by ascending offset, then new nodes by descending offset.
    Each node is paired with the one at the mirrored index of its run, and is unmatched if both are from the same tree.
    """

    def build_sort_key(entry: Column, index: Column) -> Column:
        order = F.when(entry["is_new"], -entry["start"]).otherwise(entry["start"])
        fields = {
            "hash": entry["node"]["hash"],
            "is_new": entry["is_new"],
            "order": order,
            "place": index,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def select_unmatched(keys: Column) -> Column:
        def find_unmatched_in_run(first: Column, last: Column) -> Column:
            return F.filter(
                F.sequence(first, last),
                lambda i: keys[i]["is_new"] == keys[first + last - i]["is_new"],
            )

        unmatched_indices = F.flatten(
            _map_runs(
                F.size(keys),
                lambda i: keys[i]["hash"] != keys[i - 1]["hash"],
                find_unmatched_in_run,
            )
        )
        return F.transform(unmatched_indices, lambda i: entries[keys[i]["place"]])

    return let(F.sort_array(F.transform(entries, build_sort_key)), select_unmatched)


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge adjacent spans. The input must be sorted."""

    def merge_run(first: Column, last: Column) -> Column:
        return F.struct(
            spans[first]["start"].alias("start"), spans[last]["end"].alias("end")
        )

    return _map_runs(
        F.size(spans),
        lambda index: spans[index]["start"] > spans[index - 1]["end"],
        merge_run,
    )


def _map_runs(
    count: Column,
    is_run_start: Callable[[Column], Column],
    map_run: Callable[[Column, Column], Column],
) -> Column:
    """Split the indices below ``count`` into runs at ``is_run_start`` and call ``map_run(first, last)`` on each."""

    def map_boundaries(boundaries: Column) -> Column:
        return F.transform(
            F.slice(boundaries, 2, F.size(boundaries)),
            lambda end, i: map_run(boundaries[i], end - 1),
        )

    def is_boundary(index: Column) -> Column:
        return F.when((index == 0) | (index == count), True).otherwise(
            is_run_start(index)
        )

    return let(F.filter(F.sequence(F.lit(0), count), is_boundary), map_boundaries)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending one element at a time copies the array each time."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - stride), F.lit(0)),
        )

    max_exponent = F.floor(F.log2(F.greatest(F.size(numbers) - 0.5, F.lit(1.0)))).cast(
        "int"
    )
    return F.aggregate(F.sequence(F.lit(0), max_exponent), numbers, scan_step)
