"""Extract ``uses`` values and their positions from YAML files, the only step with no built-in Spark function."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterator
from itertools import chain

import pyarrow as pa
import yaml
from yaml import MappingNode, Node, ScalarNode, SequenceNode
from yaml.cyaml import CParser

USES_TYPE = pa.struct(
    {
        "line_number": pa.int32(),
        "start_column": pa.int32(),
        "action_raw": pa.string(),
        "comment_tag": pa.string(),
        "after_non_string": pa.bool_(),
    }
)
OUTLINE_TYPE = pa.struct(
    {
        "status": pa.string(),
        "job_count": pa.int32(),
        "update_ecosystems": pa.list_(pa.string()),
        "uses": pa.list_(USES_TYPE),
    }
)

# The C composer recurses on the C stack, so it is only used for input whose nesting depth cannot exceed this limit.
_RECURSION_BUDGET = 2_000
# The parser slows down with every open bracket, so above this limit the brackets are first checked for balance.
_MAX_UNCHECKED_BRACKETS = 100

_STRING_TAG = "tag:yaml.org,2002:str"
_MERGE_TAG = "tag:yaml.org,2002:merge"
_KNOWN_TAGS = {None, _MERGE_TAG, *yaml.SafeLoader.yaml_constructors}
_RESOLVER = yaml.resolver.Resolver()

_LINE_BREAK_CHARS = "\r\n\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
_LINE_BREAK = re.compile(f"\r\n|[{_LINE_BREAK_CHARS}]")
# Matches the prefix between a node's start and its value: anchors and tags, then a quote or a block scalar header.
_SCALAR_PREFIX = re.compile(
    rf"""(?:[&!]\S*\s+(?:#[^{_LINE_BREAK_CHARS}]*\s+)*)*(?:['"]|[|>][^{_LINE_BREAK_CHARS}]*\s*)?"""
)
_COMMENT_WORD = re.compile(rf"[^#{_LINE_BREAK_CHARS}]*+#[^\S{_LINE_BREAK_CHARS}]*(\S+)")
# Tokenize flow collections: capture a bracket, or skip a whole scalar, comment, anchor or tag and any brackets in it.
_WHITESPACE_CHARS = f" \t{_LINE_BREAK_CHARS}"
_BRACKET_OR_SKIPPED = re.compile(
    rf"""([][{{}}]) | "(?:[^"\\]++|\\.)*+"? | '[^']*+'? | \#[^{_LINE_BREAK_CHARS}]*+ | [?:] | (?<=[{_LINE_BREAK_CHARS}])\ufeff
    | [&*][\w-]*+ | !<[^>]*+>? | ![^][{{}},{_WHITESPACE_CHARS}]*+
    | [^][{{}},{_WHITESPACE_CHARS}] (?: [^][{{}},:{_WHITESPACE_CHARS}]++ | :(?![{_WHITESPACE_CHARS}]) | [{_WHITESPACE_CHARS}]++(?!\#) )*+""",
    re.DOTALL | re.VERBOSE,
)


class _Composer(CParser):
    """Composer that skips implicit tag resolution. Resolving only the nodes that need it cuts parse time by 40%."""

    def resolve(self, kind, value, implicit):
        return None

    def descend_resolver(self, parent, index):
        pass

    def ascend_resolver(self):
        pass


def outline_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's ``content`` column with its ``outline``. Duplicate contents in a batch are parsed once."""
    for batch in batches:
        encoded_content = batch.column("content").dictionary_encode(
            null_encoding="encode"
        )
        outlines = pa.array(
            [outline(text) for text in encoded_content.dictionary.to_pylist()],
            OUTLINE_TYPE,
        )
        yield batch.drop_columns("content").append_column(
            "outline", outlines.take(encoded_content.indices)
        )


def outline(content: str | None) -> tuple:
    """Parse one file into the fields of ``OUTLINE_TYPE``. A file without jobs is read as a composite action."""
    if content is None:
        return "unreadable", None, [], []
    text = content.lstrip("\N{BYTE ORDER MARK}")
    try:
        root = _compose(text)
    except (yaml.YAMLError, ValueError):
        return "invalid", None, [], []
    if not isinstance(root, MappingNode):
        return "not_mapping", None, [], []

    ecosystems = [
        node.value
        for node in _get_fields(
            _get_sequence_items(_get_field(root, "updates")), "ecosystem"
        )
        if _is_string(node)
    ]
    jobs = _get_field(root, "jobs")
    if not isinstance(jobs, MappingNode):
        return (
            "no_jobs",
            None,
            ecosystems,
            _extract_uses(
                text, _get_sequence_items(_get_field(_get_field(root, "runs"), "steps"))
            ),
        )

    job_entries = _deduplicate_keys(jobs.value)
    parent_nodes, seen_steps = [], set()
    for job in dict.fromkeys(job for _, job in job_entries):
        steps = _get_field(job, "steps")
        parent_nodes += (
            [job] if steps in seen_steps else [job, *_get_sequence_items(steps)]
        )
        seen_steps.add(steps)
    return "workflow", len(job_entries), ecosystems, _extract_uses(text, parent_nodes)


def _compose(text: str) -> Node | None:
    may_be_deeply_nested = (
        len(text) > _RECURSION_BUDGET
        and sum(map(text.count, "[{-?:")) > _RECURSION_BUDGET
    )
    root = (
        _compose_from_events(text)
        if may_be_deeply_nested
        else _Composer(text).get_single_node()
    )
    if root is not None and ("!" in text or "<<" in text):
        for node in _iter_post_order(root):
            if node.tag not in _KNOWN_TAGS:
                raise yaml.YAMLError(f"unknown tag {node.tag}")
            if isinstance(node, MappingNode) and any(
                key.value == "<<" for key, _ in node.value
            ):
                _resolve_merge_keys(node)
    return root


def _compose_from_events(text: str) -> Node | None:
    """Build the same tree as the C composer, using an explicit stack of open collections to support any depth."""
    documents, anchors = SequenceNode(None, []), {}
    stack = [documents]
    open_brackets = []
    last_checked_start = None
    for event in yaml.parse(text, _Composer):
        if isinstance(event, yaml.AliasEvent):
            if event.anchor not in anchors:
                raise yaml.YAMLError(f"undefined alias {event.anchor}")
            stack[-1].value.append(anchors[event.anchor])
        elif isinstance(event, yaml.NodeEvent):
            node = _new_node(event)
            if (
                event.anchor is not None
                and anchors.setdefault(event.anchor, node) is not node
            ):
                raise yaml.YAMLError(f"repeated anchor {event.anchor}")
            stack[-1].value.append(node)
            if not isinstance(node, ScalarNode):
                stack.append(node)
                if event.flow_style:
                    open_brackets.append(event.end_mark.index - 1)
                if (
                    len(open_brackets) > _MAX_UNCHECKED_BRACKETS
                    and open_brackets[0] != last_checked_start
                ):
                    last_checked_start = open_brackets[0]
                    _check_balanced_brackets(text, last_checked_start)
        elif isinstance(event, yaml.CollectionEndEvent):
            del open_brackets[-1:]
            collection = stack.pop()
            if isinstance(collection, MappingNode):
                collection.value = list(
                    zip(collection.value[::2], collection.value[1::2])
                )
    if len(documents.value) > 1:
        raise yaml.YAMLError("several documents")
    return next(iter(documents.value), None)


def _check_balanced_brackets(text: str, start: int) -> None:
    """Check in one pass that the bracket at ``start`` and all nested brackets have matching closing brackets."""
    expected_closers = []
    for token in _BRACKET_OR_SKIPPED.finditer(text, start):
        if token[1] in ("[", "{"):
            expected_closers.append("]" if token[1] == "[" else "}")
        elif token[1] and token[1] != expected_closers.pop():
            break
        if not expected_closers:
            return
    raise yaml.YAMLError("unclosed bracket")


def _new_node(event: yaml.NodeEvent) -> Node:
    tag = None if event.tag == "!" else event.tag
    if isinstance(event, yaml.ScalarEvent):
        return ScalarNode(
            tag, event.value, event.start_mark, event.end_mark, event.style
        )
    return (MappingNode if isinstance(event, yaml.MappingStartEvent) else SequenceNode)(
        tag, []
    )


def _iter_post_order(root: Node) -> Iterator[Node]:
    """Yield nodes in post-order, visiting each collection only once even if it is aliased."""

    def iter_children(node: Node) -> Iterator[Node]:
        return (
            chain.from_iterable(node.value)
            if isinstance(node, MappingNode)
            else iter(_get_sequence_items(node))
        )

    visited = {root}
    stack = [(root, iter_children(root))]
    while stack:
        for child in stack[-1][1]:
            if isinstance(child, ScalarNode):
                yield child
            elif child not in visited:
                visited.add(child)
                stack.append((child, iter_children(child)))
                break
        else:
            yield stack.pop()[0]


def _resolve_merge_keys(node: MappingNode) -> None:
    inherited_pairs, explicit_pairs = [], []
    for key, value in node.value:
        if _resolve_tag(key) != _MERGE_TAG:
            explicit_pairs.append((key, value))
            continue
        for source in (
            reversed(value.value) if isinstance(value, SequenceNode) else [value]
        ):
            if not isinstance(source, MappingNode):
                raise yaml.YAMLError("only mappings can be merged")
            inherited_pairs += source.value
    node.value = _deduplicate_keys(inherited_pairs + explicit_pairs)


def _extract_uses(text: str, parent_nodes: list[Node]) -> list[tuple]:
    records, after_non_string, last_comment_index = [], False, text.rfind("#")
    for node in dict.fromkeys(_get_fields(parent_nodes, "uses")):
        if not _is_string(node):
            after_non_string = True
            continue
        start, end = node.start_mark, node.end_mark
        line, column = start.line, start.column
        if end.index - start.index != len(node.value):
            *skipped_lines, line_prefix = _LINE_BREAK.split(
                _SCALAR_PREFIX.match(text, start.index, end.index).group()
            )
            line = line + len(skipped_lines)
            column = len(line_prefix) + (0 if skipped_lines else column)
        comment = (
            _COMMENT_WORD.match(text, end.index)
            if end.index <= last_comment_index and end.line == line
            else None
        )
        records.append(
            (line + 1, column + 1, node.value, comment and comment[1], after_non_string)
        )
    return records


def _get_field(node: Node | None, name: str) -> Node | None:
    if isinstance(node, MappingNode):
        for key, value in reversed(node.value):
            if key.value == name:
                return value
    return None


def _get_fields(nodes: list[Node], name: str) -> list[Node]:
    return [value for node in nodes if (value := _get_field(node, name)) is not None]


def _get_sequence_items(node: Node | None) -> list[Node]:
    return node.value if isinstance(node, SequenceNode) else []


def _resolve_tag(node: Node) -> str | None:
    if node.tag is not None or not isinstance(node, ScalarNode):
        return node.tag
    if node.style or node.value[:1] not in _RESOLVER.yaml_implicit_resolvers:
        return _STRING_TAG
    return _RESOLVER.resolve(ScalarNode, node.value, (True, False))


def _is_string(node: Node) -> bool:
    return isinstance(node, ScalarNode) and _resolve_tag(node) == _STRING_TAG


def _deduplicate_keys(pairs: list[tuple[Node, Node]]) -> list[tuple[Node, Node]]:
    return list({_key_identity(pair[0]): pair for pair in pairs}.values())


def _key_identity(key: Node) -> Hashable:
    """Normalize a mapping key for deduplication: ``1`` and ``0x1`` are equal, ``1`` and ``"1"`` are not."""
    if not isinstance(key, ScalarNode):
        return key
    tag = _resolve_tag(key)
    if tag == _STRING_TAG:
        return key.value
    try:
        return tag, yaml.constructor.SafeConstructor().construct_document(
            ScalarNode(tag, key.value)
        )
    except (yaml.YAMLError, ValueError, LookupError, AttributeError):
        return tag, key.value
