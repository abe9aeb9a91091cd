"""Unoptimized reference scanner: load a whole file with PyYAML's pure-Python loader and traverse the result."""

from __future__ import annotations

import re
from functools import cached_property

import yaml


class Row(dict):
    """A dictionary whose entries can be read as attributes."""

    __getattr__ = dict.__getitem__

    def plus(self, **fields) -> Row:
        return Row(self, **fields)


class _PositionedStr(str):
    node: yaml.ScalarNode


class _PositionTrackingLoader(yaml.SafeLoader):
    def construct_placed_text(self, node: yaml.ScalarNode) -> _PositionedStr:
        text = _PositionedStr(self.construct_scalar(node))
        text.node = node
        return text


_PositionTrackingLoader.add_constructor(
    "tag:yaml.org,2002:str", _PositionTrackingLoader.construct_placed_text
)


class ReferenceFileParser:
    def __init__(self, repo_full_name: str, file_path: str, content: str | None):
        self.key = Row(repo_full_name=repo_full_name, file_path=file_path)
        self.content = content
        self.document, self.status = {}, "unreadable"
        if content is not None:
            self.text = content.removeprefix("\N{BYTE ORDER MARK}")
            try:
                parsed = yaml.load(self.text, _PositionTrackingLoader)
            except yaml.YAMLError:
                self.status = "invalid"
            else:
                self.status = "not_mapping"
                if isinstance(parsed, dict):
                    self.document = parsed
                    self.status = (
                        "workflow"
                        if isinstance(parsed.get("jobs"), dict)
                        else "no_jobs"
                    )

    @cached_property
    def values(self) -> list:
        """The ``uses`` values of all jobs and steps, of any type, in document order."""
        if self.status != "workflow":
            return []
        entries = [
            entry
            for job in self.document["jobs"].values()
            for entry in (job, *get_child_mappings(job, "steps"))
        ]
        return [
            entry["uses"]
            for entry in entries
            if isinstance(entry, dict) and "uses" in entry
        ]

    @cached_property
    def usages(self) -> list[Row]:
        return self._placed(self.values)

    @property
    def composite_usages(self) -> list[Row]:
        if self.status != "no_jobs" or self.key.file_path.split("/")[-1] not in (
            "action.yml",
            "action.yaml",
        ):
            return []
        return self._placed(
            [
                step.get("uses")
                for step in get_child_mappings(self.document.get("runs"), "steps")
            ]
        )

    def _placed(self, values: list) -> list[Row]:
        usages = []
        for value in {
            id(value): value for value in values if isinstance(value, str)
        }.values():
            start = self.text.rindex(
                value, value.node.start_mark.index, value.node.end_mark.index
            )
            match = re.fullmatch(
                r"([\w-]+/[\w.-]+)(?:/([^@]+))?@(.+)", value, re.ASCII | re.DOTALL
            )
            name, path, version = match.groups() if match else (None, None, None)
            comment_tokens = (
                self.text[start + len(value) :]
                .split("\n", 1)[0]
                .partition("#")[2]
                .split()
            )
            usages.append(
                self.key.plus(
                    line_number=self.text.count("\n", 0, start) + 1,
                    start_column=start - self.text.rfind("\n", 0, start),
                    action_raw=str(value),
                    action_name=name,
                    action_path=path,
                    action_version=version,
                    comment_tag=comment_tokens[0] if comment_tokens else None,
                )
            )
        return usages


def get_child_mappings(parent: object, key: str) -> list[dict]:
    """Return the mappings in the list at ``parent[key]``, or an empty list if there is no such list."""
    children = parent.get(key) if isinstance(parent, dict) else None
    return (
        [item for item in children if isinstance(item, dict)]
        if isinstance(children, list)
        else []
    )
