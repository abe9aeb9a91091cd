"""Size-tiered compaction policy for stored tables, limiting read amplification while keeping small writes cheap.

A part is one batch's output for one bucket: a directory of ``rows``, a directory of the keys it ``replaces``, or both,
along with its ``bucket`` and ``size``. An unbucketed table has one part per batch. Parts are listed oldest first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

Part = dict


def select_parts_to_compact(
    parts: Sequence[Part], max_parts: int, max_buckets: int
) -> list[Part]:
    """Select the newest parts from up to ``max_buckets`` buckets that have more than ``max_parts`` parts.

    A part is skipped while it is larger than all newer parts combined. As a result, a row's part typically doubles in
    size with each rewrite, and the bulk of a bucket is rewritten only after an equal volume of changes has accumulated.
    """
    by_bucket = defaultdict(list)
    for part in parts:
        by_bucket[part.get("bucket")].append(part)
    eligible_buckets = sorted(
        (bucket for bucket in by_bucket.values() if len(bucket) > max_parts),
        key=len,
        reverse=True,
    )
    selected_parts = [
        part
        for bucket in eligible_buckets[:max_buckets]
        for part in _select_size_tiered_parts(bucket)
    ]
    return [part for part in parts if part in selected_parts]


def parts_overlap(left: Part, right: Part) -> bool:
    """Return whether two parts can contain the same key."""
    return len({left.get("bucket"), right.get("bucket")} - {None}) < 2


def _select_size_tiered_parts(parts: list[Part]) -> list[Part]:
    sizes = [part.get("size", 0) for part in parts]
    start_index = next(
        (i for i in range(len(parts) - 1) if sizes[i] <= sum(sizes[i + 1 :])), -2
    )
    return parts[start_index:]
