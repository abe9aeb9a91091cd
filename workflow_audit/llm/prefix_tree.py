"""A trie of ordered sets that supports batched Jaccard similarity search."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.shingles import JaccardThreshold

# Probes traverse the tree in batches sized so that their element-probe incidence matrix fits in this many bytes.
_MAX_TABLE_BYTES = 2**24


@dataclass
class _Node:
    """A node where paths branch or end. Non-branching chains are compressed into a single node.

    Attributes:
        edge: The elements between the parent and this node.
        ending: The indices of the stored sets whose paths end here.
        longest_rest: The maximum number of elements on any path below this node.
        least_size: The size of the smallest set that ends here or below.
    """

    edge: np.ndarray
    ending: np.ndarray
    longest_rest: int
    least_size: int
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """Stores sets as paths of ascending element ranks, so that sets with a common prefix share nodes.

    Paths must be non-empty. A path may omit elements that occur in no other set; ``sizes`` still includes them.
    """

    def __init__(self, paths: Ragged, sizes: np.ndarray):
        self._sizes = sizes
        self._rank_count = int(paths.values.max()) + 1
        order = np.array(
            sorted(
                range(len(paths)),
                key=lambda index: paths[index].astype(">u4").tobytes(),
            )
        )
        lengths = paths.lengths[order]
        prefix_lengths = np.array(
            [
                0,
                *(
                    _common_prefix_length(paths[prev], paths[curr])
                    for prev, curr in pairwise(order)
                ),
            ]
        )

        roots: list[_Node] = []
        stack = [(roots, 0, len(order), 0)]
        while stack:
            siblings, low, high, parent_depth = stack.pop()
            depth = prefix_lengths[low + 1 : high].min(initial=lengths[low])
            children_start = low + np.count_nonzero(lengths[low:high] == depth)
            edge = paths[order[low]][parent_depth:depth]
            max_suffix_length = lengths[low:high].max() - depth
            siblings.append(
                _Node(
                    edge,
                    order[low:children_start],
                    max_suffix_length,
                    sizes[order[low:high]].min(),
                )
            )
            if children_start < high:
                split_points = (
                    children_start
                    + 1
                    + np.flatnonzero(prefix_lengths[children_start + 1 : high] == depth)
                )
                stack += [
                    (siblings[-1].children, *bounds, depth)
                    for bounds in pairwise([children_start, *split_points, high])
                ]
        (self._root,) = roots

    def similar_to(
        self, probes: Ragged, sizes: np.ndarray, threshold: JaccardThreshold
    ) -> np.ndarray:
        """Return a boolean matrix of the pairs that meet the threshold, with a row per stored set and a column per probe."""
        rank_count = max(self._rank_count, int(probes.values.max()) + 1)
        batch_count = min(len(probes), len(probes) * rank_count // _MAX_TABLE_BYTES + 1)
        batches = np.array_split(np.arange(len(probes)), batch_count)
        return np.hstack(
            [
                self._descend(probes.take(batch), sizes[batch], rank_count, threshold)
                for batch in batches
            ]
        )

    def _descend(
        self,
        probes: Ragged,
        sizes: np.ndarray,
        rank_count: int,
        threshold: JaccardThreshold,
    ) -> np.ndarray:
        """Traverse the tree, accumulating each probe's overlap and counting each edge once for all sets below it.

        A subtree is pruned for a probe when the threshold could not be met even if all remaining elements of the
        probe, or of the longest path, were to match.
        """
        incidence = np.zeros((rank_count, len(probes)), bool)
        incidence[probes.values, probes.owners] = True
        element_keys = probes.owners * rank_count + probes.values
        is_similar = np.zeros((len(self._sizes), len(probes)), bool)

        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active_probes, overlap = stack.pop()
            overlap = (
                overlap
                + incidence[node.edge].sum(axis=0, dtype=np.int32)[active_probes]
            )
            for set_index in node.ending:
                is_similar[set_index, active_probes] = threshold.is_met(
                    overlap, sizes[active_probes] + self._sizes[set_index]
                )
            if not node.children:
                continue
            suffix_starts = np.searchsorted(
                element_keys,
                active_probes * rank_count + node.edge.max(initial=-1),
                "right",
            )
            max_overlap = overlap + np.minimum(
                probes.bounds[active_probes + 1] - suffix_starts, node.longest_rest
            )
            can_match = threshold.is_met(
                max_overlap, sizes[active_probes] + node.least_size
            )
            if can_match.any():
                active_probes, overlap = active_probes[can_match], overlap[can_match]
                stack += [(child, active_probes, overlap) for child in node.children]
        return is_similar


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:length] != right[:length], True)))
