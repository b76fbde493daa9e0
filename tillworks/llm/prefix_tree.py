"""A trie of sorted sets, used for a Jaccard similarity self-join within a single task."""

from collections.abc import Iterator, Sequence

import numpy as np

from tillworks.llm.arrays import segment_ids, segment_starts


class PrefixTree:
    """A trie over sets of ascending 64-bit items, so shared prefixes are traversed only once.

    The sets are sorted lexicographically, so a node is a contiguous range of sets and its edge is
    their common prefix beyond the parent's. ``sizes`` may exceed the array lengths, to account for
    omitted items that cannot occur in any other set.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._order = sorted(
            range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes()
        )
        sorted_sets = [sets[i] for i in self._order]
        self._sizes = sizes[self._order]
        self._lengths = np.array([len(items) for items in sorted_sets])
        self._common = np.array(
            [
                _common_prefix_length(*pair)
                for pair in zip(sorted_sets, sorted_sets[1:])
            ],
            int,
        )
        self._starts, set_ids = segment_starts(self._lengths), segment_ids(
            self._lengths
        )
        distinct_items, self._items = np.unique(
            np.concatenate(sorted_sets), return_inverse=True
        )
        self._by_holder = (set_ids << 32) + self._items
        self._bitmaps = np.zeros((len(sets), len(distinct_items) // 64 + 1), np.uint64)
        np.add.at(
            self._bitmaps, (set_ids, self._items >> 6), _item_bitmask(self._items)
        )

    def links(self, threshold_pct: int) -> np.ndarray:
        """Return a column of two set indices and their overlap per pair meeting the threshold."""
        matches = [np.empty((3, 0), int)]
        for probes, leaf, overlaps in self._walk(
            np.arange(len(self._order)), threshold_pct
        ):
            pairs = np.take(self._order, [probes, np.full(len(probes), leaf)])
            matches.append(np.vstack([pairs, overlaps]))
        return np.hstack(matches)

    def connect(self, labels: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Merge the components of sets meeting the Jaccard threshold, keeping the minimum label."""
        labels = labels[self._order]
        for probes, leaf, _ in self._walk(labels, threshold_pct):
            matched_labels = labels[np.append(probes, leaf)]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels[np.argsort(self._order)]

    def _walk(self, labels: np.ndarray, threshold_pct: int) -> Iterator[tuple]:
        """For each leaf with matches, yield the earlier matching sets, the leaf and their overlaps.

        All sets traverse the tree together as probes, each tracking its running overlap. A probe
        is pruned from a subtree if the remaining items cannot reach the threshold, or if every set
        in the subtree already has the probe's label.
        """
        n_sets = len(self._order)
        stack = [(0, n_sets, 0, np.arange(n_sets), np.zeros(n_sets, int))]
        while stack:
            low, high, parent_depth, probes, overlaps = stack.pop()
            # Compare each pair only once, using the earlier set as the probe.
            is_candidate = probes < high - 1
            if (labels[low:high] == labels[low]).all():
                is_candidate &= labels[probes] != labels[low]
            if not is_candidate.any():
                continue
            is_leaf = high - low == 1
            depth = (
                self._lengths[low] if is_leaf else self._common[low : high - 1].min()
            )
            prefix = self._items[self._starts[low] :][:depth]
            probes = probes[is_candidate]
            overlaps = overlaps[is_candidate] + self._held(
                probes, prefix[parent_depth:]
            )

            max_remaining = self._lengths[low:high].max() - depth
            max_overlaps = overlaps + np.minimum(
                self._beyond(probes, prefix[-1] if depth else -1), max_remaining
            )
            min_size_sums = self._sizes[probes] + self._sizes[low:high].min()
            can_match = 100 * max_overlaps >= threshold_pct * (
                min_size_sums - max_overlaps
            )
            probes, overlaps = probes[can_match], overlaps[can_match]
            if len(probes) and is_leaf:
                yield probes, low, overlaps
            elif len(probes):
                child_starts = [
                    low,
                    *(low + 1 + np.flatnonzero(self._common[low : high - 1] == depth)),
                ]
                children = zip(child_starts, [*child_starts[1:], high])
                stack += reversed(
                    [(*child, depth, probes, overlaps) for child in children]
                )

    def _held(self, probes: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Count how many of ``items``, which must be ascending, each probe contains."""
        word_indices, word_starts = np.unique(items >> 6, return_index=True)
        masks = np.add.reduceat(_item_bitmask(items), word_starts)
        return np.bitwise_count(
            self._bitmaps[probes[:, None], word_indices] & masks
        ).sum(1, dtype=int)

    def _beyond(self, probes: np.ndarray, item: int) -> np.ndarray:
        """Count the items in each probe that are greater than ``item``."""
        suffix_starts = np.searchsorted(
            self._by_holder, (probes << 32) + item, side="right"
        )
        return self._starts[probes] + self._lengths[probes] - suffix_starts


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return np.flatnonzero(first[:length] != second[:length]).min(initial=length)


def _item_bitmask(items: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (items & 63).astype(np.uint64)
