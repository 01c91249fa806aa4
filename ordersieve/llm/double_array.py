"""A double-array trie (Aoe, 1989) with vectorised prefix search from every position in a text."""

from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np

ROOT = 0
NO_KEY = -1
SEARCH_WINDOW = 512


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node ``n`` transitions on label ``c`` to ``base[n] + c`` if ``check[base[n] + c] == n``.

    ``labels`` maps code points to labels. Code points absent from all keys map to 0, which has no transitions.
    ``keys`` holds the ID of the key that ends at each node, or ``NO_KEY``.
    """

    labels: np.ndarray
    base: np.ndarray
    check: np.ndarray
    keys: np.ndarray

    @classmethod
    def build(cls, key_strings: Sequence[str]) -> Self:
        """Build a trie from distinct, non-empty keys, assigning IDs in input order."""
        # Give frequent characters small labels so that siblings stay close together and pack densely.
        alphabet = [
            ord(character)
            for character, _ in Counter("".join(key_strings)).most_common()
        ]
        labels = np.zeros(max(alphabet, default=0) + 2, np.int32)
        labels[alphabet] = np.arange(1, len(alphabet) + 1)

        occupied = bytearray([True])
        base = {}
        check = {}
        keys = {}
        queue = deque(
            [(ROOT, 0, sorted(enumerate(key_strings), key=lambda entry: entry[1]))]
        )
        while queue:
            node, depth, entries = queue.popleft()
            if entries and len(entries[0][1]) == depth:
                keys[node] = entries.pop(0)[0]
            branches = groupby(
                entries, lambda entry, depth=depth: int(labels[ord(entry[1][depth])])
            )
            children = {label: list(group) for label, group in branches}
            if children:
                base[node] = _claim_slots(occupied, sorted(children))
            for label, group in children.items():
                check[base[node] + label] = node
                queue.append((base[node] + label, depth + 1, group))

        def to_dense(values: dict[int, int], fill_value: int) -> np.ndarray:
            array = np.full(len(occupied) + len(alphabet) + 1, fill_value, np.int32)
            array[list(values)] = list(values.values())
            return array

        return cls(
            labels, to_dense(base, 0), to_dense(check, -1), to_dense(keys, NO_KEY)
        )

    def matches(
        self, code_points: np.ndarray, boundaries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and IDs of matching keys for each key length, starting at 1.

        Matches never cross any of the offsets in ``boundaries``.
        """
        labels = self.labels.take(code_points, mode="clip")
        continuation_labels = np.append(labels, 0)
        continuation_labels[boundaries] = 0
        starts = np.arange(len(code_points))
        nodes = np.full(len(code_points), ROOT, np.int32)
        length = 0
        while len(starts):
            children = self.base[nodes] + labels
            valid = np.flatnonzero(self.check[children] == nodes)
            starts = starts[valid]
            nodes = children[valid]
            length = length + 1
            key_ids = self.keys[nodes]
            terminal = np.flatnonzero(key_ids != NO_KEY)
            yield starts[terminal], key_ids[terminal]
            labels = continuation_labels[starts + length]


def _claim_slots(occupied: bytearray, labels: list[int]) -> int:
    """Return a base with a free slot for each of the ascending ``labels``, marking those slots as occupied."""
    slot = max(labels[0], len(occupied) - labels[-1] - SEARCH_WINDOW)
    while True:
        free_slot = occupied.find(False, slot)
        slot = free_slot if free_slot >= 0 else max(slot, len(occupied))
        base = slot - labels[0]
        if not any(
            base + label < len(occupied) and occupied[base + label] for label in labels
        ):
            break
        slot += 1
    occupied.extend(bytes(max(base + labels[-1] + 1 - len(occupied), 0)))
    for label in labels:
        occupied[base + label] = True
    return base
