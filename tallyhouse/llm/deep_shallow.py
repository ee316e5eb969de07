"""Deep-shallow sorting of the suffixes in one bucket.

From Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm" (2004). Multikey quicksort
orders most suffixes within a few bytes. Those still tied at the shallow depth limit share long prefixes and are sorted
with a blind trie, which reads each of them in full only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

DIGIT_BYTES = 8
SHALLOW_BYTES = 24


class TrieNode(NamedTuple):
    """An internal node of a blind trie, storing only the depth where its suffixes first differ and their bytes there.

    Each child is either another internal node or a leaf, which is a list of the indices of equal suffixes.
    """

    depth: int
    children: dict[bytes, TrieNode | list[int]]


def deep_shallow_sort(
    suffixes: Sequence[bytes], bucket: list[int], shallow_limit: int = SHALLOW_BYTES
) -> list[int]:
    """Return the indices in ``bucket`` sorted by their suffixes."""
    order: list[int] = []
    stack = [(bucket, 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) == 1:
            order += group
        elif depth >= shallow_limit:
            order += _blind_sort(suffixes, group)
        else:
            digits = [suffixes[index][depth : depth + DIGIT_BYTES] for index in group]
            pivot = digits[len(digits) // 2]
            less, equal, greater = [], [], []
            for index, digit in zip(group, digits, strict=True):
                (
                    equal if digit == pivot else less if digit < pivot else greater
                ).append(index)
            stack += [
                partition
                for partition in (
                    (greater, depth),
                    (equal, depth + DIGIT_BYTES),
                    (less, depth),
                )
                if partition[0]
            ]
    return order


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    if first == second:
        return len(first)
    min_length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:min_length], "big") ^ int.from_bytes(
        second[:min_length], "big"
    )
    return min_length - (diff_bits.bit_length() + 7) // 8


def _blind_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    root: dict[bytes, TrieNode | list[int]] = {b"": group[:1]}
    for index in group[1:]:
        _insert_suffix(root, suffixes, index)
    order, stack = [], [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, TrieNode):
            stack += [
                node.children[byte] for byte in sorted(node.children, reverse=True)
            ]
        else:
            order += node
    return order


def _insert_suffix(
    root: dict[bytes, TrieNode | list[int]], suffixes: Sequence[bytes], index: int
) -> None:
    """Insert a suffix: descend to a leaf using only the branching bytes, compare once, and branch at the first mismatch."""
    suffix, leaf = suffixes[index], root[b""]
    while isinstance(leaf, TrieNode):
        leaf = leaf.children.get(suffix[leaf.depth : leaf.depth + 1]) or next(
            iter(leaf.children.values())
        )
    leaf_suffix = suffixes[leaf[0]]
    if suffix == leaf_suffix:
        leaf.append(index)
        return
    depth = common_prefix_length(suffix, leaf_suffix)
    siblings, byte = root, b""
    while isinstance(node := siblings[byte], TrieNode) and node.depth < depth:
        siblings = node.children
        byte = suffix[node.depth : node.depth + 1]
    if not isinstance(node, TrieNode) or node.depth > depth:
        node = siblings[byte] = TrieNode(depth, {leaf_suffix[depth : depth + 1]: node})
    node.children[suffix[depth : depth + 1]] = [index]
