"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for one task's bucket of a suffix array.

Multikey quicksort is fast when strings differ early, but rescans long common prefixes at every level. It therefore
stops at a shallow depth, and a blind trie sorts each group that is still tied, with one full comparison per string.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

MAX_SHALLOW_DEPTH = 16

# Number of bytes in each quicksort key.
_KEY_BYTES = 8


@dataclass
class _TrieBranch:
    """A trie node whose strings first differ at ``depth``. Each child is a branch or a leaf listing equal strings."""

    depth: int
    children: dict[bytes, _TrieBranch | list[int]]


def deep_shallow_argsort(suffixes: Sequence[bytes]) -> list[int]:
    """Return the indices that sort ``suffixes`` in lexicographic byte order."""
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= MAX_SHALLOW_DEPTH:
            order += _blind_trie_argsort(suffixes, group)
        else:
            keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in group]
            pivot = sorted([keys[0], keys[len(keys) // 2], keys[-1]])[1]
            lower, equal, higher = [], [], []
            for index, key in zip(group, keys):
                (lower if key < pivot else higher if key > pivot else equal).append(
                    index
                )
            stack += [(higher, depth), (equal, depth + _KEY_BYTES), (lower, depth)]
    return order


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the number of leading bytes that two strings share."""
    size = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:size], "big") ^ int.from_bytes(
        second[:size], "big"
    )
    return size - (diff_bits.bit_length() + 7) // 8


def _blind_trie_argsort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    root = _TrieBranch(0, {suffixes[group[0]][:1]: group[:1]})
    for index in group[1:]:
        _insert_suffix(root, suffixes, index)
    order: list[int] = []
    stack: list[_TrieBranch | list[int]] = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            order += node
        else:
            stack += [
                node.children[byte] for byte in sorted(node.children, reverse=True)
            ]
    return order


def _insert_suffix(root: _TrieBranch, suffixes: Sequence[bytes], index: int) -> None:
    """Insert a suffix where it diverges from the leaf with the longest common prefix.

    That leaf is found by comparing only the bytes at branching depths.
    """
    suffix, node = suffixes[index], root
    while not isinstance(node, list):
        node = node.children.get(suffix[node.depth : node.depth + 1]) or next(
            iter(node.children.values())
        )
    closest = suffixes[node[0]]
    if closest == suffix:
        node.append(index)
        return
    prefix_length = common_prefix_length(suffix, closest)
    node = root
    while node.depth < prefix_length:
        byte = suffix[node.depth : node.depth + 1]
        child = node.children[byte]
        if isinstance(child, list) or child.depth > prefix_length:
            child = node.children[byte] = _TrieBranch(
                prefix_length, {closest[prefix_length : prefix_length + 1]: child}
            )
        node = child
    node.children[suffix[prefix_length : prefix_length + 1]] = [index]
