"""A compressed radix (Patricia) trie over byte strings that can evict one subtree at a time."""

from collections import Counter
from collections.abc import Callable, Iterator

# Approximate memory overhead per key for its nodes and value, excluding the key's own bytes.
_BYTES_PER_KEY = 600


class _Node:
    __slots__ = ("label", "children", "value")

    def __init__(
        self, label: bytes, children: dict | None = None, value: object = None
    ):
        self.label = label
        self.children = children or {}
        self.value = value


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8


class PatriciaTrie:
    """Maps byte string keys to values, combining the values of duplicate keys with ``merge``."""

    def __init__(self, merge: Callable[[object, object], object]):
        self._merge = merge
        self._root = _Node(b"")
        self._subtree_bytes = Counter()
        self.size = 0

    def insert(self, key: bytes, value: object) -> None:
        """Insert or merge ``value`` at the terminal node of ``key``. The key must not be empty."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
            elif not key.startswith(child.label, depth):
                prefix_len = _common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                suffix_node = _Node(
                    child.label[prefix_len:], child.children, child.value
                )
                child = _Node(
                    child.label[:prefix_len], {suffix_node.label[0]: suffix_node}
                )
                node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        if node.value is None:
            node.value = value
            self._subtree_bytes[key[0]] += len(key) + _BYTES_PER_KEY
            self.size += len(key) + _BYTES_PER_KEY
        else:
            node.value = self._merge(node.value, value)

    def spill(self, target_bytes: int = 0) -> Iterator[tuple[bytes, object]]:
        """Evict subtrees, largest first, and yield their entries until ``size <= target_bytes``."""
        for first_byte, size in self._subtree_bytes.most_common():
            if self.size <= target_bytes:
                return
            self.size -= size
            del self._subtree_bytes[first_byte]
            stack = [(b"", self._root.children.pop(first_byte))]
            while stack:
                prefix, node = stack.pop()
                key = prefix + node.label
                if node.value is not None:
                    yield key, node.value
                stack.extend((key, child) for child in node.children.values())
