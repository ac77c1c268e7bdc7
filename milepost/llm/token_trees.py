"""Segment tree for incrementally updating a document's token count."""

import re
from collections.abc import Callable, Sequence

# A pre-token never spans a transition from non-whitespace to whitespace, and the text on each side
# is pre-tokenized independently. Leaves are therefore split only at these boundaries.
_BOUNDARY = re.compile(r"(?<=\S)[ \t\n\r]")


class TokenTree:
    """Segment tree of code point and token counts, with leaves aligned to pre-token boundaries.

    ``chars`` and ``tokens`` are complete binary trees in heap order: node 1 is the root, node n has
    the children 2n and 2n + 1, and the second half holds the leaves, some of them empty.
    """

    def __init__(
        self,
        text: str,
        count_tokens: Callable[[str], int],
        leaf_chars: int,
        chars: Sequence[int] | None = None,
        tokens: Sequence[int] | None = None,
    ):
        """Reuse the saved sums if they match the text length; otherwise encode the full text."""
        self.text = text
        self.count_tokens = count_tokens
        self.leaf_chars = leaf_chars
        self.encoded_chars = 0
        if chars and tokens and len(chars) == len(tokens) > 1 and chars[1] == len(text):
            self.chars = list(chars)
            self.tokens = list(tokens)
        else:
            self.chars, self.tokens = map(_build_sum_tree, self._leaves(text))

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace ``text[start:end]`` and re-encode only the affected leaves.

        Characters adjacent to the edit count as affected because they determine leaf boundaries.
        Sums are updated along the paths to the root. Internal nodes are rebuilt only if the region
        needs more leaves than it had, and even then no other text is re-encoded.
        """
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, region_end = self._leaf_at(min(end, max(len(self.text) - 1, 0)))
        region_end += self.chars[last_leaf] + len(replacement) - (end - start)
        self.text = self.text[:start] + replacement + self.text[end:]

        n_slots = last_leaf - first_leaf + 1
        for tree, leaves in zip(
            (self.chars, self.tokens), self._leaves(self.text[region_start:region_end])
        ):
            if len(leaves) > n_slots:
                spliced = (
                    tree[len(tree) // 2 : first_leaf] + leaves + tree[last_leaf + 1 :]
                )
                tree[:] = _build_sum_tree([leaf for leaf in spliced if leaf])
            else:
                for node, value in enumerate(
                    leaves + [0] * (n_slots - len(leaves)), first_leaf
                ):
                    _set_leaf(tree, node, value)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _leaves(self, region: str) -> tuple[list[int], list[int]]:
        """Split a region into leaves and return their code point and token counts.

        A leaf is split only once it reaches twice ``leaf_chars``.
        """
        leaves, start = [], 0
        while start < len(region):
            boundary = _BOUNDARY.search(region, start + self.leaf_chars)
            end = (
                boundary.start()
                if boundary and len(region) - boundary.start() >= self.leaf_chars
                else None
            )
            leaves.append(region[start:end])
            start += len(leaves[-1])
        self.encoded_chars += len(region)
        return list(map(len, leaves)), list(map(self.count_tokens, leaves))


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    delta = value - tree[node]
    while node:
        tree[node] += delta
        node //= 2
