"""Deep-shallow sorting of suffixes, to group the positions where equal strings start.

Suffixes are first sorted by a few bytes with multikey quicksort, eight bytes to a key.
Those that still agree go, group by group, into a blind trie, which compares a suffix with
one other in full and reads single bytes on the way there.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 2  # quicksort looks at so many keys of eight bytes
SMALL = 4096  # smaller parts are sorted outright


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one big-endian number; zeros follow the end."""
    word = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        word = (word[:-width] << np.uint64(8 * width)) | word[width:]
    return word[:len(text)]


def shallow_sort(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """`starts` in the order of the first `SHALLOW_WORDS` keys of their suffixes."""
    padded = np.concatenate([words, np.zeros(8 * SHALLOW_WORDS, np.uint64)])
    done, todo = [], [(starts, 0)]
    while todo:
        part, depth = todo.pop()
        if depth == SHALLOW_WORDS or len(part) < 2:
            done.append(part)
        elif len(part) <= SMALL:
            done.append(part[np.lexsort([padded[part + 8 * d] for d in reversed(range(depth, SHALLOW_WORDS))])])
        else:
            keys = padded[part + 8 * depth]
            pivot = np.sort(keys[[0, len(keys) // 2, -1]])[1]
            todo += [(part[keys > pivot], depth), (part[keys == pivot], depth + 1), (part[keys < pivot], depth)]
    return np.concatenate(done) if done else starts


class BlindTrie:
    """A trie whose inner nodes know only the position of the byte that tells their
    children apart.  Equal strings share a leaf."""

    def __init__(self, length: int):
        self.length, self.root = length, None

    def insert(self, string: bytes, value) -> None:
        """Adds `value` to the leaf of `string`, which has the trie's length."""
        if self.root is None:
            self.root = (string, [value])
            return
        node = self.root
        while isinstance(node, list):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        differing = int.from_bytes(string) ^ int.from_bytes(node[0])
        if not differing:
            node[1].append(value)
            return
        depth = self.length - (differing.bit_length() + 7) // 8
        above, node_here = None, self.root
        while isinstance(node_here, list) and node_here[0] < depth:
            above, node_here = node_here, node_here[1][string[node_here[0]]]
        leaf = (string, [value])
        if isinstance(node_here, list) and node_here[0] == depth:
            node_here[1][string[depth]] = leaf
            return
        split = [depth, {string[depth]: leaf, node[0][depth]: node_here}]
        if above is None:
            self.root = split
        else:
            above[1][string[above[0]]] = split

    def leaves(self):
        """`string, values` of all leaves in the order of their strings."""
        todo = [self.root] if self.root is not None else []
        while todo:
            node = todo.pop()
            if isinstance(node, list):
                todo += [child for _, child in sorted(node[1].items(), reverse=True)]
            else:
                yield node


def smallest_owner(text: bytes, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each start, the smallest owner among the starts of the same `length` bytes.

    All strings must end inside `text`, and `length` must cover the shallow keys."""
    smallest = owners.copy()
    if not len(starts):
        return smallest
    words = words_at(np.frombuffer(text, np.uint8))
    order = shallow_sort(words, starts)
    index = np.empty(len(words), np.int64)
    index[starts] = np.arange(len(starts))
    index = index[order]
    differs = np.zeros(len(order), bool)
    differs[0] = True
    for d in range(SHALLOW_WORDS):
        keys = words[order + 8 * d]
        differs[1:] |= keys[1:] != keys[:-1]
    first = np.flatnonzero(differs)
    last = np.append(first[1:], len(order))
    owner = owners[index]
    several = np.minimum.reduceat(owner, first) < np.maximum.reduceat(owner, first)
    changed, values = [], []
    for low, high in zip(first[several].tolist(), last[several].tolist()):
        trie = BlindTrie(length)
        for start, value in zip(order[low:high].tolist(), zip(owner[low:high].tolist(), index[low:high].tolist())):
            trie.insert(text[start:start + length], value)
        for _, same in trie.leaves():
            if len(same) > 1:
                least = min(same)[0]
                changed += [i for _, i in same]
                values += [least] * len(same)
    smallest[changed] = values
    return smallest
