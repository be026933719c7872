"""Canonical length-limited Huffman codes over integer ids, by arrays."""

from __future__ import annotations

import numpy as np

#: Longest code in bits, which is also the width of the decoding table.
LONGEST = 16
#: Ids between two checkpoints; each such block can be decoded alone.
BLOCK = 512
#: Ids packed at once, in whole blocks.
PIECE = 256 * BLOCK


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The best code lengths of at most ``longest`` bits; 0 for ids that don't occur.

    Package-merge: each level pairs the items of the level below and merges the
    pairs with the ids. How many ids stand among the cheapest items of each
    level says which of them get a bit more.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit codes of {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    level, kinds = single, []
    for _ in range(longest - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([single, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        kinds.append(order < len(single))
    taken, result = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for is_single in reversed(kinds):
        ids = int(is_single[:taken].sum())
        result[:ids] += 1
        taken = 2 * (taken - ids)
    result[:taken] += 1
    lengths[used] = result
    return lengths


def canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids in code order and each id's code: by length, then by id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    share = np.left_shift(1, LONGEST - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(share) - share) >> (LONGEST - lengths[order].astype(np.int64))
    return order, codes


def packed(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bit stream of ids as 64-bit words, and the bit at which each block starts.

    Works on a piece of the ids at a time, because its arrays take many times
    the memory of the ids. A piece may start within the last word of the one before.
    """
    pieces = [ids[i : i + PIECE] for i in range(0, len(ids), PIECE)]
    words = np.zeros((sum(int(lengths[piece].sum()) for piece in pieces) >> 6) + 2, np.uint64)
    checkpoints, end = [np.zeros(0, np.uint64)], np.uint64(0)
    for piece in pieces:
        size = lengths[piece].astype(np.uint64)
        ends = end + np.cumsum(size)
        at, code, end = ends - size, codes[piece], ends[-1]
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        over = (shift + size).astype(np.int64) - 64
        first = np.where(over > 0, code >> np.maximum(over, 0).astype(np.uint64), code << np.maximum(-over, 0).astype(np.uint64))
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[starts]] |= np.bitwise_or.reduceat(first, starts)
        split = np.flatnonzero(over > 0)
        words[word[split] + 1] |= code[split] << (64 - over[split]).astype(np.uint64)
        checkpoints.append(at[::BLOCK].copy())
    return words, np.concatenate(checkpoints)


def unpacked(words: np.ndarray, checkpoints: np.ndarray, count: int, lengths: np.ndarray) -> np.ndarray:
    """The ids of a bit stream; all blocks advance together, one id at a time."""
    order, _ = canonical(lengths)
    repeat = np.left_shift(1, LONGEST - lengths[order].astype(np.int64))
    table = np.zeros(1 << LONGEST, np.int64)
    table[: repeat.sum()] = np.repeat(order, repeat)
    at, ids = checkpoints.copy(), np.zeros((BLOCK, len(checkpoints)), np.int32)
    for k in range(min(BLOCK, count)):
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        bits = words[word] << shift | np.where(shift > 0, words[np.minimum(word + 1, len(words) - 1)] >> (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        ids[k] = table[(bits >> np.uint64(64 - LONGEST)).astype(np.int64)]
        at = np.minimum(at + lengths[ids[k]], np.uint64(64 * (len(words) - 1)))
    return ids.T.ravel()[:count]
