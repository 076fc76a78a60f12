"""Compressed blocks of token ids: a range coder driven by mixed order-0, order-1 and order-2 predictions.

A frame holds up to 1024 blocks of equal length and the frequencies of its ids. Each block starts from
these with an otherwise empty model, has its own checksum and can be decoded alone. The blocks of a
frame are coded in step, one id of each at a time, so every step is a few array operations over all of
them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

MAGIC = 0x31444954
MAX_BLOCKS = 1024
HEADER = 6  # magic, ids, ids per block, blocks, size of the alphabet, bytes of its frequencies

_TOTAL_BITS = 22   # probabilities are parts of 2 ** 22
_ORDER0_BITS = 17  # order-0 frequencies add up to 2 ** 17
_SLOT_BITS = 11    # slots of a block for the id that last followed an id, and as many for pairs
_STEPS = 64        # steps that are predicted together when all ids are known
_LAST_SLOT = np.uint32((1 << _SLOT_BITS) - 1)
_FACTORS, _SHIFTS = np.array([[40503], [2654435]], np.uint32), np.array([[5], [3]], np.uint32)
_U = np.uint64


def _frequencies(ids: np.ndarray, alphabet: int) -> np.ndarray:
    """Shares of 2 ** 17 in proportion to the counts, at least one for every id of the alphabet."""
    share = np.bincount(ids, minlength=alphabet) * ((1 << _ORDER0_BITS) - alphabet) // len(ids) + 1
    share[0] += (1 << _ORDER0_BITS) - share.sum()
    return share


def _slots(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Slots of a block for what follows the id ``last``, and for what follows ``before`` and ``last``."""
    hashed = np.multiply(last, _FACTORS, dtype=np.uint32)  # only low bits count, so products may overflow
    hashed[1] += np.multiply(before, _FACTORS[0], dtype=np.uint32)
    hashed >>= _SHIFTS
    hashed &= _LAST_SLOT
    return hashed


class _Model:
    """The mixed prediction of the next id in each block.

    Orders 1 and 2 each expect the id that followed the same context last; order 0 has the frame's
    frequencies. The weights follow how often orders 1 and 2 were right in the block so far.

    Arrays end in an axis of blocks. Those of both orders have an axis of length 2 before it. What
    depends on single steps only also takes many steps at once, on a first axis."""

    def __init__(self, blocks: int, frequencies: np.ndarray):
        self.share = frequencies.astype(np.int32)
        self.end = np.cumsum(self.share, dtype=np.int32)
        self.begin = self.end - self.share
        self.right = np.full((2, blocks), 1 << 12, np.int32)  # parts of 2 ** 16

    @staticmethod
    def weights(right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights of orders 0 (of 32), 1 and 2."""
        right1, right2 = right[..., 0, :], right[..., 1, :]
        weight0 = np.maximum(31 - (right1 + right2 >> 12), 1)
        rest = 32 - weight0 << _ORDER0_BITS
        less = rest >> 2
        weight2 = np.where(right2 < right1, less, rest - less)
        return weight0, rest - weight2, weight2

    def interval(self, ids: np.ndarray, expected: np.ndarray, hits: np.ndarray, weights: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id in the mixed distribution."""
        weight0, weight1, weight2 = weights
        lower = expected < ids[..., None, :]
        start = weight0 * self.begin.take(ids, mode="clip") + weight1 * lower[..., 0, :] + weight2 * lower[..., 1, :]
        width = weight0 * self.share.take(ids, mode="clip") + weight1 * hits[..., 0, :] + weight2 * hits[..., 1, :]
        return start.astype(_U), width.astype(_U)

    def intervals(self, ids: np.ndarray, expected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of known ids, a row for each step."""
        hits = expected == ids[:, None]
        right, goal = np.empty(hits.shape, np.int32), hits * np.int32(65535)
        for out, own in zip(right, goal):
            out[:] = self.right
            own -= out
            own >>= 5
            self.right += own
        return self.interval(ids, expected, hits, self.weights(right))

    def find(self, target: np.ndarray, expected: np.ndarray, weights: tuple[np.ndarray, ...]) -> np.ndarray:
        """The share of order 0 whose interval holds ``target``, in each block."""
        weight0, weight1, weight2 = weights
        end1, end2 = self.end.take(expected, mode="clip") * weight0 - np.int32(1)
        near_weight = np.where(end1 > end2, weight2, weight1)
        # Take out the extra width of each expected id that lies before the target, or ends behind it.
        for end, extra in ((np.minimum(end1, end2), near_weight), (np.maximum(end1, end2), weight1 + weight2 - near_weight)):
            target = np.minimum(target, np.maximum(target - extra, end))
        return target // weight0


def _followers(table: np.ndarray) -> np.ndarray:
    """For steps, orders and blocks: the id that followed the same context last, where a row of ``table`` is a block."""
    expected = np.zeros((2, *table.shape), np.uint16)
    before = np.zeros(table.shape[1] + 1, np.uint16)
    for b, ids in enumerate(table):
        before[2:] = ids[:-1]
        for out, slots in zip(expected[:, b], _slots(before[1:], before[:-1]).astype(np.uint16)):
            at = slots.argsort(kind="stable")
            slots = slots.take(at)
            out[at[1:]] = ids.take(at[:-1]) * (slots[1:] == slots[:-1])
    return np.ascontiguousarray(expected.transpose(2, 0, 1))


def encode_ids(ids: np.ndarray) -> bytes:
    """One frame with all of ``ids`` (each below 65,536), in their order."""
    n = len(ids)
    per_block = max(1024, -(-n // MAX_BLOCKS))
    blocks = -(-n // per_block)
    alphabet = int(ids.max()) + 1 if n else 0
    if alphabet > 1 << 16:
        raise ValueError("token ids must be below 65,536")
    if not n:
        return np.array([MAGIC, 0, 0, 0, 0, 0], "<u4").tobytes()
    frequencies = _frequencies(ids, alphabet)
    stored = zlib.compress(frequencies.astype("<u4").tobytes())
    header = np.array([MAGIC, n, per_block, blocks, alphabet, len(stored)], "<u4")
    # The last block is filled up with zeros; the checksums cover only the ids that were given.
    table = np.zeros((blocks, per_block), np.uint16)
    table.reshape(-1)[:n] = ids
    columns, expected = np.ascontiguousarray(table.T), _followers(table)
    sums = [zlib.crc32(np.asarray(ids[i:i + per_block], "<u4").tobytes()) for i in range(0, n, per_block)]
    model = _Model(blocks, frequencies)
    low, width = np.zeros(blocks, _U), np.full(blocks, 2**64 - 1, _U)
    # A block gives out at most one word in a step, and two at its end. A carry runs into what it gave out before.
    words = np.zeros((per_block + 2, blocks), np.uint32)
    given, carries = np.ones(words.shape, bool), np.zeros(words.shape, bool)
    word, half, total = _U(32), _U(1 << 32), _U(_TOTAL_BITS)
    for first in range(0, per_block, _STEPS):
        steps = slice(first, min(first + _STEPS, per_block))
        intervals = model.intervals(columns[steps], expected[steps])
        for start, part, out, full, carry in zip(*intervals, words[steps], given[steps], carries[steps]):
            width >>= total
            start *= width
            low += start
            np.less(low, start, out=carry)
            width *= part
            np.less(width, half, out=full)
            out[:] = low >> word
            at = full.nonzero()[0]
            low[at] <<= word
            width[at] <<= word
    words[per_block], words[per_block + 1] = low >> word, low & (half - _U(1))
    data = words.T[given.T].astype(_U)
    over = np.searchsorted(np.flatnonzero(given.T), np.flatnonzero(carries.T)) - 1
    while len(over):
        np.add.at(data, over, _U(1))
        over = over[data[over] >= half]
        data[over] -= half
        over -= 1
    size = given.sum(axis=0)
    return b"".join([header.tobytes(), stored + bytes(-len(stored) % 4), np.array(sums, "<u4").tobytes(), size.astype("<u4").tobytes(),
                     data.astype("<u4").tobytes()])


def decode_ids(frame: bytes) -> np.ndarray:
    """The ids of a frame; raises ValueError if it is damaged."""
    words = np.frombuffer(frame, "<u4")
    if len(words) < HEADER or words[0] != MAGIC:
        raise ValueError("not a frame of token ids")
    n, per_block, blocks, _, n_stored = (int(x) for x in words[1:HEADER])
    if not n:
        return np.empty(0, np.uint32)
    frequencies = np.frombuffer(zlib.decompress(words[HEADER:].tobytes()[:n_stored]), "<u4").astype(np.int64)
    words = words[HEADER + -(-n_stored // 4):]
    sums, size = words[:blocks], words[blocks:2 * blocks].astype(np.int64)
    data = np.concatenate([words[2 * blocks:], np.zeros(2, "<u4")])
    at = np.cumsum(size) - size
    if len(data) != size.sum() + 2:
        raise ValueError("a frame of token ids is cut short")
    model = _Model(blocks, frequencies)
    id_at = np.repeat(np.arange(len(frequencies), dtype=np.uint16), frequencies)
    word, half, total = _U(32), _U(1 << 32), _U(_TOTAL_BITS)
    value, width = data[at].astype(_U) << word | data[at + 1], np.full(blocks, 2**64 - 1, _U)
    at += 2
    top = _U((1 << _TOTAL_BITS) - 1)
    # Some room between the blocks' slots keeps equal slots from sharing the same few lines of the processor's cache.
    room = (1 << _SLOT_BITS) + 32
    row = np.arange(2 * blocks).reshape(2, blocks) * room
    after = np.full(2 * blocks * room, 0, np.uint16)
    columns = np.zeros((per_block + 2, blocks), np.uint16)  # two zeros stand before each block
    for before, last, ids in zip(columns, columns[1:], columns[2:]):
        slots = row + _slots(last, before)
        expected = after.take(slots, mode="clip")
        weights = model.weights(model.right)
        width >>= total
        target = np.minimum(value // width, top).astype(np.int32)
        id_at.take(model.find(target, expected, weights), out=ids, mode="clip")
        hits = expected == ids
        start, part = model.interval(ids, expected, hits, weights)
        value -= width * start
        width *= part
        more = (width < half).nonzero()[0]
        value[more] = value[more] << word | data.take(at[more], mode="clip")
        width[more] <<= word
        at[more] += 1
        after[slots.reshape(-1)] = np.concatenate([ids, ids])
        model.right += hits * np.int32(65535) - model.right >> 5
    ids = columns[2:].T.reshape(-1)[:n].astype("<u4")
    for b, own in enumerate(range(0, n, per_block)):
        if zlib.crc32(ids[own:own + per_block].tobytes()) != sums[b]:
            raise ValueError(f"block {b} of a frame of token ids fails its checksum")
    return ids


def frames_of(documents: Iterator[bytes], target: int) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Ids and document lengths of whole documents, gathered until a frame has ``target`` ids."""
    held, lengths, n = [], [], 0
    for ids in documents:
        held.append(ids)
        lengths.append(len(ids) // 4)
        n += lengths[-1]
        if n >= target:
            yield np.frombuffer(b"".join(held), "<u4"), lengths
            held, lengths, n = [], [], 0
    if held:
        yield np.frombuffer(b"".join(held), "<u4"), lengths
