"""Compression of token ids by context mixing and range coding.

Ids are cut into blocks that are coded on their own: each starts from the
same state, so a damaged block spoils no other. For every id, the two ids
before it (order 2) and the one before it (order 1) each predict the id that
followed them last; adaptive hit rates, by how reliable both predictions have
been, share out the coding interval between them and order 0: how often ids of
each size class came up in this block where both predictions failed. Which id of
its class it is takes plain bits, kept apart. The blocks of a segment are coded side
by side as numpy rows, one id of every block at a time.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 512

#: Bits of a written word. The coding interval has up to two words, so that doubles hold
#: it exactly and can divide it; once it is smaller than one, the upper word is written.
_WORD = 24
_MASK = (1 << _WORD) - 1
_RATE = 16           # bits of the predictions' shares of the interval
_COUNTS = 14         # bits of the order-0 shares
_FLOOR = 4           # of 2**_COUNTS: the least share of a class
_COUNT = 256         # what an id adds to the count of its class
_PRIOR = 16          # ids that the starting shares of the classes count as
_PERIOD = 32         # order-0 shares follow the counts after so many ids
_SLOTS = 7           # bits of the order-1 and order-2 tables of a block
_LEAST, _MOST = 64, 61440  # of 2**_RATE: what a prediction may take of the interval
_ID = np.uint32(0xFFFFFF)
_STEP, _TRUSTED = np.uint32(1 << 24), np.uint32(3 << 24)
_MAGIC = b"IDS3"
_GROUP = 64          # blocks whose plain bits are put together at a time, which the processor's cache holds
_TWO = int(np.array([2.0]).view(np.int64)[0] >> 51)


class Damaged(ValueError):
    """Some ``blocks`` do not match their checksums; ``ids`` holds all ids as read,
    which are right in every other block of ``BLOCK_IDS``."""

    def __init__(self, message: str, blocks: list[int] = (), ids: np.ndarray | None = None):
        super().__init__(message)
        self.blocks, self.ids = blocks, ids


def _classes(ids: np.ndarray) -> np.ndarray:
    """Size class of each id: two for every doubling. Class c has 2**(c // 2) ids."""
    return ((ids + 2.0).view(np.int64) >> 51) - _TWO


class _ClassShares:
    """Order 0: each block's shares of the classes, as they add up (a row for each class)."""

    def __init__(self, blocks: int, classes: int):
        c = np.arange(classes + 1)
        first = ((2 + c % 2) << (c // 2)) - 2  # the least id of each class
        start = np.log(first + 64.0) - np.log(64.0)  # frequent ids tend to be low ones
        start = np.diff(np.floor(start / start[-1] * _COUNT * _PRIOR))
        self.blocks, self.classes, self.block, self.ids = blocks, classes, np.arange(blocks), 0
        self.counts = np.repeat(start.astype(np.float32)[:, None], blocks, axis=1)
        self.floor = np.float32(_FLOOR) * c[1:, None].astype(np.float32)
        self.upto = np.zeros((classes + 1, blocks), np.int16)
        self.below = np.empty((classes - 1, blocks), bool)
        self.total = np.empty_like(self.counts)
        self._share()

    def _share(self) -> None:
        total = self.total
        total[0] = self.counts[0]
        for k in range(1, self.classes):
            np.add(total[k - 1], self.counts[k], out=total[k])
        total *= np.float32((1 << _COUNTS) - _FLOOR * self.classes) / total[-1]
        total += self.floor
        self.upto[1:] = total
        self.upto[-1] = 1 << _COUNTS

    def bounds(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each block's class begins, and its share."""
        self.at = classes * self.blocks + self.block
        begin = self.upto.take(self.at)
        return begin, self.upto.take(self.at + self.blocks) - begin

    def find(self, share: np.ndarray) -> np.ndarray:
        np.less_equal(self.upto[1:-1], share.astype(np.int16), out=self.below)
        return np.add.reduce(self.below.view(np.uint8), axis=0, dtype=np.uint8).astype(np.int64)

    def learn(self, failed: np.ndarray) -> None:
        """Count the classes last asked for in blocks where the predictions ``failed``."""
        counts = self.counts.reshape(-1)
        counts[self.at] = counts.take(self.at) + failed * np.float32(_COUNT)
        self.ids += 1
        if self.ids % _PERIOD == 0:
            self._share()


class _Predictions:
    """What the contexts of each block predict, order 2 and order 1, and how far to trust them."""

    def __init__(self, blocks: int):
        self.first_slot = np.arange(2 * blocks).reshape(2, -1) << _SLOTS
        self.first_state = np.arange(blocks) * 16
        self.table = np.zeros(2 * blocks << _SLOTS, np.uint32)
        self.rates = np.full(blocks * 16, 16384 << _RATE | 16384, np.uint32)
        self.last = self.before = np.zeros(blocks, np.uint32)
        self.hash = np.empty((2, blocks), np.uint32)
        self.rate = np.empty((2, blocks), np.int32)

    def intervals(self, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the order-2 and the order-1 prediction's parts of the interval end."""
        two, one = self.hash
        np.multiply(self.last, np.uint32(0x9E3779B1), out=one)
        np.bitwise_xor(one, self.before, out=two)
        two *= np.uint32(0x85EBCA6B)
        self.slots = self.first_slot + (self.hash >> np.uint32(32 - _SLOTS))
        self.found = self.table.take(self.slots)
        self.ids = self.found & _ID
        trust = self.found >> np.uint32(24)
        self.state = self.first_state + (trust[0] * np.uint32(4) + trust[1])
        rates = self.rates.take(self.state)
        self.rate[0], self.rate[1] = rates & np.uint32(0xFFFF), rates >> np.uint32(_RATE)
        first, second = self.rate.astype(np.int64)
        second *= (1 << _RATE) - first
        second >>= _RATE
        second *= self.ids[0] != self.ids[1]
        part = size >> _RATE
        first *= part
        second *= part
        second += first
        return first, second

    def learn(self, ids: np.ndarray) -> None:
        hits = self.ids == ids
        change = np.where(hits, np.int32(_MOST), np.int32(_LEAST))
        change -= self.rate
        change >>= 5
        change[1] *= ~hits[0]
        self.rate += change
        self.rates[self.state] = self.rate[0] | self.rate[1] << _RATE
        found = self.found
        self.table[self.slots] = np.where(hits, np.minimum(found + _STEP, self.ids | _TRUSTED),
                                          np.where(found >= _STEP, found - _STEP, ids))
        self.before, self.last = self.last, ids


def encode_ids(ids: np.ndarray) -> bytes:
    """One segment: a checksummed block for every BLOCK_IDS ids."""
    ids = np.asarray(ids, np.uint32)
    if not len(ids):
        return _MAGIC + struct.pack("<IIII", 0, 0, 0, 0)
    steps = min(BLOCK_IDS, len(ids))
    blocks = -(-len(ids) // steps)
    rows = np.full(blocks * steps, ids[-1], np.uint32)
    rows[:len(ids)] = ids
    rows = rows.reshape(blocks, steps)
    kinds = int(_classes(ids.max(keepdims=True))[0]) + 1
    zero, bits = _ClassShares(blocks, kinds), np.zeros((steps, blocks), np.int8)
    out, size_out = np.zeros((blocks, steps + 2), np.uint32), np.zeros(blocks, np.int64)
    low, size = np.zeros(blocks, np.int64), np.full(blocks, (1 << 2 * _WORD) - 1)
    contexts = _Predictions(blocks)
    for t, now in enumerate(rows.T.copy()):
        at = _classes(now)
        first, both = contexts.intervals(size)
        part = (size - both) >> _COUNTS
        begin, share = zero.bounds(at)
        hit = now == contexts.ids
        failed = ~(hit[0] | hit[1])
        bits[t] = (at >> 1) * failed
        low += np.where(failed, both + part * begin, np.where(hit[0], 0, first))
        size = np.where(failed, part * share, np.where(hit[0], first, both - first))
        done = np.flatnonzero(size < 1 << _WORD)
        settled = low[done]
        out[done, size_out[done]] = settled >> _WORD  # one bit more than a word: what it carries over
        size_out[done] += 1
        low[done] = (settled & _MASK) << _WORD
        size[done] <<= _WORD
        contexts.learn(now)
        zero.learn(failed)
    block = np.arange(blocks)
    out[block, size_out], out[block, size_out + 1] = low >> _WORD, low & _MASK
    size_out += 2
    while (over := out >> np.uint32(_WORD)).any():
        out &= np.uint32(_MASK)
        out[:, :-1] += over[:, 1:]
    checks = np.array([zlib.crc32(r) for r in rows.astype("<u4", copy=False)], "<u4")
    rest, rest_out = map(np.concatenate, zip(*(
        _plain_bits(rows[k:k + _GROUP], bits[:, k:k + _GROUP].T.astype(np.int64)) for k in range(0, blocks, _GROUP)), strict=True))
    words = out[np.arange(steps + 2) < size_out[:, None]].astype("<u4", copy=False)
    return b"".join([_MAGIC, struct.pack("<IIII", len(ids), steps, blocks, kinds),
                     size_out.astype("<u4").tobytes(), rest_out.astype("<u4").tobytes(), checks.tobytes(),
                     rest.tobytes(), words.view(np.uint8).reshape(-1, 4)[:, :3].tobytes()])


def _plain_bits(rows: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest ``bits`` of each id's place in its class, block after block, in whole
    words for each; and the number of words of each block."""
    ends = bits.cumsum(1)
    words = -(-ends[:, -1] // 32)
    at = (ends - bits + 32 * (words.cumsum() - words)[:, None]).ravel()
    value = ((rows.astype(np.int64) + 2) & ((1 << bits) - 1)).ravel() << (at & 31)
    size = int(words.sum()) + 2
    # No two values share a bit, so sums stay below 2**32 and are exact.
    low = np.bincount(at >> 5, value & 0xFFFFFFFF, size) + np.bincount((at >> 5) + 1, value >> 32, size)
    return low[:size - 2].astype("<u4"), words


def decode_ids(data: bytes) -> np.ndarray:
    """The ids of a segment. Raises ``Damaged`` if a block fails its checksum."""
    if data[:4] != _MAGIC:
        raise Damaged("not a segment of token ids")
    n, steps, blocks, kinds = struct.unpack_from("<IIII", data, 4)
    if not n:
        return np.zeros(0, np.uint32)
    zero = _ClassShares(blocks, kinds)
    sizes, rest_sizes, checks = np.frombuffer(data, "<u4", 3 * blocks, 20).reshape(3, -1)
    # A damaged block may ask for more words than there are; its checksum tells.
    spare, n_rest = steps + 2, int(rest_sizes.sum())
    rest = np.zeros(n_rest + spare, np.int64)
    rest[:n_rest] = np.frombuffer(data, "<u4", n_rest, 20 + 12 * blocks)
    rest[:-1] |= rest[1:] << 32  # 64 bits from each word on
    words = np.zeros((int(sizes.sum()) + spare, 4), np.uint8)
    words[:-spare, :3] = np.frombuffer(data, np.uint8, offset=20 + 12 * blocks + 4 * n_rest).reshape(-1, 3)
    words = words.view("<u4").ravel().astype(np.int64)
    at = sizes.cumsum(dtype=np.int64) - sizes
    code = words[at] << _WORD | words[at + 1]  # less where the interval begins
    at += 2
    bit = 32 * (rest_sizes.cumsum(dtype=np.int64) - rest_sizes)
    size = np.full(blocks, (1 << 2 * _WORD) - 1)
    contexts = _Predictions(blocks)
    rows = np.zeros((steps, blocks), np.uint32)
    for t in range(steps):
        first, both = contexts.intervals(size)
        part = (size - both) >> _COUNTS
        found = zero.find(((code - both) / part).astype(np.int64))
        begin, share = zero.bounds(found)
        width = found >> 1
        place = (rest.take(bit >> 5) >> (bit & 31)) & ((1 << width) - 1)
        now = (((2 + (found & 1)) << width) + place - 2).astype(np.uint32)
        failed, hit = code >= both, code < first
        bit += width * failed
        now = rows[t] = np.where(failed, now, np.where(hit, contexts.ids[0], contexts.ids[1]))
        code -= np.where(failed, both + part * begin, np.where(hit, 0, first))
        size = np.where(failed, part * share, np.where(hit, first, both - first))
        done = np.flatnonzero(size < 1 << _WORD)
        code[done] = code[done] << _WORD | words[at[done]]
        at[done] += 1
        size[done] <<= _WORD
        contexts.learn(now)
        zero.learn(failed)
    rows = np.ascontiguousarray(rows.T)
    bad = [k for k, row in enumerate(rows.astype("<u4", copy=False)) if zlib.crc32(row) != checks[k]]
    ids = rows.reshape(-1)[:n]
    if bad:
        raise Damaged(f"blocks {bad} of {blocks} fail their checksums", bad, ids)
    return ids
