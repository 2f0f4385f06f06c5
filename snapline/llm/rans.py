"""Range asymmetric numeral coding of token ids with shared, static frequencies.

A block codes its ids in interleaved lanes, so each step handles one id per
lane at once.  Decoder states are kept at regular steps: decoding can start at
any of these checkpoints, and blocks do not depend on each other.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

PRECISION = 20  # frequencies add up to 2 ** PRECISION
LOW = np.uint64(1 << 31)  # states stay at or above this between steps
CHECKPOINT_STEPS = 256
MOST_LANES = 1024
_WORD, _BITS, _MASK = np.uint64(32), np.uint64(PRECISION), np.uint64((1 << PRECISION) - 1)


class Frequencies:
    """Scaled frequencies of ids 0 to n - 1 that every block of a file set shares."""

    def __init__(self, counts: np.ndarray):
        """Each id that occurs keeps a share of at least 1; ids with count 0 cannot be coded."""
        counts = np.asarray(counts, np.float64)
        seen = np.flatnonzero(counts)
        total, room = counts.sum(), (1 << PRECISION) - len(seen)
        if room < 0:
            raise ValueError("more distinct ids than the coder's precision allows")
        freq = np.zeros(len(counts), np.int64)
        if len(seen):
            freq[seen] = 1 + np.floor(counts[seen] / total * room).astype(np.int64)
            freq[seen[np.argmax(counts[seen])]] += (1 << PRECISION) - freq.sum()
        self.freq = freq.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
        self.owner = np.repeat(np.arange(len(counts), dtype=np.int32), freq)


@dataclass
class Block:
    """Coded ids: decoder states and word offsets at each checkpoint, and a checksum of the ids."""

    n: int
    lanes: int
    states: np.ndarray  # (checkpoints, lanes)
    offsets: np.ndarray
    words: np.ndarray
    crc32: int


def encode_block(ids: np.ndarray, table: Frequencies) -> Block:
    """Code ``ids``; the inverse of :func:`decode_block`."""
    ids = np.ascontiguousarray(ids, np.int32)
    n = len(ids)
    lanes = int(np.clip(n // CHECKPOINT_STEPS, 1, MOST_LANES))
    steps = -(-n // lanes)
    if n and not table.freq[ids].all():
        raise ValueError("an id has no frequency")
    padded = np.full(steps * lanes, ids[0] if n else 0, np.int32)
    padded[:n] = ids
    grid = padded.reshape(steps, lanes)
    x = np.full(lanes, LOW, np.uint64)
    out, states = [], []
    for t in range(steps - 1, -1, -1):
        f = table.freq[grid[t]]
        full = x >> np.uint64(63 - PRECISION) >= f
        out.append((x[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        q = x // f
        x = (q << _BITS) + (x - q * f) + table.start[grid[t]]
        if t % CHECKPOINT_STEPS == 0:
            states.append(x)
    sizes = np.array([len(w) for w in reversed(out)], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])[:steps:CHECKPOINT_STEPS] if steps else np.zeros(0, np.int64)
    return Block(n, lanes, np.array(states[::-1], np.uint64).reshape(-1, lanes), offsets.astype(np.int64),
                 np.concatenate(out[::-1]) if out else np.zeros(0, np.uint32), zlib.crc32(ids.astype("<u4").tobytes()))


def decode_block(block: Block, table: Frequencies, checkpoint: int = 0) -> np.ndarray:
    """The block's ids from a checkpoint on; a whole block is compared with its checksum."""
    steps = -(-block.n // block.lanes)
    first = checkpoint * CHECKPOINT_STEPS
    out = np.empty((max(0, steps - first), block.lanes), np.int32)
    if len(out):
        x, at = block.states[checkpoint].copy(), int(block.offsets[checkpoint])
        for t in range(len(out)):
            slot = x & _MASK
            ids = out[t] = table.owner[slot]
            x = table.freq[ids] * (x >> _BITS) + slot - table.start[ids]
            low = np.flatnonzero(x < LOW)
            x[low] = x[low] << _WORD | block.words[at:at + len(low)]
            at += len(low)
    ids = out.reshape(-1)[:max(0, block.n - first * block.lanes)]
    if checkpoint == 0 and zlib.crc32(ids.astype("<u4").tobytes()) != block.crc32:
        raise ValueError("a block of token ids does not match its checksum")
    return ids
