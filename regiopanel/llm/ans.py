"""Static range asymmetric numeral coding of token ids, many lanes at a time.

A table of symbol weights that add up to a power of two is shared by all blocks of a segment. A
block is coded on its own by ``LANES`` interleaved coders: lane i takes ids i, i + LANES, and so
on. Its payload starts with the lanes' states, followed by the 32-bit words they spill. NumPy runs
one step of every lane of every block at once.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 128
BLOCK = 1 << 15  # ids
_LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63)
_32 = np.uint64(32)


@dataclass(frozen=True)
class Table:
    """Distinct ids in ascending order and their weights, which add up to ``2**bits``."""

    symbols: np.ndarray
    weights: np.ndarray
    bits: int

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        symbols, counts = np.unique(ids, return_counts=True)
        bits = max(20, len(symbols).bit_length() + 2)
        share = (1 << bits) - len(symbols)
        weights = 1 + counts.astype(np.int64) * share // max(1, len(ids))
        if len(symbols):
            weights[np.argmax(counts)] += (1 << bits) - weights.sum()
        return cls(symbols.astype("<u4"), weights.astype("<u4"), bits)

    def to_bytes(self) -> bytes:
        steps = np.diff(self.symbols, prepend=np.uint32(0)).astype("<u4")
        return zlib.compress(steps.tobytes() + self.weights.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Table:
        steps, weights = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(np.cumsum(steps, dtype=np.uint32), weights, int(weights.sum(dtype=np.int64)).bit_length() - 1)

    def starts(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.weights, dtype=np.uint64)[:-1]]).astype(np.uint64)


def _encode_equal(ranks: np.ndarray, table: Table) -> list[bytes]:
    """Payloads of blocks of equal length; ``ranks`` is blocks x steps x lanes."""
    blocks, steps, lanes = ranks.shape
    weights, starts = table.weights.astype(np.uint64), table.starts()
    bits, room = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full((blocks, lanes), _LOW)
    words = np.empty((blocks, steps, lanes), dtype="<u4")
    spilled = np.empty((blocks, steps, lanes), dtype=bool)
    for t in range(steps - 1, -1, -1):  # last id first, so that decoding runs forwards
        w, s = weights[ranks[:, t]], starts[ranks[:, t]]
        full = state >= w << room
        words[:, t], spilled[:, t] = state & np.uint64(0xFFFFFFFF), full
        state = np.where(full, state >> _32, state)
        whole = state // w
        state = (whole << bits) + (state - whole * w) + s
    return [state[b].astype("<u8").tobytes() + words[b][spilled[b]].tobytes() for b in range(blocks)]


def _decode_equal(payloads: list[bytes], steps: int, table: Table, slots: np.ndarray) -> np.ndarray:
    blocks = len(payloads)
    weights, starts = table.weights.astype(np.uint64), table.starts()
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    state = np.stack([np.frombuffer(p, "<u8", LANES) for p in payloads]).astype(np.uint64)
    words = np.frombuffer(b"".join([p[8 * LANES:] for p in payloads]) + bytes(4), "<u4").astype(np.uint64)
    sizes = np.array([len(p) // 4 - 2 * LANES for p in payloads])
    at = (np.cumsum(sizes) - sizes)[:, None]
    ranks = np.empty((blocks, steps, LANES), dtype=np.int32)
    for t in range(steps):
        slot = state & mask
        r = ranks[:, t] = slots[slot.astype(np.int64)]
        state = weights[r] * (state >> bits) + slot - starts[r]
        empty = state < _LOW
        taken = np.cumsum(empty, axis=1)
        word = words[np.minimum(at + taken - 1, len(words) - 1)]
        state = np.where(empty, state << _32 | word, state)
        at = at + taken[:, -1:]
    return ranks.reshape(blocks, -1)


def _groups(n: int) -> list[tuple[int, int, int]]:
    """(first id, blocks, steps) of the runs of equally long blocks that hold ``n`` ids."""
    whole, rest = divmod(n, BLOCK)
    return [(0, whole, BLOCK // LANES)] * (whole > 0) + [(whole * BLOCK, 1, -(-rest // LANES))] * (rest > 0)


def encode(ids: np.ndarray) -> tuple[Table, list[dict]]:
    """A shared table and the blocks: first id's place, number of ids, checksum, payload."""
    table = Table.of(ids)
    ranks = np.searchsorted(table.symbols, ids)
    common = int(np.argmax(table.weights)) if len(ids) else 0
    blocks = []
    for first, count, steps in _groups(len(ids)):
        part = ranks[first:first + count * steps * LANES]
        padded = np.full(count * steps * LANES, common)  # fills the last step; cut off again by the number of ids
        padded[:len(part)] = part
        for payload in _encode_equal(padded.reshape(count, steps, LANES), table):
            own = ids[first:first + BLOCK]
            blocks.append({"first": first, "n_ids": len(own), "crc32": zlib.crc32(own.astype("<u4").tobytes()),
                           "payload": payload})
            first += BLOCK
    return table, blocks


def decode(table: Table, blocks: list[dict]) -> np.ndarray:
    """The ids of the given blocks, which may be any of a segment's; raises if a checksum differs."""
    slots = np.repeat(np.arange(len(table.symbols), dtype=np.int32), table.weights)
    found: list[np.ndarray] = [np.zeros(0, "<u4")] * len(blocks)
    for steps in {-(-b["n_ids"] // LANES) for b in blocks}:
        own = [i for i, b in enumerate(blocks) if -(-b["n_ids"] // LANES) == steps]
        ranks = _decode_equal([blocks[i]["payload"] for i in own], steps, table, slots)
        for i, row in zip(own, ranks, strict=True):
            found[i] = table.symbols[row[:blocks[i]["n_ids"]]].astype("<u4")
            if zlib.crc32(found[i].tobytes()) != blocks[i]["crc32"]:
                raise ValueError(f"block at id {blocks[i]['first']} is damaged")
    return np.concatenate(found) if found else np.zeros(0, "<u4")
