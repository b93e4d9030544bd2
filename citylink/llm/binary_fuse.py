"""Static binary-fuse filters: which of many 64-bit keys are surely not in a fixed set.

Every key has one slot in each of three neighbouring segments, and its 8-bit fingerprint is the XOR of
the three. A key of the set is always found; of other keys about one in 256 is. A filter takes nine
to eleven bits a key and can't be changed once built.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

#: Odd multipliers that mix the bits of a key.
MIXERS = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
ATTEMPTS = 100


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for mixer in MIXERS:
        h = (h ^ (h >> np.uint64(33))) * mixer
    return h ^ (h >> np.uint64(33))


@dataclass(frozen=True)
class BinaryFuse:
    seed: int
    segment: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> BinaryFuse:
        """A filter of distinct unsigned 64-bit ``keys``."""
        n = len(keys)
        segment = 1 << max(2, min(18, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
        wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
        starts = max(1, math.ceil(wanted / segment) - 2)
        for seed in range(ATTEMPTS):
            empty = cls(seed, segment, np.zeros((starts + 2) * segment, "u1"))
            places, prints = empty._places(keys)
            order = _peel(places, len(empty.slots))
            if order is not None:
                # What was peeled last is set first; keys peeled together don't touch each other's slots.
                for found, own in reversed(order):
                    a, b, c = places[:, found]
                    empty.slots[own] = 0
                    empty.slots[own] = prints[found] ^ empty.slots[a] ^ empty.slots[b] ^ empty.slots[c]
                return empty
        raise ValueError(f"no filter for {n} keys; are they distinct?")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = _mixed(keys, self.seed)
        starts = np.uint64(len(self.slots) // self.segment - 2)
        first = ((h >> np.uint64(32)) * starts >> np.uint64(32)).astype("i8") * self.segment
        inside = np.uint64(self.segment - 1)
        places = np.stack([first + i * self.segment + ((h >> np.uint64(18 * i)) & inside).astype("i8") for i in range(3)])
        return places, (_mixed(h, 1) & np.uint64(255)).astype("u1")

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        (a, b, c), prints = self._places(keys)
        return self.slots[a] ^ self.slots[b] ^ self.slots[c] == prints


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of keys that have a slot to themselves, with that slot; None if some never do."""
    n = places.shape[1]
    users = np.bincount(places.ravel(), minlength=size)
    owner = np.zeros(size, "i8")  # XOR of the keys that use a slot: the key itself where only one does
    np.bitwise_xor.at(owner, places, np.arange(n))
    order, done = [], 0
    alone = np.flatnonzero(users == 1)
    while len(alone):
        found, first = np.unique(owner[alone], return_index=True)
        order.append((found, alone[first]))
        done += len(found)
        touched = places[:, found]
        np.subtract.at(users, touched, 1)
        np.bitwise_xor.at(owner, touched, np.broadcast_to(found, touched.shape))
        alone = np.unique(touched[users[touched] == 1])
    return order if done == n else None
