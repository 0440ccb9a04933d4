"""SuperMinHash signatures of many hash sets at once.

Every element ranks the slots of the signature by a permutation of its own;
the slot at rank j gets the value j plus a random fraction, and each slot
keeps its smallest value. Slots of one element thus never share a rank, which
lowers the variance of the similarity estimate against independent hashes.
Once every slot of a set holds a value, later ranks are larger than all of
them and the set is done, so long sets stop after two or three ranks.

The permutation is ``rank -> (a * rank + b) mod SLOTS`` with ``SLOTS`` prime:
any two slots of an element then have every pair of different ranks equally
often, which is all that the estimate's variance depends on.
"""

from __future__ import annotations

import numpy as np

from tachyard.llm.shingles import mix

SLOTS = 131
_EMPTY = np.uint64(2**64 - 1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` 64-bit values per set; an empty set keeps the
    largest value in every slot."""
    out = np.full((len(sets), SLOTS), _EMPTY, np.uint64)
    if not sets:
        return out
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    items = np.concatenate(sets)
    step = (items >> np.uint64(32)) % np.uint64(SLOTS - 1) + np.uint64(1)
    slot = (items & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)
    flat = out.reshape(-1)
    for rank in range(SLOTS):
        value = mix(items + np.uint64((rank + 1) * 0xD1342543DE82EF95 % 2**64)) >> np.uint64(8)
        np.minimum.at(flat, owner * SLOTS + slot.astype(np.int64), value | np.uint64(rank << 56))
        open_sets = (out == _EMPTY).any(axis=1)
        left = open_sets[owner]
        if not left.any():
            break
        if not left.all():
            items, owner, step, slot = items[left], owner[left], step[left], slot[left]
        slot = (slot + step) % np.uint64(SLOTS)
    return out
