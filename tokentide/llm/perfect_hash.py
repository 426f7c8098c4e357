"""A minimal perfect hash table built with the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """A static mapping with exactly one slot per key, so a lookup takes at most two hashes and one comparison.

    The first hash selects a bucket. A multi-key bucket stores the seed of a second hash that maps its
    keys to distinct free slots. A single-key bucket stores the bitwise complement of its slot index.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        size = len(entries)
        buckets = [[] for _ in range(size)]
        for key in entries:
            buckets[xxh3_64_intdigest(key) % size].append(key)
        self._displacements = [0] * size
        self.keys: list[bytes | None] = [None] * size
        free_slots = (slot for slot in range(size) if self.keys[slot] is None)
        for bucket_index, bucket in sorted(
            enumerate(buckets), key=lambda item: -len(item[1])
        ):
            if len(bucket) > 1:
                self._displacements[bucket_index] = self._place(bucket)
            elif bucket:
                slot = next(free_slots)
                self._displacements[bucket_index], self.keys[slot] = ~slot, bucket[0]
        self._values = [entries[key] for key in self.keys]

    def _place(self, bucket: list[bytes]) -> int:
        for seed in count(1):
            slots = {
                xxh3_64_intdigest(key, seed) % len(self.keys): key for key in bucket
            }
            if len(slots) == len(bucket) and all(
                self.keys[slot] is None for slot in slots
            ):
                for slot, key in slots.items():
                    self.keys[slot] = key
                return seed

    def get(self, key: bytes) -> int | None:
        size = len(self.keys)
        displacement = self._displacements[xxh3_64_intdigest(key) % size]
        slot = (
            ~displacement
            if displacement < 0
            else xxh3_64_intdigest(key, displacement) % size
        )
        return self._values[slot] if self.keys[slot] == key else None
