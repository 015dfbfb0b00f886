"""A cuckoo filter: an approximate set of 64-bit hashes that supports deletion (Fan et al. 2014)."""

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_LOAD_FACTOR = 0.9
_MAX_KICKS = 500


class CuckooFilter:
    """Stores each key as a 16-bit fingerprint in one of two buckets; zero marks an empty slot.

    There are no false negatives. The false positive rate is about 1 in 10,000.
    """

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets
        self._mask = len(buckets) - 1

    @classmethod
    def with_room_for(cls, n_keys: int) -> "CuckooFilter":
        n_buckets = 1 << int(n_keys / _MAX_LOAD_FACTOR / _SLOTS_PER_BUCKET).bit_length()
        return cls(np.zeros((n_buckets, _SLOTS_PER_BUCKET), "<u2"))

    @classmethod
    def from_bytes(cls, data: bytes, n_buckets: int) -> "CuckooFilter":
        return cls(np.frombuffer(data, "<u2").reshape(n_buckets, -1).copy())

    @property
    def room(self) -> int:
        """The number of keys that can be added before reaching the maximum load factor."""
        return int(len(self.buckets) * _SLOTS_PER_BUCKET * _MAX_LOAD_FACTOR) - int(
            np.count_nonzero(self.buckets)
        )

    def _other(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) & self._mask

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint, primary bucket and alternate bucket of each key."""
        fingerprints = np.maximum(keys >> 48 & 0xFFFF, 1)
        primary = keys & self._mask
        return fingerprints, primary, self._other(primary, fingerprints)

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        slots = self.buckets[bucket].tolist()
        if old in slots:
            self.buckets[bucket, slots.index(old)] = new
        return old in slots

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, primary, alternate = self._places(keys)
        targets = fingerprints[:, None]
        return (
            (self.buckets[primary] == targets) | (self.buckets[alternate] == targets)
        ).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        for fingerprint, primary, alternate in zip(
            *(array.tolist() for array in self._places(keys))
        ):
            if not (
                self._swap(primary, 0, fingerprint)
                or self._swap(alternate, 0, fingerprint)
            ):
                self._push_in(primary, fingerprint)

    def _push_in(self, bucket: int, fingerprint: int) -> None:
        """Insert by cuckoo eviction, adding a slot to every bucket if no empty slot is found."""
        slots = np.random.default_rng(fingerprint).integers(
            self.buckets.shape[1], size=_MAX_KICKS
        )
        for slot in slots:
            evicted = int(self.buckets[bucket, slot])
            self.buckets[bucket, slot] = fingerprint
            bucket = self._other(bucket, evicted)
            fingerprint = evicted
            if self._swap(bucket, 0, fingerprint):
                return
        self.buckets = np.pad(self.buckets, ((0, 0), (0, 1)))
        self.buckets[bucket, -1] = fingerprint

    def remove(self, keys: np.ndarray) -> None:
        """Remove previously added keys. Removing any other key can cause false negatives."""
        for fingerprint, primary, alternate in zip(
            *(array.tolist() for array in self._places(keys))
        ):
            if not (
                self._swap(primary, fingerprint, 0)
                or self._swap(alternate, fingerprint, 0)
            ):
                raise KeyError("Only a key that was added can be removed")
