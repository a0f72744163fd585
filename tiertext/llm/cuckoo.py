"""A cuckoo filter that keeps the content behind each of its fingerprints.

A key has two buckets of four slots.  A slot holds a 16-bit fingerprint, and the
entry with the whole key lies at the same place in a second list.  So a lookup
reads fingerprints only, and a hit is verified against the entries of its bucket.
When no slot is left, the filter doubles and is filled again from the entries.
"""

from __future__ import annotations

from array import array

SLOTS = 4
MOST_KICKS = 200


class CuckooFilter:
    """Entries, lists whose first item is a digest of 16 bytes or more, that can be found, added and removed."""

    def __init__(self, entries: list | None = None):
        self.entries = entries or [None] * (2 * SLOTS)
        if len(self.entries) % SLOTS or (n := len(self.entries) // SLOTS) & (n - 1):
            raise ValueError(f"{len(self.entries)} entries don't fill a power of two of buckets")
        self.marks = array("H", [self._mark(e[0]) if e else 0 for e in self.entries])

    @staticmethod
    def _mark(digest: bytes) -> int:
        return int.from_bytes(digest[8:10], "little") or 1

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & (len(self.entries) // SLOTS - 1)

    def _slots(self, digest: bytes) -> tuple[int, list[int]]:
        """The fingerprint of a digest and the slots of its two buckets."""
        mark = self._mark(digest)
        one = int.from_bytes(digest[:8], "little") & (len(self.entries) // SLOTS - 1)
        two = self._other(one, mark)
        return mark, [*range(one * SLOTS, one * SLOTS + SLOTS), *range(two * SLOTS, two * SLOTS + SLOTS)]

    def find(self, digest: bytes) -> list | None:
        """The entry of a digest, or None."""
        mark, slots = self._slots(digest)
        for slot in slots:
            if self.marks[slot] == mark and self.entries[slot][0] == digest:
                return self.entries[slot]
        return None

    def add(self, entry: list) -> None:
        """Add an entry whose digest isn't in the filter."""
        mark, slots = self._slots(entry[0])
        for kick in range(MOST_KICKS):
            for slot in slots:
                if not self.marks[slot]:
                    self.marks[slot], self.entries[slot] = mark, entry
                    return
            # Both buckets are full: the entry takes a slot, and the one that held it moves to its other bucket.
            slot = slots[(kick * 7 + mark) % len(slots)]
            self.marks[slot], mark = mark, self.marks[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = self._other(slot // SLOTS, mark)
            slots = list(range(bucket * SLOTS, bucket * SLOTS + SLOTS))
        self._grow([entry])

    def _grow(self, waiting: list) -> None:
        waiting += [e for e in self.entries if e]
        self.entries = [None] * (2 * len(self.entries))
        self.marks = array("H", [0] * len(self.entries))
        for entry in waiting:
            self.add(entry)

    def remove(self, digest: bytes) -> None:
        """Take out the entry of a digest, if there is one."""
        mark, slots = self._slots(digest)
        for slot in slots:
            if self.marks[slot] == mark and self.entries[slot][0] == digest:
                self.marks[slot], self.entries[slot] = 0, None
                return
