"""Hashes of word shingles, a few array operations per text."""

from __future__ import annotations

import hashlib

import numpy as np

KEPT_WORDS = 1 << 17
MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(31)


class WordHashes:
    """64-bit hashes of words, kept for the words seen so far."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def of(self, text: bytes | None) -> np.ndarray:
        """Hashes of a UTF-8 text's words in order, with A-Z taken as a-z. Words end at
        the characters 9 to 13 and 32, as ``split`` has it for bytes."""
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        words = (text or b"").lower().split()
        known = self.known
        for word in set(words).difference(known):
            digest = hashlib.blake2b(word, digest_size=8).digest()
            known[word] = int.from_bytes(digest, "little")
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection that spreads neighbouring values over all 64 bits."""
    values = (values ^ (values >> SHIFT)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> SHIFT)


def shingle_hashes(table: WordHashes, text: bytes | None, words: int = 5) -> np.ndarray:
    """The hash of every run of ``words`` words, in order; of all words if there are fewer."""
    hashes = table.of(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * MIX + hashes[i:len(hashes) - width + 1 + i]
    return mixed(total)
