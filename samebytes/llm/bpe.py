"""Byte-pair encoding of many strings at once, as numpy array operations.

All strings of a batch lie in one flat array of symbols. In every step each
string merges its lowest-ranked pair, wherever that pair occurs, and strings
without a mergeable pair leave the array. The merges of a trained vocabulary
only build on symbols that merges of lower rank made, so this gives the same
symbols as merging one pair at a time.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import regex

NO_RANK = np.int32(2**31 - 1)
# A text is split in pieces of about so many characters, between two words.
PIECE_CHARS = 1 << 20
# Strings whose symbols a worker keeps, before it starts afresh.
KEPT_STRINGS = 1 << 19
# Strings that are held, and so merged, at a time.
HELD_STRINGS = 1 << 17


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    the character itself where it is printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Merges:
    """The merge table of a vocabulary file, and the symbols of strings under it."""

    def __init__(self, vocabulary: dict) -> None:
        model = vocabulary["model"]
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ", 1) if isinstance(m, str) else m for m in model["merges"]]
        letters = byte_letters()
        self.first = np.array([ids[x] for x in letters], np.int64)
        self.last = np.array([ids[x + end] for x in letters], np.int64)
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], np.int64)
        made = np.array([ids[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def encode(self, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all strings one after another, and how many each string has."""
        lengths = np.array([len(s) for s in strings], np.int64)
        counts = np.zeros(len(strings), np.int64)
        if not lengths.sum():
            return np.zeros(0, np.int64), counts
        raw = np.frombuffer(b"".join(strings), np.uint8)
        symbols = self.first[raw]
        owner = np.repeat(np.arange(len(strings)), lengths)
        closing = np.append(owner[1:] != owner[:-1], True)
        symbols[closing] = self.last[raw[closing]]
        ranks = np.full(len(symbols), NO_RANK, np.int32)
        inner = np.flatnonzero(~closing)
        ranks[inner] = self._rank(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            finished = lowest == NO_RANK
            if finished.any():
                out = np.repeat(finished, sizes)
                done.append((owner[out], symbols[out]))
                counts[owner[starts[finished]]] = sizes[finished]
                symbols, owner, ranks = symbols[~out], owner[~out], ranks[~out]
                lowest, sizes = lowest[~finished], sizes[~finished]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run of overlapping pairs (x x x) every second one merges.
            fresh = np.append(True, np.diff(hits) != 1)
            position = np.arange(len(hits))
            run_start = np.maximum.accumulate(np.where(fresh, position, 0))
            hits = hits[(position - run_start) % 2 == 0]
            symbols[hits] = self.made[ranks[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            changed = moved[hits]
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            follows = np.zeros(len(changed), bool)
            inside = changed + 1 < len(symbols)
            follows[inside] = owner[changed[inside]] == owner[changed[inside] + 1]
            ranks[changed[~follows]] = NO_RANK
            joined = changed[follows]
            ranks[joined] = self._rank(symbols[joined], symbols[joined + 1])
        owners = np.concatenate([o for o, _ in done])
        flat = np.concatenate([s for _, s in done])
        return flat[np.argsort(owners, kind="stable")], counts


# How each kind of vocabulary cuts a text into the strings that are merged on their own.
SPACED_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BARE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"

# The standard library's faster patterns know no character classes, but its own
# ones mean the same in texts without the characters that this finds: numerals
# other than 0-9, control characters that it takes for white space, and all
# scripts after Latin.
UNUSUAL = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u02ff]")


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that finds the strings of ``pattern`` in a text."""
    plain = pattern
    for name, same in ((r"[^\p{White_Space}\p{L}\p{N}]", r"(?:[^\s\w]|_)"), (r"\p{White_Space}", r"\s"),
                       (r"\P{White_Space}", r"\S"), (r"\p{L}", r"[^\W\d_]"), (r"\p{N}", r"\d")):
        plain = plain.replace(name, same)
    fast, exact = re.compile(plain).findall, regex.compile(pattern).findall
    return lambda text: exact(text) if UNUSUAL.search(text) else fast(text)


def lower_composed(text: str) -> str:
    """Composed characters in lower case, each character on its own."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


BETWEEN_WORDS = regex.compile(r"(?<=[\p{L}\p{N}]) (?=[\p{L}\p{N}])")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut before a single space
    between two words, where no string that is merged can span the cut."""
    start = 0
    while len(text) - start > size:
        cut = BETWEEN_WORDS.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class Encoder:
    """Token ids of texts under a vocabulary file, with the strings seen so far kept.

    ``vocabulary`` is the file's JSON text. Special tokens inside a text are
    recognised, as the tokenizer library does by default.
    """

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        self.merges = Merges(spec)
        words = bool(spec["model"].get("end_of_word_suffix"))
        self.find: Callable[[str], list[str]] = splitter(BARE_WORDS if words else SPACED_WORDS)
        self.prepare = lower_composed if words else str
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t["special"]}
        self.special = special
        longest_first = sorted(special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if special else None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.fresh: list[np.ndarray] = []

    def _learn(self, strings: Iterable[str]) -> None:
        new = [s for s in strings if s not in self.known]
        if not new:
            return
        flat, counts = self.merges.encode([s.encode() for s in new])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.ids = np.concatenate([self.ids, flat.astype(np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def _parts(self, text: str) -> Iterator[str | int]:
        chunks = self.cut.split(text) if self.cut and "<|" in text else [text]
        for chunk in chunks:
            if chunk in self.special:
                yield self.special[chunk]
            elif chunk:
                yield from pieces(chunk)

    def batches(self, texts: Iterable[str | None]) -> Iterator[tuple[int, list[list[str] | int], bool]]:
        """(position of the text, its strings or special ids, whether it ends here)."""
        for i, text in enumerate(texts):
            for part in self._parts(text or ""):
                yield i, part if isinstance(part, int) else self.find(self.prepare(part)), False
            yield i, [], True

    def _grouped(self, texts: Iterable[str | None], strings: int = HELD_STRINGS):
        """Parts of consecutive texts, about ``strings`` strings at a time."""
        held, size = [], 0
        for item in self.batches(texts):
            held.append(item)
            size += len(item[1]) if isinstance(item[1], list) else 1
            if size >= strings:
                yield held
                held, size = [], 0
        yield held

    def _lookup(self, held) -> None:
        if len(self.known) > KEPT_STRINGS:
            self._forget()
        unseen: set[str] = set()
        for _, found, _ in held:
            if isinstance(found, list):
                unseen.update(found)
        self._learn(unseen)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """How many tokens each text has."""
        totals = np.zeros(len(texts), np.int64)
        for held in self._grouped(texts):
            self._lookup(held)
            sizes, known = np.diff(self.starts), self.known
            for i, found, _ in held:
                if isinstance(found, int):
                    totals[i] += 1
                elif found:
                    at = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
                    totals[i] += sizes[at].sum()
        return totals

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        open_parts: list[np.ndarray] = []
        for held in self._grouped(texts):
            self._lookup(held)
            for _, found, ends in held:
                if isinstance(found, int):
                    open_parts.append(np.array([found], np.int32))
                elif found:
                    at = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
                    first, sizes = self.starts[at], self.starts[at + 1] - self.starts[at]
                    ends_at = np.cumsum(sizes)
                    step = np.arange(ends_at[-1]) + np.repeat(first - ends_at + sizes, sizes)
                    open_parts.append(self.ids[step])
                if ends:
                    yield np.concatenate(open_parts) if open_parts else np.zeros(0, np.int32)
                    open_parts = []
