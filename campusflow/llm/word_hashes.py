"""Hashes of words and word windows for many texts at once, in numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Hashes are polynomials over prefix sums, so every
window costs the same whatever its width.  Words are hashed modulo two primes,
for which no texts of colliding words are known; windows of words, which are
short, modulo 2**64.

Everything is computed in steps of a fixed length, so beyond the text itself a
long text needs only a few bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 20
STEP = 1 << 17
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PRIMES = (2**31 - 1, 2**31 - 19)
_BYTE_BASE = 0x5E3779B9
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=6)
def _powers(base: int, prime: int | None = None) -> np.ndarray:
    """1, base, base**2, ... for one step, modulo a prime or 2**64."""
    out = np.ones(STEP, np.uint64)
    done = 1
    while done < STEP:
        factor = np.uint64(pow(base, done, prime or 1 << 64))
        out[done : 2 * done] = out[:done] * factor
        if prime:
            out[done : 2 * done] %= np.uint64(prime)
        done *= 2
    return out


def _prefix_sums(values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def _hash_words(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the words data[begin:end], all within one step."""
    values, halves = data.astype(np.uint64) + np.uint64(1), []
    for prime in _PRIMES:
        # A step of bytes below 2**8 times powers below 2**31 adds up to less than 2**57.
        sums = _prefix_sums(values, _powers(_BYTE_BASE, prime))
        undo = _powers(pow(_BYTE_BASE, -1, prime), prime)[begin]
        halves.append((sums[end] - sums[begin]) % np.uint64(prime) * undo % np.uint64(prime))
    return mix(halves[0] << np.uint64(32) | halves[1])


def _hash_long_word(data: np.ndarray) -> np.ndarray:
    """The same for one word of any length, put together from steps."""
    total = [0] * len(_PRIMES)
    for begin in range(0, len(data), STEP):
        values = data[begin : begin + STEP].astype(np.uint64) + np.uint64(1)
        for i, prime in enumerate(_PRIMES):
            part = int(_prefix_sums(values, _powers(_BYTE_BASE, prime))[-1])
            total[i] = (total[i] + part * pow(_BYTE_BASE, begin, prime)) % prime
    return mix(np.array([total[0] << 32 | total[1]], np.uint64))


def _words_of(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(begins, hashes) of the words of ``data``, which begins and ends with a space."""
    at = 0
    while at < len(data) - 1:
        space = _SPACE[data[at : at + STEP]]
        last = len(space) - 1 - int(np.argmax(space[::-1]))
        if last == 0:
            # A space, and then a word that fills the step.
            upto = at + 1
            while not (ends := np.flatnonzero(_SPACE[data[upto : upto + STEP]])[:1]).size:
                upto += STEP
            upto += int(ends[0])
            if upto > at + 1:
                yield np.array([at + 1]), _hash_long_word(data[at + 1 : upto])
            at = upto
            continue
        edges = np.flatnonzero(space[1 : last + 1] != space[:last]) + 1
        begin, end = edges[::2], edges[1::2]
        yield begin + at, _hash_words(data[at : at + last + 1], begin, end)
        at += last


@dataclass(frozen=True)
class Block:
    """Words of consecutive texts: text ``i`` has words first[i] .. first[i + 1]."""

    texts: range  # positions of the texts in the input
    words: np.ndarray
    first: np.ndarray

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` words from each word on; see :meth:`starts`."""
        count = max(0, len(self.words) - width + 1)
        found, powers, undo = np.zeros(count, np.uint64), _powers(_WORD_BASE), _powers(pow(_WORD_BASE, -1, 1 << 64))
        for begin in range(0, count, STEP - width + 1):
            sums = _prefix_sums(self.words[begin : begin + STEP], powers)
            hashes = (sums[width:] - sums[:-width]) * undo[: len(sums) - width]
            found[begin : begin + len(hashes)] = mix(hashes)
        return found

    def starts(self, width: int) -> np.ndarray:
        """Whether the window from each word on lies inside one text."""
        inside = np.ones(max(0, len(self.words) - width + 1), bool)
        for end in self.first[1:-1]:
            inside[max(0, end - width + 1) : end] = False
        return inside

    def text_of_words(self) -> np.ndarray:
        """Position in the input of the text that holds each word."""
        return np.repeat(np.arange(self.texts.start, self.texts.stop), np.diff(self.first))


def _hash_block(texts: Sequence[bytes], where: range) -> Block:
    data = np.frombuffer(b"\n".join((b"", *texts, b"")), np.uint8)
    parts = list(_words_of(data))
    begin, words = (np.concatenate([np.zeros(0, t), *p]) for t, p in zip((np.int64, np.uint64), zip(*parts) if parts else ((), ())))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return Block(where, words, np.concatenate([[0], np.searchsorted(begin, text_ends)]))


def blocks(texts: Sequence[bytes]) -> Iterator[Block]:
    """Hash ``texts`` in blocks of about a megabyte; a longer text has its own."""
    begin = size = 0
    for i, text in enumerate(texts):
        if i > begin and size + len(text) > BLOCK_BYTES:
            yield _hash_block(texts[begin:i], range(begin, i))
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield _hash_block(texts[begin:], range(begin, len(texts)))
