"""Word and window hashes: equal exactly where the words are, and small for long texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from campusflow.llm import word_hashes
from campusflow.llm.word_hashes import STEP, blocks


def check(texts: list[bytes], widths: tuple[int, ...]) -> None:
    by_words, by_hash = {}, {}
    for block in blocks(texts):
        words = [w for i in block.texts for w in texts[i].split()]
        assert np.diff(block.first).tolist() == [len(texts[i].split()) for i in block.texts]
        for width in widths:
            hashes = block.windows(width).tolist()
            assert len(hashes) == max(0, len(words) - width + 1)
            for i, h in enumerate(hashes):
                window = tuple(words[i : i + width])
                assert by_words.setdefault(window, h) == h and by_hash.setdefault(h, window) == window


def test_hashes_tell_words_and_windows_apart():
    rng = random.Random(0)
    spaces = [b" ", b"\n", b"\t\x0b", b"  "]
    texts = [b"", b" ", b"a", b"a b a b", "é  x".encode()]
    texts += [b"".join(rng.choice([b"ab", b"b", b"a"]) + rng.choice(spaces) for _ in range(rng.randrange(90))) for _ in range(60)]
    check(texts, (1, 2, 5))


@pytest.mark.parametrize("length", [STEP - 2, STEP - 1, STEP, 2 * STEP + 5])
def test_words_longer_than_a_step(length):
    word = random.Random(1).randbytes(length).translate(bytes(97 + i % 26 for i in range(256)))
    texts = [b"x " + word + b" y", word, word[:-1] + b"?", b"ab " * STEP + word + b"  ", word + b" x"]
    check(texts, (1, 2))


def test_words_in_a_special_order_of_letters_differ():
    # Modulo 2**64, such a word and its mirror image have equal polynomials for every base.
    order = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = (bytes(97 + (x ^ flip) for x in order) for flip in (0, 1))
    (block,) = blocks([one + b" " + other])
    assert len(set(block.words.tolist())) == 2


def test_a_long_text_needs_little_memory():
    text = b" ".join(b"word%d" % (i % 9973) for i in range(2_300_000))
    assert len(text) > 20_000_000
    list(blocks([b"warm up"]))[0].windows(5)
    tracemalloc.start()
    (block,) = blocks([text])
    assert len(block.windows(50)) == 2_300_000 - 49
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    del block
    assert tracemalloc.get_traced_memory()[0] < 1_000_000
    tracemalloc.stop()
    assert sum(word_hashes._powers(b).nbytes for b in (3, 5)) <= 16 * STEP
