"""Small invented corpora with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

WORDS = "alpha bravo Carol delta echo; fox golf, hotel india. juliet kilo Lima mike éclair ñandu über 42 x".split()
SCHEMA = "doc_id bigint, text string, lang string, score int, _row string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "a", "en", "st"]) for _ in range(words))


def rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """Documents with extra columns named like the operators' own, in no order of their keys."""
    rng = random.Random(seed)
    passage = sentence(rng, 60)
    texts = [sentence(rng, rng.choice([3, 12, 80, 200])) for _ in range(n)]
    texts += [texts[2], texts[2], texts[5] + " end", "start " + texts[7], texts[9].replace("alpha", "omega", 1)]
    texts += [f"{sentence(rng, 20)}\n{passage}\n{sentence(rng, 20)}" for _ in range(4)]
    texts += [None, "", " ", "\n\n", "one", "one", "a b c d", "A B c D", "ab" * 200, "ab" * 150, "🙂" * 40, "🙂" * 30]
    out = [(i, text, rng.choice(["en", "fr", "xx", None]), 7, "extra") for i, text in enumerate(texts)]
    # A repeated row, a repeated key with another text, and rows without a key.
    out += [out[3], (4, texts[20], "en", 1, None), (None, texts[2], "en", 1, None), (None, None, None, None, None)]
    rng.shuffle(out)
    return out
