"""Made-up documents for the tests: random words, copies, edited copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, row string, n_words int, cluster string"


def prose(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(words))


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join(w if rng.random() > share else f"x{rng.randrange(10**6)}" for w in text.split(" "))


def corpus(seed: int = 1) -> list[tuple]:
    """Rows with clashing extra columns; exact and edited copies, a shared passage, nulls, blanks and a long text."""
    rng = random.Random(seed)
    base, passage = [prose(rng, rng.randrange(20, 200)) for _ in range(12)], prose(rng, 40)
    texts = [*base, *base[:3], *(edited(rng, base[i % 4], rng.choice([0.01, 0.03, 0.06])) for i in range(60))]
    texts += [f"{prose(rng, 30)}\n\t{passage}  {prose(rng, 20)}" for _ in range(5)]
    texts += [None, "", "  \n", "one", "one", "One two", prose(rng, 20_000), "é ü   ñ"]
    rng.shuffle(texts)
    return [(i, t, f"r{i}", i, None) for i, t in enumerate(texts, 10)]
