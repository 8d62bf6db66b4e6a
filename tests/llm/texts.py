"""Small made-up texts for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, mark string, block string, key int"


def corpus(seed: int = 3, size: int = 40) -> list[tuple]:
    """Texts with copies, near copies of several distances, a shared passage and odd rows, as rows of ``SCHEMA``."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    passage = draw.choices(words, k=60)
    texts: list[str | None] = [None, "", " \t\n ", "one", "One", "one two", "one two\nthree", "É ß 語", "x " * 5000]
    for _ in range(size):
        text = draw.choices(words, k=draw.choice([4, 12, 40, 150, 400]))
        if draw.random() < 0.3:
            text += passage
        texts.append(" ".join(text))
        for _ in range(draw.choice([0, 0, 1, 3, 6])):
            text = list(text)
            for _ in range(draw.choice([0, 1, 1, 2, 5])):
                text[draw.randrange(len(text))] = draw.choice(words)
            texts.append(draw.choice([" ", "\n"]).join(text).upper() if draw.random() < 0.2 else " ".join(text))
    ids = draw.sample(range(-50, 5000), len(texts))
    return [
        (i, t, draw.choice(["en", "de", None]), draw.choice(["a", "b", None]), len(t or ''), "m", "b", 1)
        for i, t in zip(ids, texts)
    ]
