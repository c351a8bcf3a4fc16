"""Synthetic text, and documents covering every edge case the operators are expected to handle."""

import random

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya zo én öl".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words of one to four syllables, deterministically per seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = generate_text(1, 60_000)
EDGE_CASE_DOCUMENTS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n", "web"),
    (4, LONG_TEXT, "books"),
    (5, generate_text(2, 40), "web"),
    (5, generate_text(2, 40), "web"),
    (5, generate_text(3, 40), "web"),
    (None, generate_text(2, 40), None),
    (None, generate_text(4, 40), "books"),
    (-7, "😀 \x00 naïve text", ""),
    (8, "x" * 50_000, "web"),
]
