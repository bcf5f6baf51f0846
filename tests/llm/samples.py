"""Sample texts for the tests. All are synthetic, including the deliberate edge cases."""

from __future__ import annotations

import random
import re

SYLLABLES = {
    "en": "th he in er an re on ed ing ly wh sh".split(),
    "de": "ch sch ein ung keit ver ge zu pf tz ü ß".split(),
    "fr": "eau ou ai é è ment que ç ier oi eux le".split(),
    "es": "ción os as ado ñ ll rr ue ez ja mi ó".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\x0b\x0c",
    "a",
    "A b",
    "12 ?!",
    "É é İ",
    "\x00 \x00\x00",
    "日本語 😀 x",
]

# Names that could collide with the operators' internal columns, including case variants and a dotted name.
CLASHING_COLUMNS = (
    "row",
    "KEY",
    "site",
    "lines",
    "serial",
    "doc",
    "origin",
    "layout",
    "_salt",
    "words",
    "a.b",
)


def generate_text(num_words: int, seed: int, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    """Return the text after ``num_edits`` random word replacements, deletions or duplications."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{rng.randrange(10**6)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())
