"""Sample texts for the corpus tests. All are synthetic, including the garbled ones."""

from __future__ import annotations

import random
import re

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "po", "ha", "we"],
    "bb": ["sch", "ung", "ver", "eit", "zü", "ber", "ach", "ißt"],
    "cc": ["да", "ро", "ви", "ск", "ой", "ну", "же", "ль"],
    "dd": ["qx", "jy", "yq", "xj", "dd", "ff", "cy", "fj"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r ",
    "\n",
    "a",
    "12 345 ?!",
    "\x00 \x1c\x85\xa0 ▁ ▁",
    "İSTANBUL ΟΔΟΣ é ﬁ 世界 \U0001f600",
    "<|endoftext|> <s>it's</s> <|ENDOFTEXT|>",
    "x" * 20_000,
    " " * 3_000 + "end",
    "again " * 20_000,
]


def random_words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(random_words(rng, num_words, language))


def fuzz_texts(num_texts: int) -> list[str]:
    """Generate short random strings from fragments that tokenizers often handle differently."""
    rng = random.Random(0)
    chars = "abAt  \n\r\t.,!'sΣİé́\xa0 ▁\x85\x1c\x00世\U0001f60012"
    fragments = [*chars, "<|endoftext|>", "the ", "ing", "<s>", "     ", "'re"]
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(num_texts)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
