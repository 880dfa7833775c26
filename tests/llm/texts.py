"""Text samples for tests. All are synthetic, including the malformed ones."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words\n",
    "1234 !!! ...",
    "it's they'll'VE 'd x's. a:b,c;(d)\"e\" #f$ g%&*",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "\x00\x01\x1c \x7f\x85 x\xa0 y    z \n    　 ﻿�￿",
    "é ́ İSTANBUL ΟΔΟΣ. Straße ﬁn ǅ Ⅷ ½",
    "漢字と仮名の文。한국어 😀👩‍👩‍👧 \U0010ffff",
    "▁literal ▁▁ marks" + " " * 37 + "end  ",
    "a" * 3000,
    " " * 2500 + "x",
]


def prose(seed, words, syllables="ka lo mi nu re sa ti vo pe du"):
    """Generate text from random pseudo-words with few duplicates."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(words)
    )


def documents(spark, rows):
    """Build a DataFrame from texts or (id, text) pairs. Plain texts use their index as the ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return spark.createDataFrame(pairs, "doc_id long, text string").coalesce(3)


def make_edge_case_rows():
    """Return edge-case texts, a very long text, null and extreme IDs, and duplicate IDs and rows."""
    duplicates = [(40, "the same row twice"), (41, "one id"), (41, "with two texts")]
    extremes = [
        (None, None),
        (None, "no id"),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (30, prose(0, 160_000)),
        *duplicates,
        duplicates[0],
        *extremes,
    ]
