"""Text normalisation functions for building match keys."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# No code point at or above U+30000 has a decomposition.
_DECOMPOSABLE = range(0x80, 0x30000)

# Hangul syllables decompose algorithmically (Unicode section 3.12) into these conjoining jamo.
_HANGUL_SYLLABLE = "[가-힣]"
_FIRST_SYLLABLE = 0xAC00
_LEADS = "".join(map(chr, range(0x1100, 0x1113)))
_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_TAILS = "".join(map(chr, range(0x11A8, 0x11C3)))


def match_key(text: Column) -> Column:
    """Lowercase the text and trim leading and trailing spaces, tabs and line breaks."""
    return F.lower(F.btrim(text, F.lit(" \t\r\n")))


def digits_only(text: Column) -> Column:
    """Remove all characters except 0-9, for example to strip phone number formatting."""
    return F.regexp_replace(text, "[^0-9]+", "")


def fold(text: Column) -> Column:
    """Fold case and accents by decomposing, stripping combining marks and lowercasing.

    Spark's accent-insensitive collations go further (they equate ß with ss and skip control
    characters), and collated keys are much slower to hash and sort than plain ones.
    """
    unaccented = F.regexp_replace(
        F.translate(text, *_build_base_letter_mapping()), r"\p{M}+", ""
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.lower(F.when(is_ascii, text).otherwise(_decompose_hangul(unaccented)))


@cache
def _build_base_letter_mapping() -> tuple[str, str]:
    """Return the `translate` arguments that map decomposable characters to their NFD base."""
    mapping = {}
    for character in filter(unicodedata.decomposition, map(chr, _DECOMPOSABLE)):
        base, *rest = unicodedata.normalize("NFD", character)
        # Some Python releases also list Hangul syllables, which decompose into letters, not marks.
        if base != character and all(
            unicodedata.category(part)[0] == "M" for part in rest
        ):
            mapping[character] = base
    return "".join(mapping), "".join(mapping.values())


def _decompose_hangul(text: Column) -> Column:
    def get_jamo(alphabet: str, position: Column) -> Column:
        return F.substring(F.lit(alphabet), position.cast("int"), F.lit(1))

    def decompose(character: Column) -> Column:
        index = F.ascii(character) - _FIRST_SYLLABLE
        lead_vowel_index = F.floor(index / (len(_TAILS) + 1))
        tail_index = index % (len(_TAILS) + 1)
        jamo = F.concat_ws(
            "",
            get_jamo(_LEADS, lead_vowel_index / len(_VOWELS) + 1),
            get_jamo(_VOWELS, lead_vowel_index % len(_VOWELS) + 1),
            F.when(tail_index > 0, get_jamo(_TAILS, tail_index)),
        )
        return F.when(character.rlike(_HANGUL_SYLLABLE), jamo).otherwise(character)

    segments = F.split(text, f"(?={_HANGUL_SYLLABLE})|(?<={_HANGUL_SYLLABLE})")
    return F.array_join(F.transform(segments, decompose), "")
