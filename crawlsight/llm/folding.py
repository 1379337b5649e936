"""Vectorised normalisation of text to lower-case words separated by single spaces."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from crawlsight.llm import arrays

# Maps Cyrillic and Greek letters to their Latin homoglyphs.
_HOMOGLYPHS = dict(
    zip(
        "авеіјкмнорсѕтухԁԛԝһӏ" "αβεζηικμνορτυχ" "ΗΜΝΥ",
        "abeijkmhopcstyxdqwhl" "abeznikuvoptux" "hmny",
        strict=True,
    )
)
# Maps leetspeak digits and symbols to the letters they replace within a word.
_LEET_SUBSTITUTIONS = dict(zip("01345789@$", "oieastbgas", strict=True))

_SPACE = ord(" ")


def normalize_character(character: str) -> tuple[int, bool]:
    """Lower-case letters, marks and digits, and map any other character to a space."""
    if unicodedata.category(character)[0] not in "LMN":
        return _SPACE, False
    return ord(character.lower()[0]), True


def undisguised_character(character: str) -> tuple[int, bool]:
    """Normalise a character, also mapping homoglyphs and styled letters to plain Latin.

    Invisible characters are dropped. Leetspeak digits become letters but cannot form a word on
    their own. Accented letters are preserved because they distinguish words.
    """
    if unicodedata.category(character) == "Cf" or "\u0300" <= character <= "\u036f":
        return 0, False
    normalized = unicodedata.normalize("NFKC", character)
    normalized = normalized if len(normalized) == 1 else character
    if normalized in _LEET_SUBSTITUTIONS:
        return ord(_LEET_SUBSTITUTIONS[normalized]), False
    latin = _HOMOGLYPHS.get(normalized) or _HOMOGLYPHS.get(
        normalized.lower(), normalized
    )
    return normalize_character(latin)[0], latin.isalpha()


class CharacterNormalizer:
    """Applies a rule that returns each character's new code point and whether it can form a word.

    Code point 0 drops the character. The rule's result is cached per distinct character.
    """

    def __init__(self, rule: Callable[[str], tuple[int, bool]]):
        self._rule = rule
        self._known = np.zeros(0x110000, bool)
        self._folded = np.zeros(0x110000, np.uint32)
        self._is_letter = np.zeros(0x110000, bool)

    def fold(self, texts: Sequence[str | None]) -> tuple[str, np.ndarray, np.ndarray]:
        """Normalise texts to ``" words \\n"``; return the concatenation, offsets and word counts."""
        padded = [f" {unicodedata.normalize('NFC', text or '')} \n" for text in texts]
        offsets = arrays.lengths_to_offsets(list(map(len, padded)))
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        for code_point in np.unique(code_points[~self._known[code_points]]).tolist():
            self._folded[code_point], self._is_letter[code_point] = self._rule(
                chr(code_point)
            )
            self._known[code_point] = True
        normalized = self._folded[code_points]
        starts, lengths = arrays.find_true_runs(normalized != _SPACE, offsets)
        is_word = np.logical_or.reduceat(self._is_letter[code_points], starts)
        normalized[arrays.concat_ranges(starts[~is_word], lengths[~is_word])] = _SPACE
        normalized[offsets[1:] - 1] = ord("\n")
        drop_mask = (normalized == 0) | (
            (normalized == _SPACE) & ~arrays.opens_run(normalized)
        )
        return (
            normalized[~drop_mask].tobytes().decode("utf-32-le"),
            offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets),
            np.diff(np.searchsorted(starts[is_word], offsets)),
        )
