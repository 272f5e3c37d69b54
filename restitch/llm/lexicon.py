"""Lexicon matching in obfuscated text using a single Aho-Corasick automaton."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable

import ahocorasick

# A term ending in this wildcard also matches as a prefix of a longer word.
STEM_WILDCARD = "*"

# Maps each Latin letter to its Cyrillic, Greek and phonetic homoglyphs.
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвΒβЬь",
    "c": "Ссς",
    "d": "ԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏł",
    "m": "МмΜ",
    "n": "Νηп",
    "o": "ОоΟοø",
    "p": "РрΡρ",
    "q": "ԛ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}

# Leetspeak substitutions: maps each digit or symbol to the letters it can represent.
SUBSTITUTES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "|": "il",
    "$": "s",
    "+": "t",
    "@": "a",
}


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __init__(self, translate: Callable[[str], str]):
        super().__init__()
        self._translate = translate

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self._translate(chr(code_point))
        return self[code_point]


_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}


def _get_candidate_letters(character: str) -> str:
    """Return the letters a character can represent: its leetspeak mappings, or else its unaccented form."""
    return SUBSTITUTES.get(character) or unicodedata.normalize("NFD", character)[0]


def _normalise_character(character: str) -> str:
    return (
        ""
        if unicodedata.category(character) == "Cf"
        else _HOMOGLYPH_TO_LATIN.get(character, character)
    )


_NORMALISATION_TABLE = _LazyTranslationTable(_normalise_character)
# Maps each group of confusable characters to one letter. "i" and "l" are merged because "1" can represent either.
_COARSE_TABLE = _LazyTranslationTable(
    lambda character: _get_candidate_letters(character)[0].replace("l", "i")
)


def fold(text: str) -> str:
    """Case-fold the text, collapse whitespace, map homoglyphs to Latin and remove invisible characters."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).translate(_NORMALISATION_TABLE)
    return " ".join(text.casefold().split())


class Matcher:
    """Matches terms as whole words and stems as word prefixes, ignoring matches inside exception phrases.

    The automaton scans a coarse form of the text, with leetspeak and accented characters mapped to plain letters.
    Each candidate is then verified against the `fold` output, where a symbol can act as a letter (``a$$``) or as a
    word boundary (``idiot!``). Inexact matches that contain no letters, such as numbers, are rejected.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        for entry, is_exception in [
            *((term, False) for term in terms),
            *((phrase, True) for phrase in exceptions),
        ]:
            spelling = fold(entry.removesuffix(STEM_WILDCARD))
            key = spelling.translate(_COARSE_TABLE)
            self._automaton.add_word(
                key, [*self._automaton.get(key, []), (entry, spelling, is_exception)]
            )
        self._automaton.make_automaton()

    def count(self, folded_text: str) -> Counter[str]:
        """Count occurrences of each term in text already normalised by `fold`. Matches may overlap."""
        matches, exception_positions = [], set()
        for last, entries in (
            self._automaton.iter(folded_text.translate(_COARSE_TABLE))
            if len(self._automaton)
            else ()
        ):
            start, stop = last + 1 - len(entries[0][1]), last + 1
            if start and folded_text[start - 1].isalnum():
                continue
            ends_word = not folded_text[stop : stop + 1].isalnum()
            for entry, spelling, is_exception in entries:
                if not (
                    ends_word or entry.endswith(STEM_WILDCARD)
                ) or not _matches_spelling(folded_text[start:stop], spelling):
                    continue
                if is_exception:
                    exception_positions.update(range(start, stop))
                else:
                    matches.append((entry, start, last))
        return Counter(
            term
            for term, start, last in matches
            if not (start in exception_positions and last in exception_positions)
        )


def _matches_spelling(candidate: str, spelling: str) -> bool:
    if candidate == spelling:
        return True
    char_matches = (
        expected == actual or expected in _get_candidate_letters(actual)
        for actual, expected in zip(candidate, spelling)
    )
    return any(map(str.isalpha, candidate)) and all(char_matches)
