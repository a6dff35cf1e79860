"""Match the terms of a weighted lexicon in text, including obfuscated spellings."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Cyrillic and Greek look-alikes of Latin letters, and invisible characters that split a word.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һнНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
    "": "\u00ad\u200b\u200c\u200d\u2060\ufeff",
}
# Leetspeak substitutions. "1" can mean "i" or "l", so the matcher tries both.
SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "@": "a",
    "$": "s",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_HOMOGLYPH = re.compile(f"[{''.join(_HOMOGLYPH_TO_LATIN)}]")
_SUBSTITUTES = re.compile(r"[0-9@$]+")
_SUBSTITUTION_TABLE = str.maketrans(SUBSTITUTIONS)
_WORD = re.compile(r"[^\W_]+")


def normalize_words(text: bytes) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and leetspeak. Accents are kept."""
    normalized = unicodedata.normalize("NFKC", text.decode(errors="replace"))
    normalized = _HOMOGLYPH.sub(
        lambda match: _HOMOGLYPH_TO_LATIN[match[0]], normalized
    ).lower()
    return _WORD.findall(_SUBSTITUTES.sub(_decode_leetspeak, normalized))


class Matcher:
    """An Aho-Corasick automaton over normalized terms and allowlisted phrases.

    A term is a word or a phrase. A trailing ``*`` makes it a prefix match. Matches always start
    at a word boundary, and those that start inside an allowlisted phrase are suppressed.
    """

    def __init__(self, weights: Mapping[str, float], allowlist: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term, weight in [
            *weights.items(),
            *((phrase, None) for phrase in allowlist),
        ]:
            if words := normalize_words(term.encode()):
                pattern = f" {' '.join(words)}{'' if term.endswith('*') else ' '}"
                self._automaton.add_word(
                    pattern.replace("1", "i"), (len(pattern), term, weight)
                )
        self._automaton.make_automaton()

    def hits(self, words: list[str]) -> list[tuple[float, str]]:
        """Return the highest-weighted (weight, term) starting at each word, unless allowlisted."""
        if not len(self._automaton):
            return []
        text = f" {' '.join(words)} "
        best_hits, allowed_offsets = {}, set()
        for variant in {text.replace("1", "i"), text.replace("1", "l")}:
            for end, (length, term, weight) in self._automaton.iter(variant):
                start = end + 1 - length
                if weight is None:
                    allowed_offsets.update(range(start, end))
                else:
                    best_hits[start] = max((weight, term), best_hits.get(start, ()))
        return [
            hit
            for start, hit in sorted(best_hits.items())
            if start not in allowed_offsets
        ]


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits next to a letter and symbols before one. Standalone numbers are unchanged."""
    text, (start, end) = run.string, run.span()
    if text[end : end + 1].isalpha():
        return run[0].translate(_SUBSTITUTION_TABLE)
    if text[start - 1 : start].isalpha():
        return run[0].rstrip("@$").translate(_SUBSTITUTION_TABLE)
    return run[0]
