"""Parse a question into an intent by matching phrases from a fixed vocabulary."""

import re
import unicodedata
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from tenderlake.questions import vocabulary
from tenderlake.questions.adhoc import InvalidQuestion
from tenderlake.rules import STATE_NAMES

# Known municipality and agency names by column, normalized with ``text.match_key``.
Names = Mapping[str, Collection[str]]

_MAX_NAME_WORDS = 20
_AMOUNT_MEASURES = ("value", "mean", "largest")


@dataclass(frozen=True)
class Intent:
    """A measure to aggregate over rows matching ``filters``, optionally grouped by ``subject``.

    ``limit`` keeps the top N groups, and ``threshold`` filters groups by their aggregated value.
    """

    measure: str
    subject: str | None
    filters: Mapping[str, list[str]]
    ascending: bool = False
    limit: int | None = None
    threshold: tuple[str, float] | None = None


def parse_intent(question: str | None, known_names: Names | None = None) -> Intent:
    """Parse a question into an ``Intent`` by matching known phrases.

    Raises ``InvalidQuestion`` if no measure is given or any word is unrecognized, since ignoring
    words such as 'em 2025' could change the meaning and produce a wrong answer.
    """
    matcher = _PhraseMatcher(question)
    filters = matcher.take_names(known_names or {})
    threshold = matcher.take_threshold()
    if errors := matcher.take(vocabulary.UNSUPPORTED):
        raise InvalidQuestion(" ".join(errors))
    matcher.take({"buyers": vocabulary.BUYER_TYPE})
    for column, patterns in vocabulary.FILTERS.items():
        if values := list(matcher.take(patterns)):
            filters[column] = values
    # 'O maior valor em cada estado' asks for the maximum per state, not a ranking of states.
    if group_by_match := matcher.find(vocabulary.GROUP_BY):
        matcher.text = re.sub(
            r"\bmaior valor(?! total| medio)", "valor maximo", matcher.text
        )
    features = matcher.take(vocabulary.FEATURES)
    hints = matcher.take(vocabulary.HINTS)
    subjects = matcher.take(vocabulary.SUBJECTS)
    sort_orders = matcher.take(vocabulary.SORT_ORDERS)
    limits = matcher.take(vocabulary.COUNTS)
    if unknown := matcher.unknown_words():
        raise InvalidQuestion(f"Não entendi: {' '.join(unknown)}.")

    measure = _resolve_measure(features, hints)
    # In 'no estado da Bahia', 'estado' introduces a filter rather than a grouping column.
    subject_filters = {"orgao_razao_social": filters.get("orgao_cnpj", ()), **filters}
    group_columns = [
        column for column in subjects if len(subject_filters.get(column, ())) != 1
    ]
    if max(map(len, (group_columns, sort_orders, limits))) > 1 or (
        group_by_match and (sort_orders or threshold)
    ):
        raise InvalidQuestion("Pergunte por uma medida e um agrupamento de cada vez.")
    if measure == "states" and "modalidade_nome" not in [*group_columns, *filters]:
        raise InvalidQuestion("Só sei contar os estados de uma modalidade.")
    if not group_columns:
        if sort_orders or limits or threshold:
            raise InvalidQuestion(
                "Diga o que comparar: estados, órgãos, modalidades..."
            )
        return Intent(measure, None, filters)
    if threshold and measure in _AMOUNT_MEASURES and "notices" in hints:
        raise InvalidQuestion(
            "Sei pôr limites nos totais, mas não no valor de cada licitação."
        )

    [subject] = group_columns
    intent = Intent(
        measure, subject, filters, "lowest" in sort_orders or measure == "first"
    )
    is_superlative = sort_orders or (
        measure in ("largest", "first", "last") and not group_by_match
    )
    is_top_one = is_superlative and not subjects[subject].split()[0].endswith("s")
    limit = min(limits, default=1 if is_top_one else None)
    return replace(intent, limit=limit, threshold=threshold)


def possible_names(question: str | None) -> set[str]:
    """Return the question's word n-grams as normalized keys for name lookup in the marts."""
    return set(map(_name_key, _PhraseMatcher(question).runs()))


def _resolve_measure(features: Collection[str], hints: Collection[str]) -> str:
    for measure, combinations in vocabulary.MEASURES.items():
        if set(features) in combinations:
            return measure
    if features:
        raise InvalidQuestion("Nenhum mart guarda essa combinação de medidas.")
    if not hints:
        raise InvalidQuestion("Diga o que medir: licitações, valor estimado, órgãos...")
    return next(iter(hints))


def _name_key(words: str) -> str:
    return re.sub("[^A-Z0-9]", "", words.upper())


class _PhraseMatcher:
    """Tokenize a question and consume its phrases as they are matched."""

    def __init__(self, question: str | None):
        # Match state codes in uppercase only, since 'SE' and 'TO' collide with common words.
        # Replace Pará with its code, since without the accent it is a preposition.
        normalized = unicodedata.normalize("NFC", question or "").replace(
            "%", " percentual "
        )
        words = re.findall(
            r"\d[\d.,/]*\d|\w+", re.sub(r"[Rr]\$", " reais ", normalized)
        )
        words = ["PA" if word.lower() == "pará" else word for word in words]
        self.text = " ".join(
            w if w in STATE_NAMES else vocabulary.normalize_text(w) for w in words
        )

    def find(self, pattern: str) -> re.Match | None:
        return re.search(rf"\b({pattern})\b", self.text)

    def take(self, patterns: Mapping) -> dict:
        """Consume all matches of the patterns and return the last matched text for each key."""
        matches = {}
        for key, pattern in patterns.items():
            while match := self.find(pattern):
                matches[key] = match.group()
                self._replace(match)
        return matches

    def runs(self) -> list[str]:
        """Return the word n-grams that could be names, longest first."""
        words = self.text.split()
        lengths = range(min(_MAX_NAME_WORDS, len(words)), 0, -1)
        return [
            " ".join(words[i : i + n])
            for n in lengths
            for i in range(len(words) - n + 1)
        ]

    def unknown_words(self) -> list[str]:
        return [word for word in self.text.split() if word not in vocabulary.STOP_WORDS]

    def take_names(self, known_names: Names) -> dict[str, list[str]]:
        """Consume tax ids, municipality names and agency names, and return them as filters.

        A name shared with a state matches a municipality only if it has a municipality prefix.
        """
        filters = {}

        def take_name(column: str, pattern: str) -> None:
            while match := self.find(pattern):
                filters.setdefault(column, []).append(
                    _name_key(match["name"].removeprefix("cnpj"))
                )
                self._replace(match)

        take_name("orgao_cnpj", f"(?P<name>{vocabulary.TAX_ID})")
        name_matches = [
            (c, ngram)
            for ngram in self.runs()
            for c in known_names
            if _name_key(ngram) in known_names[c]
        ]
        for column, ngram in name_matches:
            take_name(
                column,
                f"{vocabulary.NAME_PREFIXES[column]} (?P<name>{re.escape(ngram)})",
            )
        state_pattern = "|".join(vocabulary.STATES.values())
        take_name(
            "municipio",
            f"{vocabulary.NAME_PREFIXES['municipio']} (?P<name>{state_pattern})",
        )
        for column, ngram in name_matches:
            if not _PhraseMatcher(ngram).is_ordinary():
                take_name(column, f"(?P<name>{re.escape(ngram)})")
        return filters

    def is_ordinary(self) -> bool:
        """Return whether the vocabulary covers every word, so the text need not be a name."""
        pattern_maps = (
            vocabulary.FEATURES,
            vocabulary.HINTS,
            vocabulary.SUBJECTS,
            vocabulary.SORT_ORDERS,
        )
        for patterns in (
            *vocabulary.FILTERS.values(),
            *pattern_maps,
            vocabulary.COUNTS,
        ):
            self.take(patterns)
        return not self.unknown_words()

    def take_threshold(self) -> tuple[str, float] | None:
        """Consume a threshold such as 'mais de R$ 5 milhões', leaving its measure in the text."""
        magnitude_pattern = "|".join(vocabulary.MAGNITUDES.values())
        amount_pattern = rf"(?P<unit> reais)? (?P<number>{vocabulary.NUMBER})( (?P<scale>{magnitude_pattern}))?"
        for comparison, pattern in vocabulary.COMPARISONS.items():
            if match := self.find(
                f"({pattern}){amount_pattern}(?P<counted> orgaos| estados| ufs)?"
            ):
                count_phrase = match["counted"] and f"quantos{match['counted']}"
                self._replace(match, match["unit"] or count_phrase or "")
                scale = min(
                    _PhraseMatcher(match["scale"]).take(vocabulary.MAGNITUDES),
                    default=1,
                )
                return (
                    comparison,
                    float(match["number"].replace(".", "").replace(",", ".")) * scale,
                )
        return None

    def _replace(self, match: re.Match, words: str = "") -> None:
        self.text = self.text[: match.start()] + words + self.text[match.end() :]
