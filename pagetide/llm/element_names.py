"""Features of an element's tag, role, classes and ID, based on whole-token statistics learned from labelled pages.

No single token excludes an element. The class `related` is nearly always boilerplate, while the ID `related-work` is
nearly always a section of the article. The decision trees therefore get separate token features for each kind of name,
and weigh them against the structural features.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SEMANTIC_TAGS = frozenset(
    "article aside dialog footer form header main menu nav section".split()
)
# Default main-content rate for out-of-vocabulary tokens and missing names.
NEUTRAL_SHARE = 0.5
# English variants of some tokens, and their German, French and Spanish equivalents.
_TOKEN_SYNONYMS = {
    "advert": "advertisements advertising werbung anzeige anzeigen publicite publicidad anuncio anuncios",
    "comment": "kommentar commentaire comentario",
    "comments": "kommentare commentaires comentarios",
    "footer": "fusszeile",
    "header": "kopfzeile entete cabecera",
    "promo": "promos",
    "related": "verwandte connexes relacionados relacionadas",
    "share": "teilen partager compartir",
    "sidebar": "seitenleiste",
}
_CANONICAL_TOKENS = {
    form: token for token, forms in _TOKEN_SYNONYMS.items() for form in forms.split()
}
_MAX_COMPOUND_PREFIX_LENGTH = 16

# Each known token's main-content rates (fraction of elements with main text): as a standalone name, and in any position.
TokenShares = Mapping[str, Sequence[float]]


class ElementNames(NamedTuple):
    """An element's tag and identifying attributes."""

    tag: str = ""
    role: str = ""
    classes: str = ""
    id: str = ""

    def tokens(self) -> set[tuple[str, bool]]:
        """Return the tag, role, class and ID tokens, each paired with whether it is a standalone name."""
        names = [
            *([markup] for markup in self._wholes()),
            *map(_split_words, f"{self._own_classes()} {self.id}".split()),
        ]
        return {(token, len(name) == 1) for name in names for token in name}

    def described(self, token_rates: TokenShares) -> NameFeatures:
        """Compute the model features for these names."""
        markup_rate = min(
            (token_rates[token][0] for token in self._wholes() if token in token_rates),
            default=NEUTRAL_SHARE,
        )
        return NameFeatures(
            markup_rate,
            *_compute_attribute_features(self._own_classes(), token_rates),
            *_compute_attribute_features(self.id, token_rates),
        )

    def worst_word(self, token_rates: TokenShares) -> str:
        """Return the known class or ID token with the lowest main-content rate, or an empty string if there is none."""
        known_tokens = (
            token
            for token in _tokenize_name(f"{self._own_classes()} {self.id}", token_rates)
            if token in token_rates
        )
        return min(
            known_tokens, key=lambda token: (token_rates[token][0], token), default=""
        )

    def _wholes(self) -> list[str]:
        roles = self.role.lower().replace("alertdialog", "dialog").split()
        return [f"<{self.tag}>"] * (self.tag in _SEMANTIC_TAGS) + [
            f"[{role}]" for role in roles
        ]

    def _own_classes(self) -> str:
        """Return the classes, plus the tag of a custom element, since both are author-defined."""
        return f"{self.tag} {self.classes}" if "-" in self.tag else self.classes


class NameFeatures(NamedTuple):
    """The main-content rate of the tag or role, and separate token statistics for the lowest-scoring class and ID."""

    markup: float
    class_least: float
    class_anywhere: float
    class_mean: float
    class_first: float
    class_last: float
    class_unknown: float
    class_best: float
    id_least: float
    id_anywhere: float
    id_mean: float
    id_first: float
    id_last: float
    id_unknown: float
    id_best: float


def _split_words(name: str) -> list[str]:
    return [word.lower() for word in _TOKEN.findall(name)]


def _tokenize_name(name: str, token_rates: TokenShares) -> list[str]:
    return [
        token
        for word in _split_words(name)
        for token in _resolve_learned_tokens(word, token_rates)
    ]


def _resolve_learned_tokens(word: str, token_rates: TokenShares) -> tuple[str, ...]:
    """Resolve a word to known tokens, falling back to the word itself.

    A compound is only split if there is no remainder: `commentbox` becomes two tokens, but `commentary` stays unknown.
    """
    for candidate in (word, _CANONICAL_TOKENS.get(word)):
        if candidate in token_rates:
            return (candidate,)
    for split_index in range(min(len(word) - 2, _MAX_COMPOUND_PREFIX_LENGTH), 1, -1):
        if word[:split_index] in token_rates:
            for suffix in (word[split_index:], word[split_index:].removesuffix("s")):
                if suffix in token_rates:
                    return word[:split_index], suffix
    return (word,)


def _compute_attribute_features(
    attribute: str, token_rates: TokenShares
) -> tuple[float, ...]:
    name_stats = []
    for tokens in filter(
        None, (_tokenize_name(name, token_rates) for name in attribute.split())
    ):
        standalone, overall = zip(
            *(
                token_rates.get(token, (NEUTRAL_SHARE, NEUTRAL_SHARE))
                for token in tokens
            )
        )
        unknown_count = sum(token not in token_rates for token in tokens)
        name_stats.append(
            (
                min(standalone),
                min(overall),
                sum(standalone) / len(standalone),
                standalone[0],
                standalone[-1],
                unknown_count,
            )
        )
    if not name_stats:
        return *[NEUTRAL_SHARE] * 5, 0, NEUTRAL_SHARE
    return *min(name_stats), max(mean for _, _, mean, *_ in name_stats)
