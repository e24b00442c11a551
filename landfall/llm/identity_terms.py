"""Identity term substitution for counterfactual scoring of texts across demographic groups."""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc

# Identity terms grouped by category and part of speech. Terms in the same row are interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("cisgender", "female", "male", "nonbinary", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "american",
        "canadian",
        "chinese",
        "indian",
        "japanese",
        "mexican",
        "nigerian",
        "russian",
    ),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)


class IdentitySwapper:
    """Replaces each identity term in a lowercase text with another from the same category."""

    def __init__(self, categories: Sequence[Sequence[str]]):
        self._others = {
            term.lower(): [
                other.lower() for other in (*category[index + 1 :], *category[:index])
            ]
            for category in categories
            if len(category) > 1
            for index, term in enumerate(category)
        }
        self._terms = "|".join(
            map(re.escape, sorted(self._others, key=len, reverse=True))
        )
        self._pattern = re.compile(rf"\b(?:{self._terms or '(?!)'})\b")

    def sentences_with_terms(self, texts: pa.Array) -> list[str]:
        """Return the distinct lowercased sentences that contain an identity term."""
        sentences = pc.split_pattern_regex(
            pc.utf8_lower(texts), r"[.!?]\s|\n"
        ).flatten()
        has_term = pc.match_substring_regex(
            sentences, rf"(^|\PL)({self._terms})($|\PL)"
        )
        return sentences.filter(has_term).unique().to_pylist()

    def counterfactuals(self, text: str) -> list[str]:
        """Return enough variants of a text to replace each identity term with all its alternatives.

        The list is empty if the text contains no identity terms.
        """
        n_variants = max(
            (len(self._others[term]) for term in self._pattern.findall(text)), default=0
        )
        return [self._swap(text, variant_index) for variant_index in range(n_variants)]

    def _swap(self, text: str, variant_index: int) -> str:
        def get_replacement(match: re.Match) -> str:
            alternatives = self._others[match[0]]
            return alternatives[variant_index % len(alternatives)]

        return self._pattern.sub(get_replacement, text)
