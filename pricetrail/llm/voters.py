"""Cheap, noisy labelling functions (voters) for toxicity. Each flags a text or abstains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetrail.llm.text import lookup_term_ids

# Limited because the label model stores a count for every observed combination of votes.
MAX_VOTERS = 18

# Common abusive terms in English, grouped by category.
LEXICONS = {
    "stupidity": "cretin dimwit dumb halfwit idiot idiotic idiots imbecile moron morons stupid",
    "worthlessness": "deadbeat loser losers lowlife pathetic useless worthless",
    "filth": "filth garbage parasite scum scumbag trash vermin",
    "disgust": "despicable disgusting hideous repulsive revolting ugly vile",
    "ridicule": "buffoon clown clowns creep fool freak jerk weirdo",
    "profanity": "asshole bastard bitch bullshit crap fuck fucking shit",
}

# RE2 patterns for hostile phrases.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|an? (?:complete|total))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|punch|stab) you(?:rself)?|hope you die|watch your back)\b",
    "hatred": r"(?i)\b(?:i|we) (?:hate|despise|loathe) (?:you|them|all)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[i1]d[i1]0t|m0r[o0]n)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{2,} [A-Z]{3,}!",
}


@dataclass(frozen=True)
class Voters:
    """Labelling functions: `lexicons` match any of their lowercase words, `patterns` a regex."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self) -> None:
        if len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"Use at most {MAX_VOTERS} voters; similar ones can be merged."
            )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @property
    def words(self) -> list[str]:
        return sorted({word for lexicon in self.lexicons.values() for word in lexicon})

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text, with bit `i` set if voter `names[i]` matches."""
        words = self.words
        term_ids = lookup_term_ids(texts, pa.array(words, pa.large_string()))
        votes = [
            term_ids.sums(np.isin(words, list(lexicon))[term_ids.values]) > 0
            for lexicon in self.lexicons.values()
        ]
        votes += [
            np.asarray(pc.match_substring_regex(texts, p))
            for p in self.patterns.values()
        ]
        return (1 << np.arange(len(votes))) @ np.array(votes, np.int64).reshape(
            -1, len(texts)
        )


ENGLISH_VOTERS = Voters(
    {name: words.split() for name, words in LEXICONS.items()}, PATTERNS
)
