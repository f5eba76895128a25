"""Lexicon and regex labeling functions. Each votes for one label, toxic or clean, or abstains."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm.words import TokenizedTexts, tokenize_normalized

# Entries are lowercase words; a trailing `*` matches any suffix.
Lexicons = Mapping[str, Sequence[str]]

# Common abusive words in English, German, French and Spanish.
SEED_LEXICONS: Lexicons = {
    "insult": "idiot* moron* imbecil* stupid* dumb dumbass* loser* jerk jerks cretin*".split(),
    "contempt": "pathetic worthless disgusting despicable vile repulsive brainless".split(),
    "degrading": "scum scumbag* trash garbage filth vermin subhuman* clown clowns freak".split(),
    "profanity": "fuck* motherfuck* shit shitty bullshit bitch* asshole* bastard* cunt*".split(),
    "german": "arschloch* dummkopf* scheiß* trottel* vollidiot* abschaum wichser*".split(),
    "french": "connard* connasse* salope* salaud* abruti* crétin* imbécile* merde ordure*".split(),
    "spanish": "estúpid* imbécil gilipollas cabrón pendej* mierda escoria puta".split(),
}
# Patterns are matched against the lowercased text.
TOXIC_PATTERNS = {
    "name_calling": r"\byou(?:'re| are)?(?: (?:an?|so|such|just))* (?:idiot|fool|stupid|ugly|pig)",
    "threat": r"\b(?:kill|hurt|beat|shoot|destroy) (?:you|yourself)\b|\byou should die\b",
    "dismissal": r"\b(?:shut up|go to hell|drop dead|screw you|nobody likes you|i hate you)\b",
    "disguised_word": r"\b(?:f[*#@]+c?k|sh[*#1!]t|b[*#1!]tch|[1!]d[i1!][o0]t|id[1!][o0]t|a\$\$)",
}
CLEAN_PATTERNS = {
    "courtesy": r"\b(?:thank you|thanks|kind regards|danke|merci|gracias)\b"
}
PATTERNS = TOXIC_PATTERNS | CLEAN_PATTERNS
CLEAN_LABELING_FUNCTIONS = frozenset([*CLEAN_PATTERNS, "no_hits", "stray_hits"])
HIGH_DENSITY_THRESHOLD = 0.01
LOW_DENSITY_THRESHOLD = 0.003


class MatchStats(NamedTuple):
    """Labeling function inputs for a text batch; `hits` and `matches` have one array per name."""

    words: TokenizedTexts
    hits: dict[str, np.ndarray]
    all_hits: np.ndarray
    distinct_hits: np.ndarray
    matches: dict[str, np.ndarray]

    def votes(self) -> dict[str, np.ndarray]:
        """Return, for each labeling function, a boolean mask of the texts it votes on."""
        density = self.all_hits / np.maximum(self.words.counts, 1)
        aggregate_votes = {
            "repeated_hits": self.all_hits >= 2,
            "varied_hits": self.distinct_hits >= 3,
            "dense_hits": (self.all_hits >= 2) & (density >= HIGH_DENSITY_THRESHOLD),
            "stray_hits": (self.all_hits > 0) & (density < LOW_DENSITY_THRESHOLD),
            "no_hits": self.all_hits == 0,
        }
        lexicon_votes = {
            f"{name}_lexicon": hits > 0 for name, hits in self.hits.items()
        }
        return lexicon_votes | self.matches | aggregate_votes


def compute_match_stats(texts: pa.Array, lexicons: Lexicons) -> MatchStats:
    """Compute lexicon hits and pattern matches per text, looking up each distinct word once."""
    tokens = tokenize_normalized(texts)
    lowercased = pc.ascii_lower(texts)
    entries = [entry for lexicon in lexicons.values() for entry in lexicon]
    hit_positions = np.flatnonzero(
        _matches_lexicon(tokens.vocabulary, entries)[tokens.ids]
    )
    rows = tokens.owners()[hit_positions]
    word_ids = tokens.ids[hit_positions]
    hit_words = tokens.vocabulary.take(word_ids)

    def count_per_text(hit_rows: np.ndarray) -> np.ndarray:
        return np.bincount(hit_rows, minlength=len(texts))

    return MatchStats(
        tokens,
        hits={
            name: count_per_text(rows[_matches_lexicon(hit_words, lexicons[name])])
            for name in lexicons
        },
        all_hits=count_per_text(rows),
        distinct_hits=count_per_text(np.unique([rows, word_ids], axis=1)[0]),
        matches={
            name: _matches(lowercased, pattern) for name, pattern in PATTERNS.items()
        },
    )


def get_labeling_function_names(lexicons: Lexicons) -> list[str]:
    """Return the labeling function names for these lexicons, in `MatchStats.votes` order."""
    return list(compute_match_stats(pa.array([""]), lexicons).votes())


def _matches_lexicon(words: pa.Array, entries: Sequence[str]) -> np.ndarray:
    patterns = (
        rf"\Q{entry[:-1]}\E" if entry[-1] == "*" else rf"\Q{entry}\E$"
        for entry in entries
    )
    return _matches(words, f"^(?:{'|'.join(patterns) or '$'})")


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
