"""Lexicon and regex voters (labelling functions) for toxicity, and lexicon induction from labels.

A term is either a stem (a prefix of a longer word) with a leading space, or a whole word with a
space on both sides. The padding lets terms be matched as substrings of normalised text.
"""

import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.llm.tasks import Batches, slice_by_bytes, map_batches

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
SLICE_BYTES = 4 << 20
# Minimum log-likelihood gain for adding a term to an induced lexicon; rarely reached by chance.
MIN_GAIN = 8.0
# Minimum fraction of the texts containing a term that must be toxic for it to be a candidate.
MIN_PRECISION = 1 / 3

_SEPARATORS = (string.punctuation + string.whitespace).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_TYPOGRAPHIC_MARKS = "¡¿«»“”„‘’…–—\N{NO-BREAK SPACE}"


@dataclass(frozen=True)
class Voter:
    """Votes toxic on at least ``min_hits`` term or RE2 pattern hits, and abstains otherwise."""

    name: str
    # Initial precision estimate. The label model replaces it with a fitted value.
    precision: float
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    min_hits: int = 1


def make_lexicon_voter(name: str, precision: float, entries: str) -> Voter:
    """Build a voter from space-separated words, where a trailing ``*`` matches any suffix."""
    words = [f" {entry.rstrip('*')} " for entry in entries.split()]
    stems = [f" {entry[:-1]}" for entry in entries.split() if entry.endswith("*")]
    return Voter(name, precision, (*words, *stems))


# Common insults, profanity and abusive phrases, used to bootstrap training when labels are scarce.
_LEXICONS = (
    make_lexicon_voter(
        "stupidity",
        0.8,
        "idiot idiots idiotic moron morons moronic imbecile* stupid dimwit*",
    ),
    make_lexicon_voter(
        "contempt", 0.7, "loser losers pathetic worthless clown clowns jerk jerks"
    ),
    make_lexicon_voter("disgust", 0.7, "scum scumbag* trash disgusting filthy vermin"),
    make_lexicon_voter(
        "profanity",
        0.8,
        "fuck* motherfuck* shit shitty bullshit asshole* bitch* bastard*",
    ),
    make_lexicon_voter(
        "german insults", 0.8, "arschloch dummkopf vollidiot* abschaum mistkerl wichser"
    ),
    make_lexicon_voter(
        "french insults",
        0.8,
        "connard* connasse* salaud* salope* abruti* crétin* imbécile*",
    ),
    make_lexicon_voter(
        "spanish insults", 0.8, "idiota* imbécil estúpido* gilipollas cabrón pendejo*"
    ),
)
SEED_VOTERS = (
    *_LEXICONS,
    # Accuracies are learned from voter agreement, so disjoint lexicons need an overlapping voter.
    Voter(
        "any insult", 0.7, tuple(term for voter in _LEXICONS for term in voter.terms)
    ),
    Voter(
        "threat",
        0.8,
        pattern=r"(?i)(kill yourself|hope you die|(i will|i'll) (kill|hurt) you)",
    ),
    Voter(
        "dismissal", 0.5, pattern=r"(?i)(shut up|go to hell|nobody likes you|you suck)"
    ),
    Voter(
        "masked profanity",
        0.7,
        pattern=r"(?i)(f[*#@]+c?k|sh[*#!1]t\s|b[*#!1]tch|id[*1]ot)",
    ),
    Voter("shouting", 0.1, pattern=r"([A-Z]{3,}[ !]+){4}"),
)


def normalize(text: str | None) -> str:
    """Lowercase the text, pad it with spaces and replace punctuation with spaces."""
    normalized = f" {text or ''} ".lower().encode().translate(_TO_SPACES).decode()
    if not normalized.isascii():
        for mark in _TYPOGRAPHIC_MARKS:
            normalized = normalized.replace(mark, " ")
    return normalized


@dataclass(frozen=True)
class Hits:
    """A sparse matrix of signal counts per text, in coordinate (COO) format."""

    rows: np.ndarray
    signals: np.ndarray
    counts: np.ndarray


class Matcher:
    """Matches signals in texts. Signals are indexed in order: terms first, then regex patterns."""

    def __init__(self, terms: Sequence[str], patterns: Sequence[str] = ()) -> None:
        self.terms = list(terms)
        self.patterns = list(patterns)

    def __len__(self) -> int:
        return len(self.terms) + len(self.patterns)

    def find(self, texts: pa.Array) -> Hits:
        """Count term matches in one pass over each text. A pattern counts at most once per text."""
        automaton = ahocorasick.Automaton()
        for signal_index, term in enumerate(self.terms):
            automaton.add_word(term, signal_index)
        automaton.make_automaton()
        width, flat_indices = max(len(self), 1), []
        for row, text in enumerate(texts if self.terms else []):
            normalized = normalize(text.as_py())
            flat_indices += [
                row * width + term_index
                for end, term_index in automaton.iter(normalized)
                if normalized[end] == " " or normalized[end + 1] != " "
            ]
        for signal_index, pattern in enumerate(self.patterns, len(self.terms)):
            matched_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern).fill_null(False)
            )
            flat_indices += [
                row * width + signal_index for row in matched_rows.to_pylist()
            ]
        flat_indices, counts = np.unique(
            np.array(flat_indices, np.int64), return_counts=True
        )
        return Hits(flat_indices // width, flat_indices % width, counts)


def build_matcher(voters: Sequence[Voter], extra_terms: Iterable[str] = ()) -> Matcher:
    """Build a matcher for all the voters' terms and patterns, plus ``extra_terms``."""
    terms = {term for voter in voters for term in voter.terms} | set(extra_terms)
    return Matcher(
        sorted(terms), sorted({voter.pattern for voter in voters if voter.pattern})
    )


def cast_votes(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    """Return a bitmask for each text, with bit i set if voter i votes toxic."""
    matcher = build_matcher(voters)
    signals = [*matcher.terms, *matcher.patterns]
    hits = matcher.find(texts)
    votes = np.zeros(len(texts), np.int64)
    for voter_index, voter in enumerate(voters):
        voter_signals = {*voter.terms, voter.pattern}
        is_voter_hit = np.array([signal in voter_signals for signal in signals], bool)[
            hits.signals
        ]
        hit_counts = np.bincount(hits.rows, hits.counts * is_voter_hit, len(texts))
        votes[hit_counts >= voter.min_hits] |= 1 << voter_index
    return votes


def select_predictive_terms(sample: DataFrame, limit: int) -> list[str]:
    """Return the terms most associated with toxicity, ranked by log-likelihood ratio.

    ``sample`` has columns ``(text, toxic)``, where ``toxic`` is a probability.
    """
    base_rate = sample.agg(F.avg("toxic")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return []
    schema = "term string, texts long, toxic long"
    batch_counts = map_batches(sample.select("text", "toxic"), _count_terms, schema)
    totals = batch_counts.groupBy("term").sum().toDF(*batch_counts.columns)
    toxic_counts = F.col("toxic")
    text_counts = F.col("texts")
    is_eligible = (toxic_counts >= 2) & (
        toxic_counts >= max(MIN_PRECISION, base_rate) * text_counts
    )
    ranked_terms = totals.filter(is_eligible).orderBy(
        _log_likelihood_gain(toxic_counts, text_counts, base_rate, F.log).desc(), "term"
    )
    return [row.term for row in ranked_terms.take(limit)]


def induce_lexicons(terms: Sequence[str], hits: Hits, toxic: np.ndarray) -> list[Voter]:
    """Induce a whole-word lexicon and one per stem length, each greedily covering the toxic texts.

    Two additional voters require multiple hits across the combined lexicons. The voters overlap
    heavily, and the label model is responsible for detecting those dependencies.
    """
    is_word = np.array([term.endswith(" ") for term in terms], bool)
    term_lengths = np.array([len(term.strip()) for term in terms], int)
    term_masks = {"induced words": is_word} | {
        f"induced stems of {length}": np.where(
            is_word, term_lengths <= length, term_lengths == length
        )
        for length in STEM_LENGTHS
    }
    covers = {
        name: _greedy_cover(hits, toxic, term_mask)
        for name, term_mask in term_masks.items()
    }
    voters = [
        Voter(name, 0.8, tuple(terms[i] for i in cover))
        for name, cover in covers.items()
    ]
    all_terms = tuple(sorted({term for voter in voters for term in voter.terms}))
    # Drop any term that has another term as a prefix, to avoid counting a word twice.
    root_terms = tuple(
        term for term in all_terms if sum(map(term.startswith, all_terms)) == 1
    )
    voters += [
        Voter(f"{count} induced terms", 0.9, root_terms, min_hits=count)
        for count in (2, 3)
    ]
    return [voter for voter in voters if voter.terms]


def _greedy_cover(hits: Hits, toxic: np.ndarray, term_mask: np.ndarray) -> list[int]:
    """Repeatedly select the highest-gain term on uncovered texts until none reaches MIN_GAIN."""
    rows = hits.rows[term_mask[hits.signals]]
    terms = hits.signals[term_mask[hits.signals]]
    uncovered = np.ones(len(toxic), bool)
    cover = []
    while len(terms):
        base_rate = (toxic[uncovered].sum() + 1) / (uncovered.sum() + 2)
        text_counts = np.bincount(terms)
        toxic_counts = np.bincount(terms, toxic[rows])
        is_eligible = (toxic_counts >= 3) & (
            toxic_counts >= max(MIN_PRECISION, base_rate) * text_counts
        )
        gains = (
            _log_likelihood_gain(toxic_counts, text_counts, base_rate, np.log)
            * is_eligible
        )
        if gains.max() < MIN_GAIN:
            break
        cover.append(int(gains.argmax()))
        uncovered[rows[terms == cover[-1]]] = False
        rows, terms = rows[uncovered[rows]], terms[uncovered[rows]]
    return cover


def _log_likelihood_gain(
    toxic_counts: Column | np.ndarray,
    text_counts: Column | np.ndarray,
    base_rate: float,
    log,
):
    """Return the log-likelihood gain of a term-specific toxicity rate over the base rate."""
    rate = (toxic_counts + 0.1) / (text_counts + 0.2)
    return toxic_counts * log(rate / base_rate) + (text_counts - toxic_counts) * log(
        (1 - rate) / (1 - base_rate)
    )


def _count_terms(batches: Batches):
    for batch in slice_by_bytes(batches, "text", SLICE_BYTES):
        text_counts, toxic_counts = Counter(), Counter()
        for text, toxic_prob in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True
        ):
            words = [f" {word} " for word in set(normalize(text).split())]
            terms = set(words)
            for length in STEM_LENGTHS:
                words = [word for word in words if len(word) > length + 2]
                terms.update([word[: length + 1] for word in words])
            text_counts.update(terms)
            if toxic_prob >= 0.5:
                toxic_counts.update(terms)
        yield [
            list(text_counts),
            list(text_counts.values()),
            [toxic_counts.get(term, 0) for term in text_counts],
        ]
