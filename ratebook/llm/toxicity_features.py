"""Dense features for detecting abusive language, computed over whole texts."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratebook.llm.words import ALPHANUMERIC_TABLE, Words, concat_with_delimiters

# Common insults and profanity in English, German, French and Spanish. Training adds corpus-specific terms.
INSULTS = """
    arsehole asshole bastard bitch bullshit cretin crap cunt damn dickhead dumb dumbass fool fuck fucking idiot
    idiots imbecile jerk loser moron prick scumbag shit slut stupid twat wanker whore
    arschloch depp dummkopf hurensohn mistkerl scheiße schlampe trottel vollidiot wichser
    abruti connard connasse crétin enculé imbécile merde putain salaud salope
    cabrón estúpido gilipollas idiota imbécil joder mierda pendejo puta
"""
# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi ton tes vous votre vos
    tú tus contigo usted ustedes vosotros
"""

LEXICONS = ("insults", "words", "sure_words", "stems", "sure_stems")
FEATURES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in LEXICONS
        for measure in ("density", "count", "peak")
    ),
    "word_evidence_density",
    "stem_evidence_density",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "masked_letter_rate",
    "stretched_letter_rate",
    "words",
)

# Evidence is a log-likelihood ratio against the base rate. Terms rarely reach this threshold by chance.
STRONG_EVIDENCE_THRESHOLD = 12.0

_STEM_BYTES = (4, 5, 6, 7)
_PEAK_WINDOW_WORDS = 100
_LEETSPEAK_TABLE = ALPHANUMERIC_TABLE.translate(bytes.maketrans(b"013457", b"oieast"))


class Lexicon:
    """Lookup table from hashed terms to their evidence scores."""

    def __init__(self, terms: np.ndarray, evidence: np.ndarray):
        order = np.argsort(terms)
        self._terms = terms[order]
        self._evidence = evidence[order]
        self._flags = np.zeros(1 << 18, bool)
        self._flags[terms & (len(self._flags) - 1)] = True

    @classmethod
    def of(cls, words: str) -> "Lexicon":
        """Build a lexicon from a whitespace-separated word list."""
        terms = np.unique(TokenisedTexts(pa.array([words])).word_terms)
        return cls(terms, np.ones(len(terms)))

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `terms` found in the lexicon, and their evidence scores."""
        candidates = np.flatnonzero(self._flags[terms & (len(self._flags) - 1)])
        lexicon_indices = np.searchsorted(self._terms, terms[candidates], "right") - 1
        is_match = self._terms[lexicon_indices] == terms[candidates]
        return candidates[is_match], self._evidence[lexicon_indices[is_match]]


class TokenisedTexts:
    """A batch of texts tokenised into hashed words and stems, after lowercasing and leetspeak normalisation."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self.words = Words(pc.utf8_lower(texts), _LEETSPEAK_TABLE)
        self.word_terms = self.words.hashes.view(np.int64)

    @cached_property
    def stems(self) -> tuple[np.ndarray, np.ndarray]:
        """Word indices and prefix hashes of longer words, used to match inflected forms."""
        lengths = self.words.ends - self.words.starts
        word_indices = [np.flatnonzero(lengths > size) for size in _STEM_BYTES]
        terms = [
            self.words.prefix_hashes(indices, size)
            for indices, size in zip(word_indices, _STEM_BYTES)
        ]
        return np.concatenate(word_indices), np.concatenate(terms).view(np.int64)

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return a matrix with one row of `FEATURES` per text, using the learned `lexicon`."""
        insults, _ = Lexicon.of(INSULTS).find(self.word_terms)
        pronouns, _ = Lexicon.of(SECOND_PERSON).find(self.word_terms)
        words, word_evidence = lexicon.find(self.word_terms)
        stems, stem_evidence = lexicon.find(self.stems[1])
        stems = self.stems[0][stems]
        strong_words = words[word_evidence >= STRONG_EVIDENCE_THRESHOLD]
        strong_stems = stems[stem_evidence >= STRONG_EVIDENCE_THRESHOLD]

        n_words = np.maximum(self.words.counts, 1)
        columns = []
        for positions in map(
            np.unique, (insults, words, strong_words, stems, strong_stems)
        ):
            columns += [
                self._sum(positions) / n_words,
                self._sum(positions),
                self._peak(positions),
            ]
        columns += [
            self._sum(words, word_evidence) / n_words,
            self._sum(stems, stem_evidence) / n_words,
        ]
        columns += [
            self._sum(pronouns) / n_words,
            self._proximity(np.union1d(insults, strong_words), pronouns),
        ]
        return np.column_stack([*columns, *self._style_rates(), self.words.counts])

    def _sum(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(self.words.owners[positions], weights, len(self._texts))

    def _largest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        max_per_text = np.zeros(len(self._texts))
        np.maximum.at(max_per_text, self.words.owners[positions], values)
        return max_per_text

    def _peak(self, positions: np.ndarray) -> np.ndarray:
        """Return the maximum match count in a sliding window, so a long text cannot dilute an abusive passage."""
        window_ends = np.minimum(
            positions + _PEAK_WINDOW_WORDS,
            self.words.first[self.words.owners[positions] + 1],
        )
        return self._largest(
            positions,
            np.searchsorted(positions, window_ends)
            - np.arange(len(positions), dtype=float),
        )

    def _proximity(self, insults: np.ndarray, pronouns: np.ndarray) -> np.ndarray:
        """Return the inverse of the minimum distance, in words, between an insult and a second-person pronoun."""
        positions = np.union1d(insults, pronouns)
        is_insult_pronoun_pair = np.diff(np.isin(positions, pronouns)) & (
            np.diff(self.words.owners[positions]) == 0
        )
        return self._largest(
            positions[1:][is_insult_pronoun_pair],
            1 / np.diff(positions)[is_insult_pronoun_pair],
        )

    def _style_rates(self) -> list[np.ndarray]:
        data, starts = concat_with_delimiters(self._texts, after=b" ")

        def match_chars(characters: str) -> np.ndarray:
            return np.frombuffer(
                data.translate(bytes(chr(byte) in characters for byte in range(256))),
                bool,
            )

        byte_values = np.frombuffer(data, np.uint8)
        is_letter = match_chars(string.ascii_letters)
        is_upper = match_chars(string.ascii_uppercase)
        is_repeat = byte_values[1:] == byte_values[:-1]
        masks = (
            is_upper,
            is_upper[:-2] & is_upper[1:-1] & is_upper[2:],
            match_chars(string.punctuation),
            match_chars("!?"),
            is_letter[:-2] & match_chars(string.digits + "*@$!#")[1:-1] & is_letter[2:],
            is_letter[:-2] & is_repeat[:-1] & is_repeat[1:],
        )
        return [
            np.diff(np.searchsorted(np.flatnonzero(mask), starts)) / np.diff(starts)
            for mask in masks
        ]
