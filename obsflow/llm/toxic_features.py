"""Dense features for toxicity prediction, computed only from a text and a lexicon.

Words are lowercased runs of letters, after normalizing obfuscations such as ``1d10t``. A word's terms are
the word itself and its stems, which let a lexicon match unseen inflections.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from obsflow.llm.arrays import TokenizedTexts, concat_texts, mix64

# Minimum term strengths for the mild, strong and certain tiers.
TIERS = (0.3, 0.55, 0.8)
FEATURES = (
    *(
        f"{kind}_{tier}"
        for tier in ("mild", "strong", "certain")
        for kind in ("hits", "density")
    ),
    "strength_density",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)

_STEM_BYTES = (8, 7, 6, 5, 4)
# Leetspeak symbols and the letters they replace. An asterisk can mask any letter.
_DISGUISES = b"013457@$!*"
_DISGUISED = b"oieastasi*"
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch tu toi ton tes vous votre tú tus usted ustedes vosotros"
# Non-ASCII quotation marks, dashes and other separators that can be adjacent to a word.
_WIDE_PUNCTUATION = " ¡«»¿–—‘’‚“”„…"


def _build_byte_mask(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode() + bytes(range(128, 256)))
_OBFUSCATION_MASK = _build_byte_mask(_DISGUISES)
_COUNTED_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "punctuation": string.punctuation,
    "exclamations": "!?",
}


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes (``terms``) and their ``strengths`` from 0 to 1, with one column per lexicon variant."""

    terms: np.ndarray
    strengths: np.ndarray

    def strongest(self, terms: np.ndarray) -> np.ndarray:
        """Return the maximum strength for each row of ``terms`` and each lexicon variant."""
        strength = np.zeros((len(terms), self.strengths.shape[1]))
        for column in terms.T if len(self.terms) else ():
            index = np.searchsorted(self.terms, column) % len(self.terms)
            matched = np.flatnonzero(self.terms[index] == column)
            strength[matched] = np.maximum(
                strength[matched], self.strengths[index[matched]]
            )
        return strength


def _lower(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    lowered = text.decode(errors="replace").lower()
    for char in _WIDE_PUNCTUATION:
        lowered = lowered.replace(char, " ")
    return lowered.encode()


def _deobfuscate_words(texts: Sequence[bytes]) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize and deobfuscate texts, returning the words and a mask of those that were obfuscated.

    Up to three consecutive symbols are treated as letters when surrounded by letters. At a word boundary,
    only a single symbol is converted, and only if it cannot be punctuation.
    """
    data, offsets = concat_texts([_lower(text) for text in texts])
    is_letter, is_symbol = (
        np.frombuffer(bytearray(data).translate(table), bool)
        for table in (_LETTER_MASK, _OBFUSCATION_MASK)
    )
    symbols = TokenizedTexts.marked(data, offsets, is_symbol)
    length = symbols.ends - symbols.starts
    after_letter = is_letter[symbols.starts - 1]
    before_letter = is_letter[symbols.ends]
    at_boundary = (
        (after_letter | before_letter)
        & (length == 1)
        & ~np.isin(data[symbols.starts], list(b"!*"))
    )
    is_obfuscation = (after_letter & before_letter & (length <= 3)) | at_boundary
    positions = np.concatenate(
        [symbols.starts[is_obfuscation & (length > i)] + i for i in range(3)]
    )

    data = data.copy()
    data[positions] = list(
        data[positions].tobytes().translate(bytes.maketrans(_DISGUISES, _DISGUISED))
    )
    is_letter[positions] = True
    words = TokenizedTexts.marked(data, offsets, is_letter)
    return (
        words,
        np.bincount(
            np.searchsorted(words.ends, positions, "right"), minlength=len(words.ends)
        )
        > 0,
    )


@dataclass(frozen=True)
class WordIndex:
    """Word index for a batch of texts. Word ``i`` belongs to text ``owner[i]``, and its terms are ``terms[kind[i]]``."""

    owner: np.ndarray
    kind: np.ndarray
    disguised: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> WordIndex:
        """Index ``texts``. A word's terms are its stems, longest first, then the word itself. Short words have no stems."""
        words, is_obfuscated = _deobfuscate_words(texts)
        encoded = pa.array(words.hashes()).dictionary_encode()
        vocab_idx = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        example_idx = np.empty(len(hashes), np.int64)
        example_idx[vocab_idx] = np.arange(len(vocab_idx))
        starts = words.starts[example_idx]
        lengths = (words.ends - words.starts)[example_idx]
        has_stem = lengths >= min(_STEM_BYTES)
        stems = [
            np.where(
                has_stem, mix64(words.read(starts, np.minimum(lengths, size))), hashes
            )
            for size in _STEM_BYTES
        ]
        text_idx = np.repeat(np.arange(len(texts)), words.counts)
        return cls(
            text_idx,
            vocab_idx,
            is_obfuscated,
            np.column_stack([*stems, hashes]).view(np.int64),
        )


def _distance_to_second_person(
    word_index: WordIndex, hits: np.ndarray, pronoun_positions: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each hit to the nearest second-person pronoun in its text, or infinity if none."""
    distance = np.full(len(hits), np.inf)
    for offset in (-1, 0) if len(pronoun_positions) else ():
        nearest = pronoun_positions[
            (np.searchsorted(pronoun_positions, hits) + offset) % len(pronoun_positions)
        ]
        same_text = word_index.owner[nearest] == word_index.owner[hits]
        distance = np.minimum(
            distance, np.where(same_text, np.abs(nearest - hits), np.inf)
        )
    return distance


def dense_features(
    texts: Sequence[bytes], lexicon: Lexicon, variants: np.ndarray
) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text using that text's lexicon variant. Empty texts produce all zeros."""
    word_index = WordIndex.of(texts)
    strengths = lexicon.strongest(word_index.terms)
    hits = np.flatnonzero(strengths.any(axis=1)[word_index.kind])
    hit_strengths = strengths[word_index.kind[hits], variants[word_index.owner[hits]]]
    pronoun_hashes = WordIndex.of([_SECOND_PERSON.encode()]).terms[:, -1]
    pronoun_positions = np.flatnonzero(
        np.isin(word_index.terms[:, -1], pronoun_hashes)[word_index.kind]
    )
    distance = _distance_to_second_person(word_index, hits, pronoun_positions)

    def sum_per_text(
        selection: np.ndarray | slice, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(word_index.owner[selection], weights, len(texts))

    word_counts = np.maximum(sum_per_text(slice(None)), 1)
    tier_hits = [sum_per_text(hits, hit_strengths >= tier) for tier in TIERS]
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    char_counts = {
        name: byte_counts[:, list(chars.encode())].sum(axis=1)
        for name, chars in _COUNTED_CHAR_CLASSES.items()
    }
    letter_counts = np.maximum(
        byte_counts[:, list(string.ascii_letters.encode())].sum(axis=1), 1
    )
    return np.column_stack(
        [
            *(
                feature
                for count in tier_hits
                for feature in (count, count / word_counts)
            ),
            sum_per_text(hits, hit_strengths**2) / word_counts,
            sum_per_text(pronoun_positions) / word_counts,
            sum_per_text(hits, hit_strengths / np.maximum(distance, 1)),
            char_counts["capitals"] / letter_counts,
            char_counts["punctuation"] / word_counts,
            char_counts["exclamations"] / word_counts,
            sum_per_text(word_index.disguised) / word_counts,
            sum_per_text(hits, hit_strengths * word_index.disguised[hits]),
        ]
    )
