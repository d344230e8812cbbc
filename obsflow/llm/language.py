"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram vector is the element-wise product of its letter
vectors, each rotated by its distance from the n-gram's end. A text's profile is the sum of its n-gram vectors,
and a language's prototype is the sum of its text profiles. Texts are classified by highest cosine similarity.

Each n-gram is weighted by the rounded square root of its count, so that one repeated word cannot
dominate a profile. All sums are integers, which makes results independent of summation order.

Similarity grows with a text's size, defined as its effective number of distinct n-grams: a text typically scores
``sqrt(size / (size + half_size))`` against its own language. ``half_size`` is fitted per language.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    expm1,
    median,
    posexplode,
    sort_array,
    struct,
)

from obsflow.llm.arrays import document_chunks, mix64, text_chunks
from obsflow.llm.tables import small_buffers

UNDETERMINED = "und"
# Prototypes are collected and sent to every task, so cap their number. More labels than this indicate bad input.
MAX_LANGUAGES = 1_000

_CHUNK_BYTES, _CHUNK_TEXTS = 2**20, 512
_NGRAMS_PER_STEP = 512
# Scripts with thousands of letters share few n-grams. Chunks are halved until the count matrix fits this limit.
_MAX_CELLS = 2**23
_GAP, _TEXT_END = 0, 1
# Cosine tolerance in standard deviations of the noise from random letter vectors, each 1 / sqrt(dimensions).
_DEVIATIONS = 3


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _letters(text: bytes) -> set[str]:
    return set(filter(str.isalpha, set(text.decode(errors="replace").lower())))


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as profiles of length ``dimensions``. Letter vectors are hash-based, so any script works."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64 or not 1 <= self.ngram <= 3:
            raise ValueError(
                "dimensions must be a positive multiple of 64, and ngram 1, 2 or 3"
            )

    def _ngrams(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct n-grams as code point rows, and each occurrence's flat index in a text-by-n-gram matrix."""
        lowercased = (
            text.decode(errors="replace").lower().replace(chr(_TEXT_END), " ")
            for text in texts
        )
        code_points = np.frombuffer(
            "".join(f" {text} {chr(_TEXT_END)}" for text in lowercased).encode(
                "utf-32-le"
            ),
            np.int32,
        )
        symbol_lookup = np.zeros(code_points.max() + 1, np.int64)
        letters = [
            point
            for point in np.flatnonzero(np.bincount(code_points)).tolist()
            if chr(point).isalpha()
        ]
        symbol_lookup[[_TEXT_END, *letters]] = [_TEXT_END, *letters]
        symbols = symbol_lookup[code_points]
        symbols = symbols[(symbols != _GAP) | (np.roll(symbols, 1) != _GAP)]

        codes = symbols
        for shift in range(1, self.ngram):
            codes = codes << 21 | np.roll(symbols, -shift)
        codes, index = _factorize(codes)
        lengths = np.diff(np.flatnonzero(symbols == _TEXT_END), prepend=-1)
        ngrams = (codes[:, None] >> 21 * np.arange(self.ngram)[::-1]) % 2**21
        return ngrams, np.repeat(np.arange(len(texts)) * len(codes), lengths) + index

    def _weigh(
        self, texts: Sequence[bytes], offset: int = 0
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, distinct n-grams and text-by-n-gram weight matrix for consecutive chunks of texts."""
        ngrams, flat_idx = self._ngrams(texts)
        if len(texts) > 1 and len(texts) * len(ngrams) > _MAX_CELLS:
            mid = len(texts) // 2
            yield from self._weigh(texts[:mid], offset)
            yield from self._weigh(texts[mid:], offset + mid)
            return
        counts = (
            np.bincount(flat_idx, minlength=len(texts) * len(ngrams))
            .astype(np.float32)
            .reshape(len(texts), -1)
        )
        counts[:, (ngrams == _TEXT_END).any(axis=1) | (ngrams == _GAP).all(axis=1)] = 0
        yield slice(offset, offset + len(texts)), ngrams, np.rint(
            np.sqrt(counts, out=counts), out=counts
        )

    def profiles(
        self, texts: Sequence[bytes], membership: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one profile per text, or one summed profile per row of the 0/1 group-by-text ``membership`` matrix.

        Letters are lowercased and runs of non-letters collapse to one gap. A text without letters has a zero profile.
        """
        chunks = self._weigh(texts)
        if membership is None:
            return np.vstack(
                [self._bundle(ngrams, weights) for _, ngrams, weights in chunks]
            )
        return sum(
            self._bundle(ngrams, membership[:, rows] @ weights)
            for rows, ngrams, weights in chunks
        )

    def sized_profiles(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the profile and effective size of each text. Repeating content does not increase the size."""
        profiles, sizes = [], []
        for _, ngrams, weights in self._weigh(texts):
            profiles.append(self._bundle(ngrams, weights))
            total, sum_squares = (
                values.sum(axis=1, dtype=np.float64) for values in (weights, weights**2)
            )
            sizes.append(total**2 / np.maximum(sum_squares, 1))
        return np.vstack(profiles), np.concatenate(sizes)

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one row of random bits per code point. 0 encodes +1 and 1 encodes -1, so XOR is multiplication."""
        streams = mix64(code_points + (self.seed << 21))[:, None] + np.arange(
            self.dimensions // 64, dtype=np.uint64
        )
        return np.unpackbits(mix64(streams).view(np.uint8), axis=1)

    def _bundle(self, ngrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the n-gram vectors for each row of ``weights``."""
        alphabet, letter_idx = np.unique(ngrams, return_inverse=True)
        vectors = self.letter_vectors(alphabet)
        rotated = [
            np.packbits(np.roll(vectors, shift, axis=1), axis=1)
            for shift in reversed(range(self.ngram))
        ]
        negative_sums = np.zeros((len(weights), self.dimensions), np.float32)
        for start in range(0, len(ngrams), _NGRAMS_PER_STEP):
            batch = slice(start, start + _NGRAMS_PER_STEP)
            ngram_bits = np.bitwise_xor.reduce(
                [table[column] for table, column in zip(rotated, letter_idx[batch].T)]
            )
            negative_sums += weights[:, batch] @ np.unpackbits(
                ngram_bits, axis=1
            ).astype(np.float32)
        return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_sums


@dataclass(frozen=True)
class LanguageCalibration:
    """Per-language statistics: the text size at which the squared cosine is 0.5, and the letters seen in training."""

    half_size: float
    letters: frozenset[str]


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model with one row of ``prototypes`` per language and any available calibrations in ``standards``."""

    encoder: NgramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray
    standards: Mapping[str, LanguageCalibration] = field(default_factory=dict)

    def closest(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's closest language and its cosine similarity, with negative values clipped to 0."""
        return self._closest_to(self.encoder.profiles(texts))

    def recognized(
        self, texts: Sequence[bytes], min_score: float, min_score_ratio: float
    ) -> list[str | None]:
        """Return each text's closest language, or None if it fails the thresholds described in ``keep_languages``."""
        profiles, sizes = self.encoder.sized_profiles(texts)
        tolerance = _DEVIATIONS / self.encoder.dimensions**0.5
        predictions = []
        for text, size, language, score in zip(
            texts, sizes, *self._closest_to(profiles)
        ):
            is_match = score >= min_score
            if calibration := self.standards.get(language):
                expected = (size / (size + calibration.half_size)) ** 0.5
                is_match = score >= min_score_ratio * expected - tolerance and (
                    is_match or _letters(text) <= calibration.letters
                )
            predictions.append(language if is_match else None)
        return predictions

    def _closest_to(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms = np.outer(
            np.linalg.norm(profiles, axis=1), np.linalg.norm(self.prototypes, axis=1)
        )
        cosines = np.divide(
            profiles @ self.prototypes.T,
            norms,
            out=np.full(norms.shape, -3.0),
            where=norms > 0,
        )
        cosines = np.column_stack([cosines, np.full(len(profiles), -2.0)])
        return np.array([*self.languages, UNDETERMINED], object)[
            cosines.argmax(axis=1)
        ], cosines.max(axis=1).clip(0, 1)


def _select_labelled_texts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    return (
        docs.select(col(text_col).cast("string"), col(lang_col).cast("string"))
        .toDF("text", "lang")
        .dropna()
    )


def fit_prototypes(
    docs: DataFrame,
    encoder: NgramEncoder | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Fit each language's prototype by summing its full-text profiles. This is sufficient for ``identify_languages``.

    Rows without a language or without letters are ignored, and duplicate rows count each time.
    If no rows remain, the model has no languages.
    """
    encoder = encoder or NgramEncoder()

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows, chunk in document_chunks(batches, _CHUNK_BYTES, _CHUNK_TEXTS):
            labels = rows["lang"].dictionary_encode()
            membership = (
                np.arange(len(labels.dictionary))[:, None] == labels.indices.to_numpy()
            ).astype(np.float32)
            for language, profile in zip(
                labels.dictionary.to_pylist(), encoder.profiles(chunk, membership)
            ):
                if profile.any():
                    sums[language] = sums.get(language, 0) + profile.astype(np.int64)
            if len(sums) > MAX_LANGUAGES:
                raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
        if sums:
            yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})

    prototypes_df = (
        _select_labelled_texts(docs, text_col, lang_col)
        .mapInArrow(sum_profiles, "lang STRING, profile ARRAY<BIGINT>")
        .select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("entry"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "entry")))["entry"])
        .orderBy("lang")
    )
    with small_buffers(docs.sparkSession):
        prototype_rows = prototypes_df.take(MAX_LANGUAGES + 1)
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    prototypes = np.array(
        [prototype for _, prototype in prototype_rows], np.float64
    ).reshape(-1, encoder.dimensions)
    return LanguageProfiles(
        encoder, tuple(language for language, _ in prototype_rows), prototypes
    )


def fit_languages(
    docs: DataFrame,
    encoder: NgramEncoder | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Run ``fit_prototypes``, then calibrate each language in a second pass over the same texts.

    Each text is compared with its leave-one-out prototype to estimate ``half_size``. The median estimate is used,
    so a minority of mislabelled texts cannot lower the threshold. A language with a single text is not calibrated.
    """
    model = fit_prototypes(docs, encoder, text_col, lang_col)

    def compute_calibration_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunk in document_chunks(batches, _CHUNK_BYTES, _CHUNK_TEXTS):
            profiles, sizes = model.encoder.sized_profiles(chunk)
            labels = rows["lang"].dictionary_encode()
            for index, language in enumerate(labels.dictionary.to_pylist()):
                row_idx = np.flatnonzero(labels.indices.to_numpy() == index)
                text_profiles = profiles[row_idx]
                leave_one_out = (
                    model.prototypes[model.languages.index(language)] - text_profiles
                )
                norms = np.linalg.norm(text_profiles, axis=1) * np.linalg.norm(
                    leave_one_out, axis=1
                )
                dot_products = (text_profiles * leave_one_out).sum(axis=1)
                is_positive = dot_products > 0
                half_sizes = sizes[row_idx][is_positive] * (
                    (norms[is_positive] / dot_products[is_positive]) ** 2 - 1
                )
                # Rounded logarithms have low cardinality, which keeps the median's aggregation state small.
                log_half_sizes = np.log1p(half_sizes).round(2).tolist()
                letters = list(_letters(b" ".join(chunk[row] for row in row_idx)))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(log_half_sizes) + len(letters)),
                        "level": pa.array(
                            log_half_sizes + [None] * len(letters), pa.float64()
                        ),
                        "letter": pa.array(
                            [None] * len(log_half_sizes) + letters, pa.string()
                        ),
                    }
                )

    stats_df = (
        _select_labelled_texts(docs, text_col, lang_col)
        .filter(col("lang").isin(list(model.languages)))
        .mapInArrow(
            compute_calibration_stats, "lang STRING, level DOUBLE, letter STRING"
        )
        .groupBy("lang")
        .agg(
            expm1(median("level")).alias("half_size"),
            collect_set("letter").alias("letters"),
        )
        .dropna()
    )
    with small_buffers(docs.sparkSession):
        stats = stats_df.collect()
    return replace(
        model,
        standards={
            row.lang: LanguageCalibration(row.half_size, frozenset(row.letters))
            for row in stats
        },
    )


def _predict_language(text: Column, profiles: LanguageProfiles) -> Column:
    def classify(texts: pa.Array) -> pa.Array:
        languages = np.empty(len(texts), object)
        scores = np.empty(len(texts))
        for rows, chunk in text_chunks(texts, _CHUNK_BYTES, _CHUNK_TEXTS):
            languages[rows], scores[rows] = profiles.closest(chunk)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    # Marked as nondeterministic only so that the optimizer does not inline the UDF into filters and run it twice.
    classify_udf = arrow_udf(
        classify, "lang_pred STRING, score DOUBLE"
    ).asNondeterministic()
    return classify_udf(text.cast("string"))


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the full text, and ``score``, its cosine similarity.

    Null texts and texts without letters get ``"und"`` with score 0, as do all texts if the model has no
    languages. Ties go to the first language in code point order. Rows are neither deduplicated nor dropped.
    """
    scored = docs.withColumn("lang_pred", _predict_language(col(text_col), profiles))
    return scored.withColumns(
        {"lang_pred": col("lang_pred.lang_pred"), "score": col("lang_pred.score")}
    )


def keep_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.1,
    text_col: str = "text",
    min_score_ratio: float = 0.4,
) -> DataFrame:
    """Filter to rows that ``identify_languages`` assigns to one of ``languages`` (default: all fitted languages).

    A text must reach ``min_score_ratio`` times the expected cosine for its language and size. It must also reach
    ``min_score``, which rules out chance matches. That check is waived if it uses only the language's letters,
    since a word or two cannot pass it. Uncalibrated languages use ``min_score`` alone. Columns are unchanged.
    """

    def classify(texts: pa.Array) -> pa.Array:
        predictions = []
        for _, chunk in text_chunks(texts, _CHUNK_BYTES, _CHUNK_TEXTS):
            predictions += profiles.recognized(chunk, min_score, min_score_ratio)
        return pa.array(predictions, pa.string())

    language = arrow_udf(classify, "STRING").asNondeterministic()(
        col(text_col).cast("string")
    )
    classified = docs.select(struct("*").alias("row"), language.alias("language"))
    is_target_language = col("language").isin(
        list(profiles.languages if languages is None else languages)
    )
    return classified.filter(is_target_language).select("row.*")
