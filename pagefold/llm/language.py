"""Word-level language identification with support for code-switched text.

A conditional random field (CRF) labels each word from its affixes, character n-grams and a lexicon, and
learns the language transition weights between adjacent words. It is trained on a bounded sample;
inference takes a single pass over the texts with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    struct,
    try_element_at,
    xxhash64,
)

from pagefold.llm.batches import (
    RaggedArray,
    DictionaryEncodedWords,
    bounded_slices,
    list_array,
    map_texts,
    hash64,
    concat_ranges,
    run_starts,
    struct_array,
    sanitize_utf8,
)
from pagefold.llm.crf import LinearChainCRF, Features
from pagefold.operators.skew import top_per_group

UNDETERMINED = "und"
RESULT_TYPE = "struct<lang string, score double, spans array<struct<start long, end long, lang string>>>"

_HASH_BITS = 16
# Matches up to 120 characters ending at a word boundary, or splits at 120 for scripts without spaces.
_PASSAGE = r"(?s)\S.{0,119}(?=\s|$)|\S{1,120}"
_PASSAGES_PER_CHAIN = 4
# Text without spaces is labelled in chunks of this size, so that language switches can still be detected.
_MAX_WORD_BYTES = 48
_LETTERS_PER_BATCH = 2**16
# Limit on text bytes times languages per batch, which bounds the size of the probability matrices.
_MAX_CELLS = 2**25


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its ``languages``, a ``lexicon`` of sorted word hashes, and the CRF (``field``)."""

    languages: list[str]
    lexicon: np.ndarray
    field: LinearChainCRF


def train_language_model(
    labelled: DataFrame, passages_per_language: int = 1000, max_languages: int = 300
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

    Training uses at most ``passages_per_language`` distinct passages of up to 120 characters, sampled
    by hash from anywhere in the texts. Passages from all languages are concatenated in random order to produce
    code-switched text with word-level labels. Raises ``ValueError`` if there are more than ``max_languages``.
    """
    sample = _sample_passages(labelled, passages_per_language, max_languages)
    languages, passage_labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    words = DictionaryEncodedWords.of(
        RaggedArray.of_bytes(sample["passage"].combine_chunks()), _MAX_WORD_BYTES
    )
    vocabulary, passages, _ = _extract_alphabetic_words(words)
    hashes, counts = np.unique(
        _hash_words(vocabulary)[passages.values], return_counts=True
    )
    lexicon = hashes[counts > 1]
    sequences = RaggedArray(
        passages.values,
        np.append(passages.starts[::_PASSAGES_PER_CHAIN], len(passages.values)),
    )
    shape = (max(len(languages), 1), 2**_HASH_BITS + len(lexicon) + 1)
    labels = passage_labels[passages.owners]
    crf = LinearChainCRF.fit(
        _extract_features(vocabulary, lexicon),
        sequences,
        labels,
        shape,
        penalty=1.0,
        steps=25,
    )
    return LanguageModel(languages.tolist(), lexicon, crf)


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return the dominant language of a text as a struct of ``lang``, ``score`` and ``spans``.

    ``score`` is the expected fraction of the text's letters in that language; ties are broken
    alphabetically. ``spans`` splits the text at each language change, using code point offsets.
    The result is ``und`` with score 0 and no spans if the text is null or has no letters, or if
    the model has no languages.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        slices = bounded_slices(
            pc.binary_length(texts).to_numpy(), _MAX_CELLS // len(model.field.weights)
        )
        return pa.concat_arrays(
            [_predict_languages(texts[row_slice], model) for row_slice in slices]
        )

    return map_texts(
        predict_batch, sanitize_utf8(text if model.languages else lit("")), RESULT_TYPE
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose ``text`` has a detected language scoring at least ``min_score``. Columns are unchanged."""
    scored = documents.select(
        struct("*").alias("row"), identify_language("text", model).alias("found")
    )
    return scored.filter(
        (F.size("found.spans") > 0) & (col("found.score") >= min_score)
    ).select("row.*")


def _sample_passages(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> pa.Table:
    """Sample up to ``sample_size`` passages per language from about as many texts, in deterministic pseudorandom order."""
    texts = labelled.select("lang", sanitize_utf8("text").alias("text")).filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    texts = texts.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    sampling_rate = greatest(sample_size / approx_count_distinct("draw"), F.min("draw"))
    rates = texts.groupBy("lang").agg(sampling_rate).limit(max_languages + 1).collect()
    if len(rates) > max_languages:
        raise ValueError(
            f"the labels name more than {max_languages} languages; raise max_languages if they should"
        )
    rate_by_language = create_map(*(lit(value) for row in rates for value in row)).cast(
        "map<string, double>"
    )
    passages = (
        texts.filter(col("draw") <= try_element_at(rate_by_language, col("lang")))
        .select(
            "lang",
            explode(regexp_extract_all("text", lit(_PASSAGE), 0)).alias("passage"),
        )
        .filter(r"passage RLIKE '\\p{L}'")
        .distinct()
        .withColumn("draw", xxhash64("passage", "lang"))
    )
    return (
        top_per_group(passages, ["lang"], ["draw"], sample_size)
        .toArrow()
        .sort_by("draw")
    )


def _extract_alphabetic_words(
    words: DictionaryEncodedWords,
) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
    """For words containing letters, return their lowercase letters, per-text ID sequences and indices in ``words``."""
    characters = RaggedArray.of_code_points(pc.utf8_lower(words.distinct))
    is_letter = np.char.isalpha(characters.values.view("U1"))
    n_letters = np.bincount(characters.owners[is_letter], minlength=len(characters))
    vocabulary = RaggedArray.of_lengths(
        characters.values[is_letter].astype(np.uint64), n_letters[n_letters > 0]
    )
    word_indices = np.flatnonzero(n_letters[words.codes.values])
    vocabulary_ids = np.cumsum(n_letters > 0) - 1
    sequences = RaggedArray(
        vocabulary_ids[words.codes.values[word_indices]],
        np.searchsorted(word_indices, words.codes.offsets),
    )
    return vocabulary, sequences, word_indices


def _hash_words(vocabulary: RaggedArray) -> np.ndarray:
    positions = concat_ranges(0, vocabulary.lengths).astype(np.uint64)
    return np.add.reduceat(
        hash64(positions << 21 | vocabulary.values), vocabulary.starts
    )


def _extract_features(vocabulary: RaggedArray, lexicon: np.ndarray) -> Features:
    """Extract each word's n-grams, prefixes and suffixes of up to three letters, plus its lexicon entry."""
    starts = vocabulary.starts
    ends = vocabulary.offsets[1:]
    ngrams = [vocabulary.values]
    for _ in range(2):
        next_ngrams = np.roll(ngrams[-1], -1)
        next_ngrams[ends - 1] = 0
        ngrams.append(next_ngrams << 21 | vocabulary.values)
    prefixes = [ngram[starts] for ngram in ngrams]
    suffixes = [
        ngram[np.maximum(ends - size, starts)] for size, ngram in enumerate(ngrams, 1)
    ]
    feature_ids = [
        (hash64(values * (2 * seed + 1)) >> 64 - _HASH_BITS).view(np.int64)
        for seed, values in enumerate(ngrams + prefixes + suffixes, 2**40)
    ]
    lexicon_indices = (
        pc.index_in(pa.array(_hash_words(vocabulary)), pa.array(lexicon))
        .fill_null(len(lexicon))
        .to_numpy()
    )
    letter_features = np.array(feature_ids[: len(ngrams)])
    word_features = np.array(
        [*feature_ids[len(ngrams) :], 2**_HASH_BITS + lexicon_indices]
    )
    return Features(
        len(vocabulary),
        [
            (letter_features, vocabulary.owners),
            (word_features, np.arange(len(vocabulary))),
        ],
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words = DictionaryEncodedWords.of(RaggedArray.of_bytes(texts), _MAX_WORD_BYTES)
    vocabulary, sequences, word_indices = _extract_alphabetic_words(words)
    batches = np.array_split(
        np.arange(len(vocabulary)), len(vocabulary.values) // _LETTERS_PER_BATCH + 1
    )
    emissions = [
        model.field.emissions(_extract_features(vocabulary.take(batch), model.lexicon))
        for batch in batches
    ]
    marginals = model.field.marginals(np.concatenate(emissions), sequences)
    text_indices = sequences.owners
    n_letters = vocabulary.lengths[sequences.values]
    expected_letter_counts = np.array(
        [
            np.bincount(text_indices, column * n_letters, len(texts))
            for column in marginals.T
        ]
    )
    language_names = pa.array([*model.languages, UNDETERMINED])

    labels = marginals.argmax(1)
    span_first_words = run_starts(text_indices, labels)
    span_text_indices = text_indices[span_first_words]
    char_offsets = np.concatenate(
        [[0], np.cumsum(pc.utf8_length(words.distinct).to_numpy()[words.codes.values])]
    )
    text_bounds = char_offsets[words.codes.offsets]
    starts = np.where(
        span_first_words == sequences.starts[span_text_indices],
        0,
        char_offsets[word_indices[span_first_words]] - text_bounds[span_text_indices],
    )
    ends = np.where(
        np.roll(starts, -1) > 0,
        np.roll(starts, -1),
        np.diff(text_bounds)[span_text_indices],
    )
    spans = struct_array(
        start=starts, end=ends, lang=language_names.take(labels[span_first_words])
    )
    return struct_array(
        lang=language_names.take(
            np.where(
                sequences.lengths > 0,
                expected_letter_counts.argmax(0),
                len(model.languages),
            )
        ),
        score=expected_letter_counts.max(0)
        / np.maximum(expected_letter_counts.sum(0), 1e-9),
        spans=list_array(np.searchsorted(span_first_words, sequences.offsets), spans),
    )
