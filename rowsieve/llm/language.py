"""Language identification with support for mixed-language documents.

Each language is modeled as a distribution over the hashed byte n-grams of words, which gives every word a likelihood
in every language. Expectation-maximization (EM) estimates each document's mixture weights over the languages, and a
language is selected for a document only if it improves the log likelihood by more than a penalty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowsieve.llm.frames import count_buckets_by_label, column, fields, apply_text_udf
from rowsieve.llm.words import Runs, Words, ngram_buckets, segment_sums, split_words

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
# The model is sent to every task, so its size (languages x buckets) is capped at 128 MB.
MAX_MODEL_CELLS = 1 << 25

_EM_ITERATIONS = 10
# Likelihood floor that limits how much a single word, such as a name, can penalize a language.
_MIN_WORD_LIKELIHOOD = 1e-4
# Interpolation weight of the background n-gram distribution, which is averaged over all languages.
_SMOOTHING = 0.01
_LIKELIHOOD_CELLS = 1 << 21
_SCHEMA = "language string, score double, mixture array<struct<language: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of the ``2 ** bits`` n-gram hash buckets for each of the sorted ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray
    bits: int


def fit_language_model(
    docs: DataFrame,
    *,
    bits: int = 16,
    language_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a model from per-language n-gram counts. Rows with a null language or no letters are ignored.

    No language is dropped. If the model would exceed ``MAX_MODEL_CELLS``, ``bits`` is reduced for all languages.
    """
    n_languages = docs.select(column(language_column)).dropna().distinct().count()
    while bits > 1 and n_languages << bits > MAX_MODEL_CELLS:
        bits -= 1

    def count_ngrams(texts: pa.Array) -> np.ndarray:
        words = _split_letter_words(texts)
        word_counts = np.bincount(words.codes.values, minlength=len(words.vocabulary))
        ngrams = _hash_char_ngrams(words.vocabulary, bits)
        return sum(
            np.bincount(g.values, np.repeat(word_counts, g.sizes), 1 << bits)
            for g in ngrams
        ).astype(np.int64)

    counts = count_buckets_by_label(
        docs, column(language_column), text_column, count_ngrams
    ).toArrow()
    languages = pc.unique(counts["label"]).sort()
    probs = np.zeros((len(languages), 1 << bits), np.float32)
    probs[
        pc.index_in(counts["label"], languages).to_numpy(), counts["bucket"].to_numpy()
    ] = counts["n"].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    background = (probs.sum(axis=0) + 1 / (1 << bits)) / (len(probs) + 1)
    return LanguageModel(
        languages.to_pylist(),
        np.log((1 - _SMOOTHING) * probs + _SMOOTHING * background),
        bits,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 3.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, language, score, mixture)`` for every row, based only on its text.

    ``mixture`` lists the selected languages by descending share of the words, with ties broken by language sort order,
    and ``language`` is its first entry. Each selected language incurs a log likelihood penalty of
    ``penalty * ln(1 + words)``. ``score`` is the weight of ``language`` in a mixture over all languages, so it is lower
    for both ambiguous and mixed texts.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    """

    def identify_batch(texts: pa.Array) -> dict:
        result = {
            "language": [UNDETERMINED] * len(texts),
            "score": [0.0] * len(texts),
            "mixture": [[]] * len(texts),
        }
        words = _split_letter_words(texts)
        rows = np.flatnonzero(words.codes.sizes)
        if not (model.languages and len(rows)):
            return result
        likelihoods = _word_likelihoods(words.vocabulary, model)
        chunk_ids = (
            np.cumsum(words.codes.sizes[rows])
            * len(model.languages)
            // _LIKELIHOOD_CELLS
        )
        for chunk in np.split(rows, np.flatnonzero(np.diff(chunk_ids)) + 1):
            codes = words.codes.take(chunk)
            scores, weights = _select_mixtures(
                likelihoods.take(codes.values, axis=1), codes.sizes, penalty
            )
            for row, score, row_weights in zip(
                chunk.tolist(), scores.tolist(), weights.T.tolist()
            ):
                mixture = sorted(
                    (x for x in zip(model.languages, row_weights) if x[1]),
                    key=lambda x: -x[1],
                )
                (
                    result["language"][row],
                    result["score"][row],
                    result["mixture"][row],
                ) = (mixture[0][0], score, mixture)
        return result

    return docs.select(
        column(id_column), fields(apply_text_udf(identify_batch, _SCHEMA, text_column))
    )


def _split_letter_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and their combining marks."""
    return split_words(texts).rewritten(r"^\PL+|[^\pL\pM]\PL*", " ")


def _hash_char_ngrams(vocabulary: pa.Array, bits: int) -> list[Runs]:
    """Hash each word's byte n-grams into buckets, per n-gram order. Words are padded with a space on both sides."""
    encoded = "".join(
        f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False)
    ).encode()
    padded_words = Runs(
        np.frombuffer(encoded, np.uint8),
        np.asarray(pc.binary_length(vocabulary), np.int64) + 2,
    )
    return [ngram_buckets(padded_words, n, bits) for n in NGRAM_ORDERS]


def _word_likelihoods(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return a (languages x words) likelihood matrix, normalized by each word's maximum.

    Log likelihoods are averaged over the n-gram orders because every order covers the same letters.
    """
    ngrams = _hash_char_ngrams(vocabulary, model.bits)
    log_liks = np.stack(
        [
            sum(segment_sums(row[g.values], g.sizes) for g in ngrams)
            for row in model.log_probabilities
        ]
    )
    return (
        np.exp((log_liks - log_liks.max(axis=0)) / len(NGRAM_ORDERS))
        + _MIN_WORD_LIKELIHOOD
    )


def _select_mixtures(
    likelihoods: np.ndarray, sizes: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's score, and a (languages x documents) matrix of weights over its selected languages.

    Languages are added greedily, by descending weight in the full mixture, while the penalized likelihood improves.
    """
    full_weights, _ = _estimate_shares(likelihoods, sizes)
    ranking = np.argsort(-full_weights, axis=0, kind="stable")
    selected = np.zeros(full_weights.shape)
    best_log_lik = np.full(len(sizes), -np.inf)
    word_indices = Runs(np.arange(sizes.sum()), sizes)
    active_docs = np.arange(len(sizes))
    for n_languages in range(1, len(likelihoods) + 1):
        words = word_indices.take(active_docs)
        languages = ranking[:n_languages, active_docs]
        candidate_likelihoods = likelihoods[
            np.repeat(languages, words.sizes, axis=1), words.values
        ]
        weights, log_lik = _estimate_shares(candidate_likelihoods, words.sizes)
        log_lik -= penalty * n_languages * np.log1p(words.sizes)
        improved = log_lik > best_log_lik[active_docs]
        active_docs = active_docs[improved]
        if not len(active_docs):
            break
        selected[languages[:, improved], active_docs], best_log_lik[active_docs] = (
            weights[:, improved],
            log_lik[improved],
        )
    return full_weights[selected.argmax(axis=0), np.arange(len(sizes))].clip(
        0, 1
    ), selected / selected.sum(axis=0)


def _estimate_shares(
    likelihoods: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of documents and return their mixture weights and the resulting log likelihoods."""
    weights = np.full((len(likelihoods), len(sizes)), 1 / len(likelihoods), np.float32)
    for _ in range(_EM_ITERATIONS if len(likelihoods) > 1 else 0):
        posteriors = np.repeat(weights, sizes, axis=1) * likelihoods
        posteriors /= posteriors.sum(axis=0)
        # Clamp tiny weights to keep them out of the subnormal range, where arithmetic is very slow.
        weights = np.maximum(segment_sums(posteriors, sizes) / sizes, 1e-12).astype(
            np.float32
        )
    marginals = (np.repeat(weights, sizes, axis=1) * likelihoods).sum(axis=0)
    return weights, segment_sums(np.log(marginals).astype(np.float64), sizes)
