"""Toxicity classification by multiple-instance learning: sentence-level scores are learned from document labels.

A sentence's probability of being toxic is a logistic function of its features ("cues"), which are words and word
prefixes; a sentence with no features scores 0. A document is toxic if any of its sentences is, so its probability is
their noisy-OR. Training maximises the likelihood of the document labels. Weights are non-negative, so benign text
neither offsets toxic content nor accumulates into a toxic score.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.kernels.batches import list_lengths, build_list_array
from rowsieve.llm.frames import (
    column,
    fields,
    with_join_hint,
    slice_by_bytes,
    apply_text_udf,
    sanitize_text,
)
from rowsieve.llm.words import Runs, Words, segment_sums, split_terms
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import Stored, materialize_with_stats

PREFIX_LENGTHS = range(3, 9)
# Intercept of the sentence-level logistic model, in log odds.
BIAS = -10.0

_SENTENCE = re.compile(r"(?=.)[^.!?。！？\n]*[.!?。！？\s]*", re.DOTALL)
_SCHEMA = (
    "score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
)
# Cap on each feature's count per document during feature selection.
_MAX_TERM_FREQUENCY = 3
# Minimum lift (frequency in toxic vs. clean documents) and G-statistic for a feature to be selected.
_MIN_LIFT = 3
_MIN_G_STATISTIC = 8
# In a large vocabulary, some benign words reach roughly this G-statistic by chance.
_CHANCE_G_STATISTIC = 30
_SENTENCE_DROPOUT = 0.3
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """The selected features (``cues``) and their ``weights``. Whole-word features have a trailing space."""

    cues: list[str]
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_cues: int = 20_000,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks as 1 (toxic) or 0, hash-sampled to at most ``max_examples``.

    Feature counting runs in Spark and selects up to ``max_cues`` features associated with toxicity. Only their
    occurrences are collected to the driver to fit the weights.

    Null ids and labels are ignored, an id with conflicting labels is treated as toxic, and duplicate ids count once.
    If either class is missing, the model is empty and scores every text 0.
    """
    label_df = labels.select(
        column(id_column).alias("id"),
        (column(label_column).cast("int") > 0).alias("toxic"),
    )
    label_df = aggregate(label_df.dropna(), ["id"], toxic="bool_or(toxic)").orderBy(
        F.xxhash64("id"), "id"
    )
    text_df = docs.select(
        column(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sampled_labels = materialize_with_stats(label_df.limit(max_examples))
    joined_df = text_df.join(
        with_join_hint(sampled_labels.rows, sampled_labels.n_bytes), "id"
    )
    examples = materialize_with_stats(
        aggregate(joined_df, ["id", "toxic"], text="max(text)"),
        n_toxic="count_if(toxic)",
    )
    if not 0 < examples.metrics["n_toxic"] < examples.n_rows:
        return ToxicityModel([], np.zeros(0))
    g_by_feature = _select_features(examples, max_cues)
    features = list(g_by_feature)
    bags = _build_feature_bags(examples.rows, features).toArrow().sort_by("place")
    weights = _fit_weights(
        bags, (_CHANCE_G_STATISTIC / np.array(list(g_by_feature.values()))) ** 4
    )
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        [features[i] for i in nonzero_indices], weights[nonzero_indices]
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, score, sentences)`` for every row, based only on its text. Null or wordless text scores 0.

    For documents scoring at least ``threshold``, ``sentences`` holds the ``start``, exclusive ``end`` and ``score``
    of each sentence that also reaches the threshold, or of the highest-scoring sentences if none does.
    """
    return docs.select(
        column(id_column), fields(_toxicity_column(model, threshold, text_column))
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, including null and empty texts. Requires no shuffle."""
    return docs.where(
        _toxicity_column(model, threshold, text_column)["score"] < threshold
    )


def _toxicity_column(
    model: ToxicityModel, threshold: float, text_column: str
) -> Column:
    def score_batch(texts: pa.Array) -> dict:
        sentences, n_sentences = _split_sentences(texts)
        hazards = _sentence_hazards(
            model.weights, _extract_sentence_features(sentences, model.cues)
        )
        scores = -np.expm1(-segment_sums(hazards, n_sentences))
        sentence_scores = -np.expm1(-hazards)
        lengths = np.asarray(pc.utf8_length(sentences), np.int64)
        char_offsets = np.cumsum(lengths) - lengths
        row_offsets = np.cumsum(n_sentences) - n_sentences
        toxic_spans = [[] for _ in scores]
        for row in np.flatnonzero((scores >= threshold) & (scores > 0)):
            row_scores = sentence_scores[
                row_offsets[row] : row_offsets[row] + n_sentences[row]
            ]
            for i in row_offsets[row] + np.flatnonzero(
                row_scores >= min(threshold, row_scores.max())
            ):
                start = char_offsets[i] - char_offsets[row_offsets[row]]
                toxic_spans[row].append(
                    (
                        start,
                        start + len(sentences[i].as_py().rstrip()),
                        sentence_scores[i],
                    )
                )
        return {"score": scores, "sentences": toxic_spans}

    return apply_text_udf(score_batch, _SCHEMA, text_column)


def _sentence_hazards(weights: np.ndarray, features: Runs) -> np.ndarray:
    """Return ``-ln(1 - p)`` for each sentence's probability ``p``, which turns the noisy-OR into a sum."""
    return np.where(
        features.sizes > 0,
        np.logaddexp(0, BIAS + segment_sums(weights[features.values], features.sizes)),
        0,
    )


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of sentences, including trailing whitespace, and the sentence count of each text."""
    sentence_lists = pa.array(
        [_SENTENCE.findall(text) for text in texts.to_pylist()], pa.list_(pa.string())
    )
    return sentence_lists.flatten(), list_lengths(sentence_lists)


def _extract_word_features(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all whole-word and prefix features, and the vocabulary index of each feature's source word."""
    word_lengths = np.asarray(pc.utf8_length(vocabulary))
    features = [pc.binary_join_element_wise(vocabulary, "", " ")]
    word_ids = [np.arange(len(vocabulary))]
    for length in PREFIX_LENGTHS:
        word_ids.append(np.flatnonzero(word_lengths > length))
        features.append(
            pc.utf8_slice_codeunits(vocabulary.take(word_ids[-1]), 0, length)
        )
    return pa.concat_arrays(features), np.concatenate(word_ids)


def _collect_feature_ids(
    words: Words, feature_ids: np.ndarray, word_ids: np.ndarray, max_uses: int
) -> Runs:
    """Return each text's ``feature_ids``, at most ``max_uses`` times each. ``word_ids`` gives their source words."""
    by_word = Runs(
        feature_ids[np.argsort(word_ids, kind="stable")],
        np.bincount(word_ids, minlength=len(words.vocabulary)),
    )
    codes = words.codes.where(by_word.sizes[words.codes.values] > 0)
    token_features = by_word.take(codes.values)
    pairs = np.sort(
        np.repeat(codes.owners, token_features.sizes) << 32 | token_features.values
    )
    pairs = np.delete(
        pairs, max_uses + np.flatnonzero(pairs[max_uses:] == pairs[:-max_uses])
    )
    return Runs(
        pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(codes.sizes))
    )


def _extract_sentence_features(
    sentences: pa.Array, selected_features: list[str]
) -> Runs:
    """Return each sentence's features as indices into ``selected_features``."""
    words = split_terms(sentences)
    features, word_ids = _extract_word_features(words.vocabulary)
    feature_ids = np.asarray(
        pc.index_in(features, pa.array(selected_features, pa.string())).fill_null(-1)
    )
    return _collect_feature_ids(
        words, feature_ids[feature_ids >= 0], word_ids[feature_ids >= 0], max_uses=1
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-feature counts in toxic and clean examples for each chunk of the input."""
    for chunk in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        words = split_terms(chunk["text"].cast(pa.string()))
        features, word_ids = _extract_word_features(words.vocabulary)
        features = features.dictionary_encode()
        doc_features = _collect_feature_ids(
            words, np.asarray(features.indices), word_ids, _MAX_TERM_FREQUENCY
        )
        is_toxic = np.repeat(np.asarray(chunk["toxic"]), doc_features.sizes)
        toxic, clean = (
            np.bincount(doc_features.values[mask], minlength=len(features.dictionary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"cue": features.dictionary, "toxic": toxic, "clean": clean}
        )


def _select_features(examples: Stored, max_features: int) -> dict[str, float]:
    """Return the features most significantly overrepresented in toxic documents, mapped to their G-statistics.

    A prefix is kept only if its G-statistic clearly exceeds that of every longer feature that starts with it.
    """
    partial_counts = examples.rows.select("toxic", "text").mapInArrow(
        _count_features, "cue string, toxic bigint, clean bigint"
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_rate = examples.metrics["n_toxic"] / examples.n_rows
    g_statistic = 2 * sum(
        F.coalesce(
            observed * F.log(observed / ((toxic + clean) * expected_rate)), F.lit(0.0)
        )
        for observed, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    counts = aggregate(
        partial_counts, ["cue"], toxic="sum(toxic)", clean="sum(clean)"
    ).withColumn("g", g_statistic)
    has_min_lift = toxic / toxic_rate >= _MIN_LIFT * clean / (1 - toxic_rate)
    significant_df = counts.where(
        (toxic > _MAX_TERM_FREQUENCY) & has_min_lift & (F.col("g") >= _MIN_G_STATISTIC)
    )
    g_by_feature = dict(
        significant_df.select("cue", "g")
        .orderBy(F.desc("g"), "cue")
        .limit(max_features)
        .collect()
    )
    max_g_by_prefix = {
        feature[:end]: g
        for feature, g in reversed(g_by_feature.items())
        for end in PREFIX_LENGTHS
        if feature[end:]
    }
    return {
        feature: g
        for feature, g in g_by_feature.items()
        if g >= max_g_by_prefix.get(feature, 0) + _MIN_G_STATISTIC
    }


def _build_feature_bags(examples: DataFrame, selected_features: list[str]) -> DataFrame:
    """Encode each example as its label and per-sentence feature ids (``cues``), omitting sentences with none."""

    def encode(texts: pa.Array) -> dict:
        sentences, n_sentences = _split_sentences(texts)
        features = _extract_sentence_features(sentences, selected_features)
        nonempty = Runs(features.sizes, n_sentences).where(features.sizes > 0)
        return {
            "cues": build_list_array(
                nonempty.sizes,
                build_list_array(nonempty.values, features.values.astype(np.int32)),
            )
        }

    encoded = apply_text_udf(encode, "cues array<array<int>>", "text")
    return examples.select(F.xxhash64("id").alias("place"), "toxic", fields(encoded))


def _fit_weights(bags: pa.Table, penalties: np.ndarray) -> np.ndarray:
    """Fit the feature weights by minimising the noisy-OR loss with projected Adam.

    Three forms of regularisation limit overfitting. ``penalties`` apply to each feature's weight and standalone
    probability. A leak term, learned as the last parameter and then discarded, absorbs labels that no sentence
    explains. Sentence dropout lets a toxic feature gain weight even if it always co-occurs with another.
    """
    is_toxic = bags["toxic"].to_numpy()
    n_sentences = list_lengths(bags["cues"])
    features = Runs.of(pc.list_flatten(bags["cues"]))
    rng = np.random.default_rng(0)
    parameters = np.append(
        np.full(len(penalties), -BIAS / 2), np.log(is_toxic.mean() / 5)
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        weights = parameters[:-1]
        leak = np.exp(parameters[-1])
        hazards = _sentence_hazards(weights, features) * (
            rng.random(len(features.sizes)) >= _SENTENCE_DROPOUT
        )
        grad_hazard = np.where(
            is_toxic,
            -1
            / np.expm1(np.clip(segment_sums(hazards, n_sentences) + leak, 1e-9, 500)),
            1.0,
        )
        grad_logits = np.repeat(grad_hazard, n_sentences) * -np.expm1(-hazards)
        grad_weights = np.bincount(
            features.values, np.repeat(grad_logits, features.sizes), len(weights)
        )
        feature_probs = 1 / (1 + np.exp(-BIAS - weights))
        gradient = np.append(
            grad_weights + penalties * (0.1 + 2 * feature_probs * (1 - feature_probs)),
            grad_hazard.sum() * leak,
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        parameters -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-4)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1]
