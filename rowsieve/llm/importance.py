"""Select documents that resemble a target corpus using importance resampling (Xie et al., NeurIPS 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one on the target corpus and one on the raw
corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.frames import (
    count_buckets_by_label,
    column,
    fields,
    row_key,
    apply_text_udf,
    uniform,
)
from rowsieve.llm.words import Runs, ngram_buckets, segment_sums, split_words
from rowsieve.plans.ordering import is_top_n_expr
from rowsieve.plans.storage import materialize_with_stats

NGRAM_ORDERS = (1, 2)
MAX_BITS = 24


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each of the ``2 ** bits`` n-gram hash buckets."""

    log_ratios: np.ndarray
    bits: int


def fit_importance(
    raw: DataFrame, target: DataFrame, *, bits: int = 17, text_column: str = "text"
) -> ImportanceModel:
    """Fit an importance model from the n-gram counts of all rows in both corpora.

    The target distribution is smoothed towards the raw one with an average of one pseudo-count per bucket. A small
    target therefore has little effect on unseen n-grams, and an empty one gives every document the same weight.
    """
    if not 1 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be between 1 and {MAX_BITS}")
    n_buckets = 1 << bits

    def count_ngrams(texts: pa.Array) -> np.ndarray:
        return sum(
            np.bincount(ngrams.values, minlength=n_buckets)
            for ngrams in _hash_ngrams(texts, bits)
        )

    def collect_histogram(docs: DataFrame) -> np.ndarray:
        counts = (
            count_buckets_by_label(docs, F.lit(""), text_column, count_ngrams)
            .select("bucket", "n")
            .toArrow()
        )
        return np.bincount(
            counts["bucket"].to_numpy(), counts["n"].to_numpy(), n_buckets
        )

    raw_counts = collect_histogram(raw)
    target_counts = collect_histogram(target)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    target_probs = (target_counts + n_buckets * raw_probs) / (
        target_counts.sum() + n_buckets
    )
    return ImportanceModel(np.log(target_probs / raw_probs), bits)


def importance_resample(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    share: float = 0.75,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, n_ngrams, log_weight, priority, selected)`` for every row, sampling ``share`` of those with words.

    ``priority`` is the log weight plus Gumbel noise derived from a hash of the seed, id and text, so it is
    deterministic across reruns and task retries. A text that is null or has no words gets log weight 0 and a null
    priority, and is never selected. Duplicate rows with the same id and text get the same noise and are selected
    together, even if that exceeds ``share``.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")

    def compute_weights(texts: pa.Array) -> dict:
        ngrams_by_order = _hash_ngrams(texts, model.bits)
        return {
            "n_ngrams": sum(grams.sizes for grams in ngrams_by_order),
            "log_weight": sum(
                segment_sums(model.log_ratios[grams.values], grams.sizes)
                for grams in ngrams_by_order
            ),
        }

    weights = apply_text_udf(
        compute_weights, "n_ngrams bigint, log_weight double", text_column
    )
    key = row_key(id_column, text_column, seed)
    weighted = docs.select(
        column(id_column).alias("doc"), key.alias("id"), fields(weights)
    )
    priority = F.when(
        F.col("n_ngrams") > 0, F.col("log_weight") - F.log(-F.log(uniform(F.col("id"))))
    )
    scored = materialize_with_stats(
        weighted.withColumn("priority", priority), n_worded="count(priority)"
    )
    n_eligible = scored.metrics["n_worded"]
    k = round(share * n_eligible)
    is_top_k = (
        is_top_n_expr(
            scored.rows.where("priority IS NOT NULL"), "priority", k, n_eligible
        )
        if k
        else "false"
    )
    selected = F.expr(f"coalesce({is_top_k}, false)").alias("selected")
    return scored.rows.select(
        F.col("doc").alias(id_column), "n_ngrams", "log_weight", "priority", selected
    )


def _hash_ngrams(texts: pa.Array, bits: int) -> list[Runs]:
    """Hash each text's n-grams into buckets, per n-gram order. Tokens are lowercase words and runs of punctuation."""
    tokens = split_words(texts).rewritten(r"[^\pL\pM\pN]+", r" \0 ").hashes()
    return [ngram_buckets(tokens, n, bits) for n in NGRAM_ORDERS]
