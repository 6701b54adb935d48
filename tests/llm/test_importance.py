import math
from collections import Counter

import pytest

from rowsieve.llm.importance import fit_importance, importance_resample
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, collect_by_id, make_texts_df


def test_log_weights_match_reference_ngram_log_ratio(spark):
    raw = ["a b , b", "c c a", "b a", "", None] * 40
    target = ["a b a"] * 3000
    n_buckets = 1 << 16

    def ngrams(text):
        return [
            ngram
            for n in (1, 2)
            for ngram in brute_force.token_ngrams(brute_force.words(text), n)
        ]

    raw_counts, target_counts = (
        Counter(ngram for text in texts for ngram in ngrams(text))
        for texts in (raw, target)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (target_counts[ngram] + n_buckets * raw_prob)
            / (target_counts.total() + n_buckets)
            / raw_prob
        )

    model = fit_importance(
        make_texts_df(spark, raw), make_texts_df(spark, target), bits=16
    )
    for doc_id, row in collect_by_id(
        importance_resample(make_texts_df(spark, raw), model, share=1)
    ).items():
        assert row["log_weight"] == pytest.approx(
            sum(map(log_ratio, ngrams(raw[doc_id])))
        )
        assert row["selected"] == bool(raw[doc_id])


def test_resample_selects_exact_fraction_and_favors_target_distribution(spark, plans):
    generator = TextGenerator()
    docs_df = make_texts_df(
        spark,
        [
            generator.prose(60, "south" if doc_id % 2 else "north")
            for doc_id in range(200)
        ],
    )
    model = fit_importance(
        docs_df,
        make_texts_df(spark, [generator.prose(60, "south") for _ in range(300)]),
        bits=12,
    )
    rows_by_id = collect_by_id(importance_resample(docs_df, model, share=0.4))
    ranked_ids = sorted(rows_by_id, key=lambda doc_id: -rows_by_id[doc_id]["priority"])
    assert [rows_by_id[doc_id]["selected"] for doc_id in ranked_ids] == [True] * 80 + [
        False
    ] * 120
    assert sum(doc_id % 2 for doc_id in ranked_ids[:80]) >= 76
    assert (
        collect_by_id(importance_resample(docs_df.repartition(3), model, share=0.4))
        == rows_by_id
    )


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    docs_df = make_texts_df(spark, ["a", "b"] * 20_000)
    model = fit_importance(
        docs_df, make_texts_df(spark, ["a", "a", "a", "b"] * 5000), bits=6
    )
    sample_df = importance_resample(docs_df, model, share=0.05).where("selected")
    assert sample_df.where("doc_id % 2 = 0").count() / 2000 == pytest.approx(
        0.75, abs=0.035
    )
