"""Tests for the toxicity classifier. The insults are nonsense words invented for the tests."""

import math
import zlib

import numpy as np
import pytest

from rowsieve.llm import jobs
from rowsieve.llm.toxicity import (
    BIAS,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from rowsieve.plans.shaping import create_small_df
from tests.llm.corpus import (
    INSULTS,
    TextGenerator,
    collect_by_id,
    make_texts_df,
    write_corpus,
)


def test_learns_toxic_sentences_from_document_labels(spark, tmp_path):
    generator = TextGenerator()
    texts = [
        generator.prose(20_000 if doc_id % 199 == 0 else 60) for doc_id in range(400)
    ]
    texts = [
        generator.insulting(text) if doc_id % 5 == 0 else text
        for doc_id, text in enumerate(texts)
    ]
    held_out = {doc_id for doc_id in range(400) if zlib.crc32(b"%d" % doc_id) % 4 == 2}
    labels = [
        (doc_id, 1, int((doc_id % 5 == 0) != (doc_id in held_out)))
        for doc_id in range(400)
    ] + [(None, 1, 1), (1, 1, None)]
    corpus_dir = write_corpus(
        tmp_path,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
        labels,
    )
    for doc_id, row in collect_by_id(jobs.toxicity_report(spark, corpus_dir)).items():
        assert (row["held_out"], row["predicted"]) == (
            doc_id in held_out,
            doc_id % 5 == 0,
        )
        if row["predicted"]:
            start, end = map(int, row["sentences"].split(":"))
            assert end - start < 120 and any(
                insult in texts[doc_id][start:end] for insult in INSULTS
            )


def test_sentence_scores_are_combined_with_noisy_or(spark):
    model = ToxicityModel(
        ["grob", "splurg "], np.array([math.log(0.2 / 0.8), 0.0]) - BIAS
    )
    texts = [
        "Grobnik.",
        "😀 grobnik! Fine.\nGrobs grobs",
        "A SPLURG. Splurge. Grobnik",
        None,
        "",
        "...",
    ]
    results = collect_by_id(score_toxicity(make_texts_df(spark, texts), model))
    assert [results[doc_id]["score"] for doc_id in range(6)] == pytest.approx(
        [0.2, 0.36, 0.6, 0, 0, 0]
    )
    flagged_sentences = [
        [
            texts[doc_id][span["start"] : span["end"]]
            for span in results[doc_id]["sentences"]
        ]
        for doc_id in range(3)
    ]
    assert flagged_sentences == [[], ["😀 grobnik!", "Grobs grobs"], ["A SPLURG."]]
    assert sorted(collect_by_id(drop_toxic(make_texts_df(spark, texts), model))) == [
        0,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("marks", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_uninformative_labels_produce_model_without_cues(spark, marks):
    labels = create_small_df(spark, marks, "doc_id bigint, toxic int")
    assert fit_toxicity(make_texts_df(spark, ["a b", None]), labels).cues == []
