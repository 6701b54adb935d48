"""Tests for secret scanning and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import math
import random
import string
from collections import Counter

import pytest

from rowsieve.llm import jobs
from rowsieve.llm.secret_scan import redact_secrets, scan_secrets, window_entropies
from rowsieve.plans.shaping import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import (
    FAKE_SECRET_TOKEN,
    collect_by_id,
    make_texts_df,
    write_corpus,
)
from tests.support.harness import assert_same_rows


def test_pattern_detection_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["token", "API_KEY", "Secret=", "paſſwd=", "passwd", "'", " = ", ": "]
    fragments += ["AKIA", "MADEUP234567", FAKE_SECRET_TOKEN, "0a1b", " ", "😀"]
    texts = [None, *("".join(rng.choices(fragments, k=n % 25)) for n in range(600))]
    corpus_dir = write_corpus(
        tmp_path, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )
    for doc_id, row in collect_by_id(jobs.secret_report(spark, corpus_dir)).items():
        spans = brute_force.find_secrets_by_pattern(texts[doc_id])
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        counts = Counter(span[0] for span in spans)
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [
            counts["assign"],
            counts["access"],
            counts["hex"],
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("entropy")
        ] == formatted_spans


def test_assignment_span_includes_name_and_marks_value_as_secret(spark):
    text = f'😀 Token = "{FAKE_SECRET_TOKEN}".'
    spans = scan_secrets(make_texts_df(spark, [text])).first().spans
    matches = [
        (
            span.kind,
            text[span.start : span.end],
            text[span.secret_start : span.secret_end],
        )
        for span in spans
    ]
    assert matches == [
        ("assign", f'Token = "{FAKE_SECRET_TOKEN}', FAKE_SECRET_TOKEN),
        ("hex", FAKE_SECRET_TOKEN, FAKE_SECRET_TOKEN),
    ]


def test_sliding_window_entropy_matches_brute_force():
    text = "".join(random.Random(0).choices("aaabbcdefg", k=300))
    expected = [
        -sum(n / 24 * math.log2(n / 24) for n in Counter(window).values())
        for window in brute_force.token_ngrams(text, 24)
    ]
    assert list(window_entropies(text, 24)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits + "+/", "0123456789ABCDEF"]
)
def test_detects_high_entropy_strings_without_keyword(spark, alphabet):
    rng = random.Random(0)
    texts = [f"é use {''.join(rng.choices(alphabet, k=40))}." for _ in range(300)]
    rows = scan_secrets(make_texts_df(spark, texts)).collect()
    detected_spans = [[(span.start, span.end) for span in row.spans] for row in rows]
    assert detected_spans.count([(6, 46)]) >= 294


def test_names_identifiers_and_placeholders_are_not_flagged(spark):
    non_secrets = [
        "quickbrownfoxjumpsoverthelazydog",
        "parseQuickBrownFoxJumpsOverLazyDog",
        "/usr/lib/python3/dist-packages/xml_v2",
        "123e4567-e89b-42d3-a456-9c7f1b0d5e82",
        string.ascii_letters + string.digits,
        "3141592653589793238462643383279",
        "Zq8Xv2Lp9Wm4EXAMPLEk7Rt5Yb1Nc6",
        "sha256-Zq8Xv2Lp9Wm4k7Rt5Yb1Nc6Hd3Gf0Js",
        "Ab1" * 20_000,
    ]
    assert not any(
        row["spans"]
        for row in collect_by_id(
            scan_secrets(make_texts_df(spark, non_secrets))
        ).values()
    )


def test_redaction_merges_spans_and_leaves_other_rows_unchanged(spark):
    rows = [
        (1, f'😀 token="x{FAKE_SECRET_TOKEN}" {FAKE_SECRET_TOKEN}', 0, "a"),
        (2, "plain", 99, "b"),
        (3, None, None, None),
    ]
    docs = create_small_df(
        spark, rows, "doc_id bigint, text string, n_chars bigint, redacted string"
    )
    redacted_df = redact_secrets(docs, length_column="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    assert_same_rows(
        redacted_df, [(1, '😀 token="[REDACTED]" [REDACTED]', 31, "a"), *rows[1:]]
    )
    assert not any(
        row["spans"] for row in collect_by_id(scan_secrets(redacted_df)).values()
    )
