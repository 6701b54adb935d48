import random

import numpy as np
import pytest

from rowsieve.llm.quality_rules import (
    apply_quality_rules,
    extract_domain,
    fit_beta_prior,
    compute_text_metrics,
)
from rowsieve.plans.shaping import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, collect_by_id, make_texts_df


def test_text_metrics_match_brute_force_without_python_udfs(spark):
    rng, generator = random.Random(0), TextGenerator()
    texts = [
        "".join(rng.choice("ab") + rng.choice("   \n\t") for _ in range(n % 70))
        for n in range(300)
    ]
    texts += ["".join(rng.choices("aA#|<😀\xa0\x0b\r\n ", k=n)) for n in range(100)]
    texts += [None, "x " * 8, "x " * 9, "a\n \n \na\r\na"]
    texts += [f"{generator.prose(9000)} {generator.prose(30) * 2}", "y " * 30_000]
    metrics_df = compute_text_metrics(
        make_texts_df(spark, texts).repartition(2), ["doc_id"]
    )
    for doc_id, row in collect_by_id(metrics_df).items():
        assert brute_force.text_metrics(texts[doc_id]).items() <= row.items(), texts[
            doc_id
        ]
    assert "Python" not in metrics_df._jdf.queryExecution().executedPlan().toString()


def test_drops_all_documents_of_low_quality_host_unless_sample_is_too_small(
    spark, plans
):
    generator = TextGenerator()
    host_counts = {"spam.example": (45, 5), "tiny.example": (2, 1), None: (9, 1)} | {
        f"ok{n}": (n % 3, 30) for n in range(40)
    }
    rows = [
        (host, generator.prose(size))
        for host, (n_bad, n_good) in host_counts.items()
        for size in [3] * n_bad + [30] * n_good
    ]
    docs = create_small_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id int, source string, text string",
    )
    results = collect_by_id(apply_quality_rules(docs)).values()
    assert {row["host"] for row in results if not row["host_ok"]} == {"spam.example"}
    assert all(
        row["kept"] == (row["n_words"] == 30 and row["host"] != "spam.example")
        for row in results
    )


def test_beta_prior_is_recovered_from_noisy_rates(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    prior = fit_beta_prior(
        create_small_df(spark, list(counts), "n_docs int, n_failed int")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_extracts_domain_from_urls_and_source_names(spark):
    expected_domains = {
        "HTTPS://me@WWW.A.example:80/x@y": "a.example",
        "b.example/p?q": "b.example",
        "//[::1]:8/": "[::1]",
        "books": "books",
        "": None,
        None: None,
    }
    urls = create_small_df(spark, [(url,) for url in expected_domains], "url string")
    assert dict(urls.select("url", extract_domain("url")).collect()) == expected_domains
