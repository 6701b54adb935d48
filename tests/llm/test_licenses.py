import random

from rowsieve.llm import jobs
from rowsieve.llm.licenses import LicenseNotice, scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, collect_by_id, make_texts_df, write_corpus


def test_exact_phrase_counts_and_word_positions_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        "cc",
        "CC-BY",
        "by",
        "All rights",
        "reserved",
        "general public",
        "License",
        "licensed",
        "é",
        "x",
        "4.0",
    ]
    texts = [
        "".join(
            token + rng.choice(" \n-_ \0é") for token in rng.choices(tokens, k=n % 40)
        )
        for n in range(400)
    ]
    texts += [None, "cc by", "cc by cc by", "all rights reserved " * 500]
    data_dir = write_corpus(
        tmp_path, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )
    for doc_id, row in collect_by_id(jobs.license_report(spark, data_dir)).items():
        n_words, matches = brute_force.find_exact_notices(texts[doc_id])
        positions = [pos for pos, _ in matches] or [None]
        labels = sorted({label for _, label in matches})
        assert list(row.values())[1:6] == [
            n_words,
            len(matches),
            positions[0],
            positions[-1],
            ",".join(labels),
        ]
        assert (
            set(labels) <= set(row["labels"].split(","))
            and bool(matches) <= row["score"] <= 1
        )


def test_fuzzy_match_offsets_refer_to_original_text(spark):
    text = "😀 Été -- (c) Al  Rights,\nReservd. The end"
    row = collect_by_id(scan_licenses(make_texts_df(spark, [text])))[0]
    (notice,) = row["notices"]
    assert text[notice["start"] : notice["end"]] == "Al  Rights,\nReservd"
    assert (notice["word"], notice["edits"], row["labels"], row["score"]) == (
        3,
        2,
        ["reserved"],
        1 - 2 / 19,
    )


def test_seed_filter_keeps_all_matches_within_max_edit_distance(spark):
    generator = TextGenerator()
    phrase = "general public license"
    texts = []
    for n in range(600):
        chars = list(phrase)
        for _ in range(n % 5):
            pos = generator.random.randrange(len(chars))
            chars[pos : pos + generator.random.randint(0, 1)] = generator.random.choice(
                ["", " ", "e", "l", "é"]
            )
        texts.append(
            " ".join([*generator.words(n % 3), "".join(chars), *generator.words(n % 2)])
        )
    for doc_id, row in collect_by_id(
        scan_licenses(make_texts_df(spark, texts), [LicenseNotice("gpl", phrase, 2)])
    ).items():
        ngrams = (
            ngram
            for n in range(1, 6)
            for ngram in brute_force.token_ngrams(texts[doc_id].split(), n)
        )
        min_edits = min(
            brute_force.edit_distance(" ".join(ngram), phrase) for ngram in ngrams
        )
        assert [notice["edits"] for notice in row["notices"]] == [min_edits] * (
            min_edits <= 2
        ), texts[doc_id]
