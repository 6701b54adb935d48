import pytest

from rowsieve.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rowsieve.plans.shaping import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, make_texts_df
from tests.support.harness import assert_same_rows


@pytest.fixture(scope="module")
def texts():
    """Return texts by ID: borderline near-duplicates, an edit chain, a shared passage, exact duplicates and edge cases."""
    generator = TextGenerator()
    original = generator.prose(150)
    passage = generator.prose(80)
    edit_chain = [generator.prose(120)]
    for _ in range(30):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    long_text = generator.prose(12_000)
    numbered_words = [f"w{n}" for n in range(22)]
    corpus = [
        *(
            generator.edited(original, generator.random.randint(1, 9))
            for _ in range(120)
        ),
        *edit_chain,
        *(
            f"{passage} {generator.prose(generator.random.randint(1, 60))}"
            for _ in range(60)
        ),
        *[generator.prose(40)] * 70,
        *(generator.prose(generator.random.randint(1, 200)) for _ in range(40)),
        long_text,
        generator.edited(long_text, 100),
        " ".join(numbered_words),
        " ".join(numbered_words[:19]),
        " ".join(numbered_words[6:]),
        None,
        None,
        "",
        "",
        " \n",
        "One",
        "one ",
        "one two",
        "ONE\tTWO",
        "É",
        "é",
    ]
    generator.random.shuffle(corpus)
    return dict(zip(range(-50, 10_000, 3), corpus))


@pytest.mark.parametrize(
    "plans, width, threshold, tile_size",
    [("small", 3, 0.85, 256), ("large", 5, 0.8, 16), ("small", 3, 0.85, 3)],
    indirect=["plans"],
)
def test_duplicate_groups_match_brute_force(
    spark, texts, plans, width, threshold, tile_size
):
    expected_groups = brute_force.duplicate_groups(texts, width, threshold)
    groups_df = find_near_duplicate_groups(
        make_texts_df(spark, texts),
        width=width,
        threshold=threshold,
        tile_size=tile_size,
    )
    shingle_counts = {
        doc_id: len(brute_force.shingles(text, width)) for doc_id, text in texts.items()
    }
    assert_same_rows(
        groups_df,
        [
            (doc_id, shingle_counts[doc_id], group, doc_id == group)
            for doc_id, group in expected_groups.items()
        ],
    )


EDGE_CASE_ROWS = [
    (1, "a b", "x"),
    (1, "a b", "y"),
    (2, "A B", "x"),
    (None, "a b", "x"),
    (2, "c d", "x"),
    (None, "e f", "x"),
    (3, None, None),
    (4, "", "x"),
]


def test_rows_with_null_or_duplicate_ids_are_grouped_by_text(spark):
    groups_df = find_near_duplicate_groups(
        create_small_df(
            spark, EDGE_CASE_ROWS, "doc_id bigint, text string, kept string"
        )
    )
    assert sorted(map(tuple, groups_df.drop("n_shingles").fillna(0).collect())) == [
        (0, 0, True),
        (0, 1, False),
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
        (2, 2, True),
        (3, 3, True),
        (4, 4, True),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        create_small_df(spark, EDGE_CASE_ROWS, "doc_id bigint, text string, row string")
    )
    assert_same_rows(deduplicated_df, [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[4:]])


def test_rejects_sketch_size_too_small_for_threshold(spark):
    with pytest.raises(ValueError, match="too small"):
        find_near_duplicate_groups(
            make_texts_df(spark, []), threshold=0.2, sketch_size=16
        )
