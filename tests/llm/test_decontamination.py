import pytest

from rowsieve.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from rowsieve.plans.shaping import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, collect_by_id, make_texts_df


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 5000])
def test_contamination_matches_brute_force(spark, block_bytes):
    generator = TextGenerator()
    lengths = (5, 6, 9, 13, 20, 21, 36, 37, 60, 200, 700)
    items = dict(
        enumerate([*map(generator.prose, lengths), None, "", "ka ki", "tu " * 40])
    )
    texts = [
        None,
        "",
        "ka ki",
        "tu " * 5,
        items[3],
        items[4].upper().replace(" ", " -\n"),
        f"{items[5]} {items[6]}",
    ]
    texts.append(f"{generator.prose(90_000)} {items[2]} {generator.prose(100)}")
    for n in range(330):
        words = generator.edited(items[n % 11], n % 3).split()
        passage = " ".join(
            words[: generator.random.randint(len(words) // 3, len(words))]
        )
        texts.append(
            f"{generator.prose(generator.random.randrange(300))} {passage} {generator.prose(n % 7)}"
        )
    expected = brute_force.contained_items(dict(enumerate(texts)), items, 5, 0.5)
    docs_df = make_texts_df(spark, texts)
    benchmark_df = create_small_df(
        spark, [*items.items()] * 2, "item_id int, text string"
    )
    actual = collect_by_id(
        find_contamination(docs_df, benchmark_df, block_bytes=block_bytes)
    )
    assert {
        doc_id: [tuple(match.values()) for match in row["matches"]]
        for doc_id, row in actual.items()
    } == expected
    clean_ids = {doc_id for doc_id, matches in expected.items() if not matches}
    assert 50 < len(clean_ids) < len(texts) - 50
    assert (
        collect_by_id(
            drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
        ).keys()
        == clean_ids
    )


def test_single_block_plan_has_no_shuffle_and_one_udf_evaluation(spark):
    benchmark_df = create_small_df(
        spark, [("q1", "a b c d e")], "item_id string, text string"
    )
    plan = (
        drop_contaminated(make_texts_df(spark, ["x"]), benchmark_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
