import math
import random
from collections import Counter

import pytest

from rowsieve.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from rowsieve.plans.shaping import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id

SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = {"": 5, "B": 2, "a": 1, "empty": 5, "hot": 2, "￮": 1, "😀": 5, None: 2}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(list(WEIGHTS), [1, 3, 6, 1, 12, 9, 5, 2], k=1500)
    sizes = (
        0 if source == "empty" else int(rng.lognormvariate(3, 1.2))
        for source in sources
    )
    return [
        (doc_id, source, "w\n" * size or None)
        for doc_id, (source, size) in enumerate(zip(sources, sizes))
    ]


def test_source_targets_are_met_within_one_document(spark, rows, plans):
    docs = create_small_df(spark, rows, SCHEMA)
    weights = assign_round_robin_weights(docs, (5, 2, 1))
    assert dict(weights.collect()) == WEIGHTS
    plan_by_id = collect_by_id(plan_mix(docs, weights, budget=1.5))
    sizes = {
        source: sum(
            len(brute_force.words(text))
            for _, doc_source, text in rows
            if doc_source == source
        )
        for source in WEIGHTS
    }
    for source, target in brute_force.source_targets(sizes, WEIGHTS, 1.5, 2).items():
        source_rows, rate = [
            plan_by_id[row[0]] for row in rows if row[1] == source
        ], target / max(sizes[source], 1)
        assert all(
            (row["source_size"], row["target"])
            == pytest.approx((sizes[source], target))
            for row in source_rows
        )
        assert all(
            row["copies"]
            in ((math.floor(rate), math.ceil(rate)) if row["size"] else (0,))
            for row in source_rows
        )
        assert (
            abs(sum(row["copies"] - rate * bool(row["size"]) for row in source_rows))
            < 1
        )
        assert abs(
            sum(row["copies"] * row["size"] for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)


def test_mix_matches_plan_regardless_of_partitioning(spark, rows):
    docs = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "'mine' AS copy", "-1 AS size"
    )
    weights = create_small_df(
        spark, [("hot", 1.0), ("a", 1.0), ("B", None)], "source string, weight double"
    )
    plan_by_id = collect_by_id(plan_mix(docs, weights, budget=0.5))
    mixed_rows = mix_sources(docs.repartition(5), weights, budget=0.5).collect()
    expected = [
        (doc_id, copy)
        for doc_id, row in sorted(plan_by_id.items())
        for copy in range(1, row["copies"] + 1)
    ]
    assert sorted((row.doc_id, row.copy_2) for row in mixed_rows) == expected
    assert {(row.source, row.copy, row.size) for row in mixed_rows} == {
        ("hot", "mine", -1),
        ("a", "mine", -1),
    }


def test_duplicate_rows_are_sampled_individually(spark):
    docs = create_small_df(spark, [(None, None, "a b")] * 100, SCHEMA)
    plan_df = plan_mix(docs, assign_round_robin_weights(docs, [1]), budget=1.25)
    assert Counter(row.copies for row in plan_df.collect()) == {1: 75, 2: 25}
