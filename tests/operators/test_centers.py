import pytest

from rowsieve.operators import centers
from rowsieve.operators.centers import Centers, trimmed_outliers
from tests.support.harness import assert_same_rows


@pytest.mark.parametrize("sampled", ["true", "false", "id = 0"])
def test_trimmed_fit_is_exact_regardless_of_sample(spark, monkeypatch, sampled):
    monkeypatch.setattr(centers, "is_sampled", lambda *_, **__: sampled)
    value_expr = "CASE id WHEN 0 THEN 1e30 WHEN 1 THEN 103 ELSE 2 + 2 * (id % 2) END"
    points = spark.range(200).selectExpr(
        "id", f"array(double({value_expr})) AS features"
    )
    outliers = trimmed_outliers(points, Centers([7], [[0.0]]), share=0.01)
    assert_same_rows(
        outliers.select("id", "cluster", "dist"), [(0, 7, 1e30), (1, 7, 100.0)]
    )
