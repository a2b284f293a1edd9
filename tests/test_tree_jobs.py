"""Tree jobs on small made-up lines and on the test tables."""

from __future__ import annotations

import pytest

from tessera.plans import wine
from tessera.sources.tables import WINE_COLUMNS


@pytest.fixture
def lines(spark, tmp_path):
    """Write sparse lines as the table that the jobs read."""

    def write(rows: list[tuple[int, str]]) -> str:
        spark.createDataFrame(rows, "line_id bigint, line string").write.parquet(str(tmp_path / "svm_lines.parquet"))
        return str(tmp_path)

    return write


def test_wine_tree_with_a_grade_unseen_in_training(spark, tmp_path):
    rows = [tuple([float(i % 7)] * 11) + (5 + i % 2,) for i in range(200)]
    df = spark.createDataFrame(rows + [tuple([float(9 + i)] * 11) + (90 + i,) for i in range(20)], WINE_COLUMNS)
    df.withColumn("quality", df.quality.cast("int")).write.parquet(str(tmp_path / "wine_samples.parquet"))
    run = wine.quality_tree_run(spark, str(tmp_path))
    rows = run.predictions.select("quality", "predicted_label").collect()
    result = run.accuracy.first()
    assert result["n_test"] == len(rows) and result["n_correct"] == sum(r[0] == r[1] for r in rows)
