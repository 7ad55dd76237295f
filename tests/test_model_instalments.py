"""Tests that a batch of models is fitted and written with one task per core. The prices are synthetic."""

from signalframe.plans.model_store import get_model_table, refresh_models
from signalframe.session import INITIAL_PARTITIONS, default_options


def test_small_batch_is_fitted_and_written_with_at_most_one_task_per_core(
    spark, tmp_path
):
    n_cores = spark.sparkContext.defaultParallelism
    closes = spark.range(1_202).selectExpr(
        "string(id div 30) AS symbol",
        "date_from_unix_date(int(id % 30)) AS date",
        "2 + sin(id * id) AS price",
    )
    model_table = get_model_table(spark, str(tmp_path))
    with default_options(spark, {INITIAL_PARTITIONS: str(4 * n_cores)}):
        refresh_models(closes, model_table)
    assert dict(model_table.read().groupBy("status").count().collect()) == {
        "fitted": 120,
        "too_short": 3,
    }
    assert min(2, n_cores) <= len(list(tmp_path.rglob("*.parquet"))) <= n_cores
