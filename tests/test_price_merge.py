"""A price merge looks up existing bars in a single table scan, regardless of the number of prior writes."""

from signalframe.plans import stores
from signalframe.session import default_options
from signalframe.sources.keyed_table import MONTH_PARTITION_EXPR, KeyedTable
from tests.builders import day, quote, table
from tests.compare import collect_sorted_tuples

NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_key_lookup_uses_one_scan_and_join_across_upserts(spark, tmp_path, capsys):
    path = str(tmp_path / "v9" / "a store")
    keyed_table = KeyedTable(
        spark,
        path,
        "quote_date date, v int",
        ["quote_date"],
        section=MONTH_PARTITION_EXPR,
    )
    for batch in [{1: 9, 2: 9, 3: 9, 40: 9}, {1: 5, 2: None}, {1: 7, 70: 7}]:
        batch_df = spark.createDataFrame(
            [(day(n), value) for n, value in batch.items()], keyed_table.schema
        )
        keyed_table.upsert(batch_df, delete_where="v IS NULL")
    keys_df = spark.createDataFrame(
        [(n and day(n),) for n in (1, 1, 2, 40, 40, 200, None)], "quote_date date"
    )
    with default_options(spark, NO_BROADCAST_CONF):
        matched_df = keyed_table.read(matching=keys_df)
        matched_df.explain()
        assert collect_sorted_tuples(matched_df) == [(day(1), 7), (day(40), 9)]
    plan = capsys.readouterr().out
    assert [
        plan.count(operator) for operator in ("FileScan", "SortMergeJoin", "Exchange")
    ] == [1, 1, 2]
    assert keyed_table.read(matching=keys_df.filter("month(quote_date) > 3")).isEmpty()


def test_merge_prunes_close_price_column_from_scan(
    spark, tmp_path, monkeypatch, capsys
):
    for batch_no in range(2):
        stores.run_price_merge(
            table(spark, "quotes", [quote(batch_no, "A", 1, 1.0)]),
            str(tmp_path),
            batch_no,
        )
    monkeypatch.setattr(KeyedTable, "upsert", lambda _, df: df.explain("formatted"))
    stores.run_price_merge(
        table(spark, "quotes", [quote(2, "A", 1, 2.0)]), str(tmp_path), 2
    )
    (read_schema,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert "close_price" not in read_schema


def test_merge_ignores_null_keys_duplicates_stale_versions_and_empty_batches(
    spark, tmp_path
):
    initial = [
        quote(1, "A", 1, 1.0),
        quote(2, "", 1, None),
        quote(3, None, 1, 3.0),
        quote(4, "A", None, 4.0),
    ]
    corrections = [quote(5, "A", 1, None, published=9), quote(6, "A", 40, -6.0)]
    late_arrivals = [
        quote(7, "A", 1, 7.0, published=5),
        quote(8, "", 1, 8.0),
        quote(9, "a", 1, 9.0),
    ]
    same_timestamp = [quote(10, "A", 1, 0.0, published=9)]
    for batch_no, batch in enumerate(
        [
            [],
            initial * 2,
            corrections,
            [],
            late_arrivals * 2,
            same_timestamp,
            corrections,
        ]
    ):
        stores.run_price_merge(table(spark, "quotes", batch), str(tmp_path), batch_no)
    assert collect_sorted_tuples(
        stores.get_close_table(spark, str(tmp_path)).read().drop("published_at")
    ) == [
        ("", day(1), 8, 8.0, 1, 1),
        ("A", day(1), 10, 0.0, 1, 2),
        ("A", day(40), 6, -6.0, 2, 0),
        ("a", day(1), 9, 9.0, 4, 0),
    ]
