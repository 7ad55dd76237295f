"""Tests for column pruning when reading a keyed table."""

from signalframe.sources.keyed_table import KeyedTable
from tests.compare import collect_sorted_tuples


def test_read_resolves_row_versions_without_scanning_unselected_columns(
    spark, tmp_path, capsys
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "name string, status string, bulk array<double>", ["name"]
    )
    keyed_table.upsert(
        spark.createDataFrame(
            [(name, "old", [1.0]) for name in "ABC"], keyed_table.schema
        )
    )
    changes = spark.createDataFrame(
        [("A", None, [2.0]), ("B", "gone", None)], keyed_table.schema
    )
    keyed_table.upsert(changes, delete_where="bulk IS NULL")
    projected = keyed_table.read(columns=["name", "status"])
    projected.explain("formatted")
    read_schemas = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert read_schemas and not any("bulk" in schema for schema in read_schemas)
    assert collect_sorted_tuples(projected) == [("A", None), ("C", "old")]
