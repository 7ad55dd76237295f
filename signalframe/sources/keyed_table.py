"""A merge-on-read table with one row per key, updated through upserts."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalframe.operators.windows import deduplicate_by_key
from signalframe.session import default_options, get_listing_options
from signalframe.sources.folders import VersionedFolder, get_folder_size, list_names
from signalframe.sources.tables import empty_table

MONTH_PARTITION_EXPR = "year(quote_date) * 100 + month(quote_date)"
# Extract a row's version number from its file path: .../v000007/section=202401/part-...
_FILE_VERSION_EXPR = (
    "int(substring_index(substring_index(_metadata.file_path, '/v', -1), '/', 1))"
)
# The manifest marks a write as committed, so no _SUCCESS file is needed.
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

# Maps each version's path to the partitions it contains, oldest version first.
PartitionVersions = Mapping[str, Sequence[int]]


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table in a :class:`VersionedFolder`, with one current row per key.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table. Rows are deduplicated
    on read by applying ``pick`` to the ``order`` expressions; the default keeps the latest write. Upserts are
    idempotent. Once the table has ``max_parts`` versions, the small recent ones are compacted.

    Each version is partitioned by ``section``, a low-cardinality integer expression over the keys, such as
    :data:`MONTH_PARTITION_EXPR`. A partition present in only one version is read without a shuffle. With ``gather``,
    rows are rebalanced by ``section`` to reduce the file count; otherwise each task writes its rows directly.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str] = ("part_no",)
    pick: Callable[[Column, Column], Column] = F.max_by
    section: str = "0"
    max_parts: int = 32
    gather: bool = True

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._folder.live())

    def read(
        self, matching: DataFrame | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current rows. If ``matching`` is given, return only its keys and scan only their partitions.

        Deduplication processes all requested ``columns``, so pruning them here is cheaper than selecting them later.
        """
        versions = self._folder.manifest()
        if versions and matching is not None:
            df = self._winners(self._look_up(versions, matching), columns)
        else:
            df = self._settled(versions, columns)
        return df.filter("NOT is_deleted").select(*(columns or self.columns))

    def upsert(self, df: DataFrame, delete_where: str = "false") -> None:
        """Atomically upsert ``df``, which must have unique keys. Rows matching ``delete_where`` delete their key.

        ``df`` is evaluated only once, by the write. If it is empty, no file is written and no version is added.
        """
        changes_df = df.selectExpr(*self.columns, f"{delete_where} AS is_deleted")
        self._write(changes_df, self._folder.extending(unless_empty=True))
        if len(versions := self._folder.manifest()) >= self.max_parts:
            self._merge_recent(versions)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which must have unique keys."""
        self._write(
            df.selectExpr(*self.columns, "false AS is_deleted"),
            self._folder.replacing(),
        )

    @property
    def _folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path, describe=self._sections_in)

    def _sections_of(self, df: DataFrame) -> set[int]:
        return {row[0] for row in df.selectExpr(self.section).distinct().collect()}

    def _sections_in(self, version_path: str) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in list_names(self.spark, version_path)
            if "=" in name
        )

    def _winners(self, df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
        value_columns = [
            *(name for name in columns or self.columns if name not in self.keys),
            "is_deleted",
        ]
        return deduplicate_by_key(df, self.keys, value_columns, self.order, self.pick)

    def _settled(
        self, versions: PartitionVersions, columns: Sequence[str] | None = None
    ) -> DataFrame:
        version_counts = Counter(
            partition for partitions in versions.values() for partition in partitions
        )
        overlapping_partitions = {
            partition for partition, count in version_counts.items() if count > 1
        }
        deduped_df = self._winners(
            self._scan(versions, overlapping_partitions), columns
        )
        disjoint_df = self._scan(
            versions, version_counts.keys() - overlapping_partitions
        )
        return disjoint_df.drop(
            *set(disjoint_df.columns).difference(deduped_df.columns)
        ).unionByName(deduped_df)

    def _scan(
        self, versions: PartitionVersions, target_partitions: set[int]
    ) -> DataFrame:
        """Read the stored rows in ``target_partitions`` without listing any other partition directories."""
        schema = f"{self.schema}, is_deleted boolean"
        scans = [empty_table(self.spark, f"{schema}, part_no int")]
        for version_index, (path, partitions) in enumerate(versions.items()):
            if selected := sorted(target_partitions.intersection(partitions)):
                with default_options(self.spark, get_listing_options(self.spark)):
                    reader = self.spark.read.schema(f"{schema}, section int").option(
                        "basePath", path
                    )
                    df = reader.parquet(
                        *(f"{path}/section={partition}" for partition in selected)
                    )
                scans.append(
                    df.filter(F.col("section").isin(selected)).withColumn(
                        "section", F.lit(version_index)
                    )
                )
        return reduce(DataFrame.union, scans)

    def _look_up(self, versions: PartitionVersions, keys_df: DataFrame) -> DataFrame:
        """Read rows matching ``keys_df`` without deduplicating, using one scan and one join across all versions."""
        target_partitions = self._sections_of(keys_df)
        paths = [
            f"{path}/section={p}"
            for path, partitions in versions.items()
            for p in partitions
            if p in target_partitions
        ]
        schema = f"{self.schema}, is_deleted boolean"
        if not paths:
            return empty_table(self.spark, f"{schema}, part_no int")
        with default_options(self.spark, get_listing_options(self.spark)):
            df = self.spark.read.schema(schema).parquet(*paths)
        # Avoid a semi join: Spark would push it below the version projection and shuffle the full path with every row.
        return df.withColumn("part_no", F.expr(_FILE_VERSION_EXPR)).join(
            keys_df, keys_df.columns
        )

    def _merge_recent(self, versions: PartitionVersions) -> None:
        """Compact from the first version no larger than all later ones combined, so most data is rarely rewritten."""
        sizes = [get_folder_size(self.spark, path) for path in versions]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), None
        )
        if start_index is None:
            return
        recent_versions = dict(list(versions.items())[start_index:])
        # Retain tombstones while an older version might still contain their keys.
        compacted_df = self._settled(recent_versions).filter(
            "true" if start_index else "NOT is_deleted"
        )
        self._write(
            compacted_df, self._folder.replacing(since=next(iter(recent_versions)))
        )

    def _write(self, df: DataFrame, transaction: AbstractContextManager[str]) -> None:
        output_df = df.withColumn("section", F.expr(f"int({self.section})"))
        if self.gather:
            output_df = output_df.hint("rebalance", "section")
        with transaction as path:
            output_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).partitionBy(
                "section"
            ).parquet(path)
