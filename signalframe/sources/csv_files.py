"""Collections of unquoted CSV files in which every file has its own header.

Spark's file sources apply one schema to all files, provide no line numbers, and skip names that start with a dot or an
underscore, as index symbols do. Executors therefore list the files and read them in line-aligned blocks through
PyArrow, and Spark expressions parse the text. The same code path handles all input sizes.

``lines`` returns ``(file_name, header, line_no, fields)`` for every line, including the header line. ``header`` is the
result of applying the caller's ``parse_header`` to the first line's fields, evaluated once per block.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.session import checkpoint, get_task_count
from signalframe.sources.folders import VersionedFolder, full_uri, make_folder

HeaderParser = Callable[[Column], Column]

BLOCK_BYTES = 4 * 2**20
MAX_NAME_BYTES = 255
# Subdirectory for in-progress writes and for sidecar files that map hashed file names to their originals.
_STAGING_DIR = ".unpacked"
_HASHED_NAME_PATTERN = re.compile(r"[0-9a-f]{64}\.renamed")
_BYTE_ORDER_MARK = r"^\x{FEFF}"


@dataclass(frozen=True)
class CsvFolder:
    """A directory's files, listed once and non-recursively, or given by ``only`` as ``(entry, size)`` rows."""

    spark: SparkSession
    path: str
    only: DataFrame | None = None
    block_bytes: int = BLOCK_BYTES

    @cached_property
    def entries(self) -> DataFrame:
        """Each file's stored name (``entry``, possibly hashed), ``size`` and original ``file_name``."""
        uri = full_uri(self.spark, self.path)

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                if "entry" not in batch.column_names:
                    files = [
                        info
                        for info in fs.get_file_info(FileSelector(root))
                        if info.is_file
                    ]
                    entries = pa.array(
                        [info.path.rpartition("/")[2] for info in files], pa.string()
                    )
                    batch = pa.record_batch(
                        {
                            "entry": entries,
                            "size": pa.array([i.size for i in files], pa.int64()),
                        }
                    )
                names = [
                    _read_original_name(fs, root, entry)
                    for entry in batch["entry"].to_pylist()
                ]
                yield batch.append_column("file_name", pa.array(names, pa.string()))

        input_df = (
            self.spark.range(1, numPartitions=1)
            if self.only is None
            else self.only.select("entry", "size")
        )
        return checkpoint(
            input_df.mapInArrow(
                list_entries, "entry string, size bigint, file_name string"
            )
        )

    def names(self) -> DataFrame:
        """Return every ``file_name``, including those of empty files."""
        return self.entries.select("file_name")

    def headers(self, parse_header: HeaderParser, suffix: str = "") -> DataFrame:
        """Return ``(file_name, header)`` for each non-empty file matching ``suffix``, reading only its first line."""
        files_df = self.entries.filter(F.col("file_name").endswith(suffix))
        first_lines_df = self._fetch(
            files_df.filter("size > 0").selectExpr("entry", "file_name", "0L AS start"),
            0,
        )
        return _with_header(first_lines_df, parse_header).select("file_name", "header")

    def lines(self, parse_header: HeaderParser, suffix: str = "") -> DataFrame:
        """Return the lines of files matching ``suffix``. Non-final blocks take an extra read to count their lines."""
        files_df = self.entries.filter(F.col("file_name").endswith(suffix))
        block_size = self.block_bytes
        offsets_expr = (
            f"explode(sequence(0, size - 1 - {block_size}, {block_size})) AS start"
        )
        non_final_df = files_df.filter(f"size > {block_size}").selectExpr(
            "*", offsets_expr
        )
        line_count = F.sum(F.expr(r"regexp_count(text, '\n')")).over(
            Window.partitionBy("entry").orderBy("start")
        )
        next_blocks_df = self._fetch(non_final_df, block_size).select(
            "entry", "file_name", F.col("start") + block_size, line_count
        )
        blocks_df = files_df.selectExpr(
            "entry", "file_name", "0L AS start", "0L AS lines_before"
        ).union(next_blocks_df)
        return _split_lines(self._fetch(blocks_df, block_size), parse_header)

    def _fetch(self, blocks_df: DataFrame, length: int) -> DataFrame:
        """Add the file's ``first_line`` and ``text``, the lines that begin within ``length`` bytes from ``start``."""
        uri = full_uri(self.spark, self.path)

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for index, block in enumerate(
                    batch.select(["entry", "start"]).to_pylist()
                ):
                    with io.BufferedReader(
                        fs.open_input_file(f"{root}/{block['entry']}")
                    ) as file:
                        chunks = [
                            file.readline(),
                            _read_line_block(
                                file, block["start"], block["start"] + length
                            ),
                        ]
                    columns = [
                        *batch.slice(index, 1).columns,
                        *(pa.array([chunk], pa.binary()) for chunk in chunks),
                    ]
                    yield pa.record_batch(
                        columns, [*batch.column_names, "first_line", "text"]
                    )

        schema = (
            f"{blocks_df.schema.toNullable().toDDL()}, first_line binary, text binary"
        )
        raw_df = blocks_df.repartition(
            get_task_count(self.spark), "entry", "start"
        ).mapInArrow(read_blocks, schema)
        return raw_df.withColumns(
            {name: F.col(name).cast("string") for name in ("first_line", "text")}
        )


@dataclass(frozen=True)
class CsvArchive:
    """CSV files stored in a table, with one ``(file_name, csv_text)`` row per file."""

    files: DataFrame

    def names(self) -> DataFrame:
        """Return every ``file_name``."""
        return self.files.select("file_name")

    def headers(self, parse_header: HeaderParser, suffix: str = "") -> DataFrame:
        """Return ``(file_name, header)`` for each non-empty file matching ``suffix``."""
        blocks_df = self._blocks().filter(F.col("file_name").endswith(suffix))
        return _with_header(blocks_df.filter("text <> ''"), parse_header).select(
            "file_name", "header"
        )

    def lines(self, parse_header: HeaderParser, suffix: str = "") -> DataFrame:
        """Return the lines of files matching ``suffix``."""
        return _split_lines(
            self._blocks().filter(F.col("file_name").endswith(suffix)), parse_header
        )

    def unpack(self, output_dir: str) -> CsvFolder:
        """Write each row as a file from the executors. Each file write is atomic and idempotent.

        Invalid file names are replaced with a hash; :class:`CsvFolder` recovers the original from a sidecar file.
        """
        spark = self.files.sparkSession
        make_folder(spark, f"{output_dir}/{_STAGING_DIR}")
        uri = full_uri(spark, output_dir)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for name, text in zip(
                    batch["file_name"].to_pylist(), batch["csv_text"]
                ):
                    if (entry := _to_entry_name(fs, name)) != name:
                        _write_atomically(
                            fs, root, f"{_STAGING_DIR}/{entry}", name.encode()
                        )
                    _write_atomically(fs, root, entry, text.as_buffer() or b"")
                yield batch.select(["file_name"])

        written_df = self.files.select("file_name", "csv_text").mapInArrow(
            write_files, "file_name string"
        )
        written_df.write.format("noop").mode("append").save()
        return CsvFolder(spark, output_dir)

    def _blocks(self) -> DataFrame:
        return self.files.selectExpr(
            "file_name",
            "csv_text AS first_line",
            "csv_text AS text",
            "0L AS lines_before",
        )


CsvFiles = CsvFolder | CsvArchive


def get_cached_source(
    spark: SparkSession, cache_dir: str, load: Callable[[], CsvArchive]
) -> CsvFolder:
    """Return the source files cached in ``cache_dir``, calling ``load`` only if no complete copy exists."""
    return CsvFolder(
        spark,
        VersionedFolder(spark, cache_dir).build_once(lambda path: load().unpack(path)),
    )


def _split_lines(blocks_df: DataFrame, parse_header: HeaderParser) -> DataFrame:
    """Split blocks into numbered lines on LF or CRLF. Any other carriage return remains part of its field."""
    return (
        _with_header(blocks_df.filter("text <> ''"), parse_header)
        .selectExpr("*", r"split(replace(text, '\r\n', '\n'), '\n') AS pieces")
        .selectExpr(
            "*", r"slice(pieces, 1, size(pieces) - int(endswith(text, '\n'))) AS lines"
        )
        .selectExpr(
            "*",
            "posexplode(transform(lines, line -> split(line, ','))) AS (index, fields)",
        )
        .selectExpr(
            "file_name", "header", "lines_before + index + 1 AS line_no", "fields"
        )
    )


def _with_header(blocks_df: DataFrame, parse_header: HeaderParser) -> DataFrame:
    first_line = F.expr(r"substring_index(replace(first_line, '\r\n', '\n'), '\n', 1)")
    column_names = F.split(F.regexp_replace(first_line, _BYTE_ORDER_MARK, ""), ",")
    return blocks_df.withColumn("header", column_names).withColumn(
        "header", parse_header(F.col("header"))
    )


def _read_line_block(file: io.BufferedReader, start: int, end: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, end)``."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline()
    text = file.read(max(end - file.tell(), 0))
    return text + file.readline() if text and not text.endswith(b"\n") else text


def _to_entry_name(fs: FileSystem, name: str) -> str:
    invalid_chars = set("/\0:" if fs.type_name == "hdfs" else "/\0")
    is_valid = (
        name not in ("", ".", "..", _STAGING_DIR)
        and len(name.encode()) <= MAX_NAME_BYTES
        and invalid_chars.isdisjoint(name)
    )
    return (
        name
        if is_valid and not _HASHED_NAME_PATTERN.fullmatch(name)
        else f"{hashlib.sha256(name.encode()).hexdigest()}.renamed"
    )


def _read_original_name(fs: FileSystem, root: str, entry: str) -> str:
    if (
        not _HASHED_NAME_PATTERN.fullmatch(entry)
        or not fs.get_file_info(f"{root}/{_STAGING_DIR}/{entry}").is_file
    ):
        return entry
    with fs.open_input_file(f"{root}/{_STAGING_DIR}/{entry}") as sidecar:
        return sidecar.read().decode()


def _write_atomically(fs: FileSystem, root: str, entry: str, content: bytes) -> None:
    temp_path = f"{root}/{_STAGING_DIR}/{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{root}/{entry}")
