"""Output directories with atomic overwrite and append, on any file system that Spark can write to."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from signalframe.session import materialize_parquet


@dataclass(frozen=True)
class VersionedFolder:
    """A directory that stores its data in numbered version subdirectories, starting at ``v000001``.

    A version is committed by writing a manifest after its data. An interrupted job therefore leaves the previous data
    readable, and its partial files are never read. Manifests are numbered consecutively, so the latest is found by
    binary search without a directory listing. It records all live versions, each with the metadata that ``describe``
    returns for its path. Files are never overwritten or deleted. Assumes a single writer at a time.
    """

    spark: SparkSession
    path: str
    describe: Callable[[str], object] | None = None

    def manifest(self) -> dict[str, object]:
        """Return the path and metadata of each live version, oldest first."""
        return {
            f"{self.path}/{name}": metadata
            for name, metadata in self._newest()[1].items()
        }

    def live(self) -> list[str]:
        """Return the paths of the live versions, oldest first."""
        return list(self.manifest())

    def current(self) -> str:
        """Return the path of the latest committed version."""
        if not (live_paths := self.live()):
            raise FileNotFoundError(f"{self.path} holds no finished output.")
        return live_paths[-1]

    def superseded(self) -> list[str]:
        """Return the paths of replaced and abandoned versions, which a retention policy may remove."""
        live_versions = self._newest()[1]
        stale = {
            f"v{number:06d}" for number in range(_latest_version_number(live_versions))
        } - live_versions.keys()
        return [
            f"{self.path}/{name}"
            for name in sorted(stale.intersection(list_names(self.spark, self.path)))
        ]

    def replacing(self, since: str | None = None) -> AbstractContextManager[str]:
        """Yield a new version path. On success, it replaces all versions, or those from ``since`` onward."""
        return self._writing(lambda name: since not in (None, f"{self.path}/{name}"))

    def extending(self, unless_empty: bool = False) -> AbstractContextManager[str]:
        """Yield a new version path. On success, it is appended to the live versions.

        With ``unless_empty``, the commit is skipped if ``describe`` returns an empty result.
        """
        return self._writing(lambda name: True, unless_empty)

    def build_once(self, build: Callable[[str], object]) -> str:
        """Return the latest committed version's path, calling ``build`` to write one if none exists."""
        if not self.live():
            with self.replacing() as path:
                build(path)
        return self.current()

    @contextmanager
    def _writing(
        self, should_retain: Callable[[str], bool], unless_empty: bool = False
    ) -> Iterator[str]:
        manifest_no, live_versions = self._newest()
        name = f"v{_find_next_unused_number(self.spark, f'{self.path}/v', _latest_version_number(live_versions)):06d}"
        yield f"{self.path}/{name}"
        new_manifest = {
            version: live_versions[version]
            for version in takewhile(should_retain, live_versions)
        }
        new_manifest[name] = self.describe and self.describe(f"{self.path}/{name}")
        if new_manifest[name] or not unless_empty:
            write_text(
                self.spark,
                f"{self._manifests}{manifest_no + 1:06d}",
                json.dumps(new_manifest),
            )

    @property
    def _manifests(self) -> str:
        return f"{self.path}/_manifests/"

    def _newest(self) -> tuple[int, dict[str, object]]:
        number = _find_next_unused_number(self.spark, self._manifests, 0) - 1
        return number, (
            json.loads(read_text(self.spark, f"{self._manifests}{number:06d}"))
            if number
            else {}
        )


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Replace the Parquet table in ``folder`` with ``df`` and read it back."""
    with VersionedFolder(df.sparkSession, folder).replacing() as path:
        return materialize_parquet(df, path)


def get_or_create_table(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table in ``folder``, computing and writing it only if no committed version exists."""
    live_paths = VersionedFolder(spark, folder).live()
    return (
        spark.read.parquet(*live_paths)
        if live_paths
        else publish_table(compute(), folder)
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it does not exist."""
    fs, path = _locate(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, path = _locate(spark, folder)
    return fs.getContentSummary(path).getLength()


def count_files(spark: SparkSession, table: str) -> int:
    """Count the data files of a table stored as a file or directory, without fetching their names from the JVM."""
    fs, path = _locate(spark, table)
    return 1 if fs.isFile(path) else len(fs.globStatus(path.suffix("/[!._]*")))


def full_uri(spark: SparkSession, location: str) -> str:
    """Qualify a path against the cluster's default file system, returning a URI that PyArrow can open in a task."""
    fs, path = _locate(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory and return its :func:`full_uri`."""
    fs, path = _locate(spark, folder)
    fs.mkdirs(path)
    return full_uri(spark, folder)


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small text file into a string."""
    fs, path = _locate(spark, file)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Atomically write a small text file, which must not already exist."""
    fs, path = _locate(spark, file)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(file)


def _find_next_unused_number(spark: SparkSession, prefix: str, taken: int) -> int:
    """Find the first unused numeric suffix for ``prefix`` after ``taken``, assuming consecutive numbering."""

    def exists(number: int) -> bool:
        fs, path = _locate(spark, f"{prefix}{number:06d}")
        return fs.exists(path)

    step = 1
    while exists(taken + step):
        taken, step = taken + step, 2 * step
    while step := step // 2:
        taken += step * exists(taken + step)
    return taken + 1


def _latest_version_number(versions: dict[str, object]) -> int:
    return max((int(name[1:]) for name in versions), default=0)


def _locate(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
