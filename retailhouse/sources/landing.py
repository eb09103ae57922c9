"""A Spark data source over a landing folder: one row per file, empty files included.

Spark's own file formats drop zero-length files, yet an empty landed file
is still a file that arrived.  ``landing_folder`` lists the folder and
reads each file whole (UTF-8, line endings and byte-order mark kept).  It
works as a batch source and as a streaming source.

A streamed folder has an arrival log beside its files, in ``_arrivals`` (or
the folder that the option ``log`` names).  Each look into the folder adds one
numbered entry with the names that are new, and a stream's offset is just the
number of the last entry it read.  Files are told apart by name: one that is
touched or copied back is no new arrival.  They must be put in place whole -
the usual write-then-rename landing.  Every 50th entry also repeats all earlier
ones, so that a restart reads few entries.

Reads run on the executors, one partition per group of files; only the
listing happens on the driver, as with any file source.

Register once per session with ``register(spark)``, then::

    spark.read.format("landing_folder").load(path)
    spark.readStream.format("landing_folder").load(path)
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

SCHEMA = "path string, data string, size bigint"
FILES_PER_PARTITION = 64
COMPACT_EVERY = 50


def _filesystem(path: str):
    import pyarrow.fs as pafs

    if "://" in path and not path.startswith("file://"):
        scheme, rest = path.split("://", 1)
        if scheme in ("s3a", "s3n"):        # Hadoop's names for the same object store
            scheme = "s3"
        fs, root = pafs.FileSystem.from_uri(f"{scheme}://{rest}")
        return fs, root
    return pafs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")


def list_files(path: str) -> list[str]:
    """The names of the folder's regular files, sorted; hidden and temporary ones (after '.' or '_') are skipped."""
    import pyarrow.fs as pafs

    fs, root = _filesystem(path)
    infos = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True, recursive=False))
    names = (os.path.basename(info.path) for info in infos if info.type == pafs.FileType.File)
    return sorted(name for name in names if not name.startswith((".", "_")))


class ArrivalLog:
    """Which files came with which look into a folder: name -> number of its entry.

    One stream per folder may add entries at a time; others can read along.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.last = 0
        self.entry_of: dict[str, int] = {}

    def _read(self, number: int) -> dict[str, int]:
        fs, root = _filesystem(self.folder)
        with fs.open_input_stream(f"{root}/{number:012d}.json") as f:
            return json.loads(f.read())

    def refresh(self) -> None:
        """Take in the entries written since the last call, from the newest one that repeats all others on."""
        numbers = [int(name[:-5]) for name in list_files(self.folder) if name.endswith(".json")]
        whole = max([n for n in numbers if n % COMPACT_EVERY == 0], default=0)
        for number in numbers:
            if number > self.last and number >= whole:
                self.entry_of.update(self._read(number))
        self.last = max([self.last, *numbers])

    def add(self, names: list[str]) -> int:
        """Log the names that are new, if any; returns the number of the last entry."""
        self.refresh()
        new = {name: self.last + 1 for name in names if name not in self.entry_of}
        if new:
            number = self.last + 1
            self.entry_of.update(new)
            entry = self.entry_of if number % COMPACT_EVERY == 0 else new
            fs, root = _filesystem(self.folder)
            fs.create_dir(root, recursive=True)
            with fs.open_output_stream(f"{root}/.{number:012d}.json") as f:
                f.write(json.dumps(entry).encode())
            fs.move(f"{root}/.{number:012d}.json", f"{root}/{number:012d}.json")
            self.last = number
        return self.last


class FileGroup(InputPartition):
    def __init__(self, paths: list[str], root: str):
        super().__init__(paths)
        self.paths = paths
        self.root = root


def _read_group(group: FileGroup) -> Iterator[tuple[str, str, int]]:
    fs, _ = _filesystem(group.root)
    for p in group.paths:
        with fs.open_input_stream(p) as f:
            raw = f.read()
        yield (p, raw.decode("utf-8"), len(raw))


def _groups(folder: str, names: list[str]) -> list[FileGroup]:
    _, root = _filesystem(folder)
    paths = [f"{root.rstrip('/')}/{name}" for name in names]
    return [FileGroup(paths[i:i + FILES_PER_PARTITION], folder) for i in range(0, len(paths), FILES_PER_PARTITION)]


class _BatchReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self):
        return _groups(self.path, list_files(self.path)) or [FileGroup([], self.path)]

    def read(self, partition: FileGroup):
        yield from _read_group(partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, path: str, log: str):
        self.path = path
        self.log = ArrivalLog(log)

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        return {"entry": self.log.add(list_files(self.path))}

    def partitions(self, start: dict, end: dict):
        self.log.refresh()
        return _groups(self.path, sorted(name for name, entry in self.log.entry_of.items()
                                         if start["entry"] < entry <= end["entry"]))

    def read(self, partition: FileGroup):
        yield from _read_group(partition)

    def commit(self, end: dict) -> None:
        pass


class LandingFolder(DataSource):
    """Whole files of one folder as rows (path, data, size)."""

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return SCHEMA

    def _path(self) -> str:
        path = self.options.get("path")
        if not path:
            raise ValueError("landing_folder needs a path")
        return path

    def reader(self, schema):
        return _BatchReader(self._path())

    def streamReader(self, schema):
        return _StreamReader(self._path(), self.options.get("log") or f"{self._path().rstrip('/')}/_arrivals")


def register(spark: SparkSession) -> None:
    spark.dataSource.register(LandingFolder)
