"""Warehouse storage: immutable Parquet folders per table, and a manifest that says which of them count.

Layout below ``location``::

    <layer>/<table>/<folder>/              rows of one write, never changed afterwards
    <layer>/<table>/_versions/<n>.json     the table after its n-th commit
    _scratch/<name>                        intermediate results of a running job

A manifest lists the table's *parts* by name: the rows of one load, of one
day, of one key bucket, or ``all`` for a table that is replaced whole.  A
write stores its rows once, in a new folder, and a commit then adds the next
manifest.  Readers see the table before or after a commit, never half of it;
a write that dies part-way leaves a folder that no manifest names.  Writing a
part of the same name again replaces it, so a repeated load or a replayed
micro-batch keeps its rows once.

Tables can be *attached* from a folder of landed feeds: their rows are read
where they lie, beside the parts that the warehouse adds, and are not copied.

One process at a time may commit to a table.  Folders that no manifest needs
any more stay (``unused_folders`` lists them), since an earlier version may
still be read or backed up; streams that rewrite parts all the time drop the
folders they made themselves (``drop_superseded``).
"""

from __future__ import annotations

import datetime as dt
import json
import re
import threading
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retailhouse import schemas
from retailhouse.sources.feeds import FEED_LAYOUTS, feed_path

WHOLE = "all"        # the one part of a table that is replaced whole
LANDED = "landed"    # the part read from the attached feeds folder
PART_COLUMN = "part"
NO_PART = "none"     # the part of rows whose part is NULL
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"   # where Spark writes the rows whose partition column is NULL
COMPRESSION = "zstd"  # loads and backups store the same rows several times, so size counts


def load_id_of(load_ts: dt.datetime) -> str:
    """The part name of one load; names of later loads sort after it."""
    return load_ts.strftime("%Y%m%dT%H%M%S%f")


def no_rows(spark: SparkSession, layout: StructType) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in layout.fields])


class Warehouse:
    """Tables of one warehouse below ``location``.

    ``feeds`` optionally names a folder of landed raw feeds and prior
    warehouse tables (see ``sources.feeds``).  Raw tables start out attached
    to it; ``attach`` does the same for the prior dimensions and facts.
    """

    def __init__(self, spark: SparkSession, location: str, feeds: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.feeds = feeds
        self._locks: dict[str, threading.Lock] = {}
        self._newest: dict[str, int] = {}
        self._made: dict[str, set[str]] = {}
        self._named: set[str] = set()

    def path(self, table: str) -> str:
        layer, name = table.split(".")
        return f"{self.location}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    # -- manifests -----------------------------------------------------------
    def _manifest(self, table: str, version: int) -> str:
        return f"{self.path(table)}/_versions/{version:012d}.json"

    def version(self, table: str) -> int:
        """Number of the table's newest manifest; 0 if it has none."""
        newest = self._newest.get(table)
        if newest is None:
            folder, fs = self._fs(f"{self.path(table)}/_versions")
            names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
            newest = max([int(n[:12]) for n in names if re.fullmatch(r"\d{12}\.json", n)], default=0)
        while self.exists(self._manifest(table, newest + 1)):
            newest += 1
        if newest:
            self._newest[table] = newest
        return newest

    def read_json(self, path: str) -> dict:
        p, fs = self._fs(path)
        jvm, stream = self.spark.sparkContext._jvm, fs.open(p)
        try:
            return json.loads(jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine())
        finally:
            stream.close()

    def write_json(self, path: str, value: dict) -> None:
        """Put a small file in place whole: written under another name first, then renamed."""
        folder, name = path.rsplit("/", 1)
        temporary, fs = self._fs(f"{folder}/.{uuid.uuid4().hex}-{name}")
        stream = fs.create(temporary, False)
        try:
            stream.write(bytearray(json.dumps(value).encode("utf-8")))
        finally:
            stream.close()
        target = self._fs(path)[0]
        if fs.exists(target) or not fs.rename(temporary, target):
            fs.delete(temporary, False)
            raise FileExistsError(f"{path} is already there: another process committed to this table")

    def state(self, table: str) -> dict:
        """The newest manifest: ``parts`` (name -> folder, rows, last_id) and ``runs`` (load -> rows written)."""
        version = self.version(table)
        if version:
            return self.read_json(self._manifest(table, version))
        name = table.split(".")[1]
        attached = table.startswith("raw.") and self.feeds and name in FEED_LAYOUTS
        return {"parts": {LANDED: {"feed": feed_path(self.feeds, name)}} if attached else {}, "runs": {}}

    def commit(self, table: str, change: Callable[[dict], None]) -> None:
        """Make ``change(state)`` the table's next version."""
        with self._locks.setdefault(table, threading.Lock()):
            state = self.state(table)
            change(state)
            self.write_json(self._manifest(table, self.version(table) + 1), state)
        if table in self._named:
            self.register([table])

    def put(self, table: str, parts: dict[str, dict], whole: bool = False, run: str | None = None,
            written: int | None = None, **notes) -> None:
        """Commit parts beside the others, or in place of all (``whole``); a part without rows is left out.

        ``run`` and ``written`` record that a load has written this table,
        ``notes`` whatever else must change together with the rows.
        """
        def change(state: dict) -> None:
            kept = {} if whole else state["parts"]
            state["parts"] = {name: part for name, part in {**kept, **parts}.items() if part.get("rows") != 0}
            if run is not None:
                state["runs"][run] = written
            state.update(notes)

        self.commit(table, change)

    # -- creation ------------------------------------------------------------
    def create(self, tables: list[str] | None = None) -> DataFrame:
        """Create every missing table empty; safe to repeat.

        Raw tables of an attached feeds folder keep their landed rows unless
        they are named.  Returns one row per (table, column, type).
        """
        rows = []
        if tables is None:
            attached = set(FEED_LAYOUTS) if self.feeds else set()
            tables = [t for t in schemas.TABLES
                      if not (t.startswith("raw.") and t.split(".")[1] in attached)]
        for table in tables:
            if not self.version(table):
                self.put(table, {}, whole=True)
            rows += [(table, f.name, f.dataType.simpleString()) for f in schemas.schema(table).fields]
        return self.spark.createDataFrame(rows, "table string, column string, type string")

    def attach(self, tables: list[str]) -> None:
        """Start tables from their prior rows in the feeds folder, read in place."""
        for table in tables:
            self.put(table, {LANDED: {"feed": feed_path(self.feeds, table.split(".")[1])}}, whole=True)

    # -- reads ---------------------------------------------------------------
    def folder(self, table: str, part: dict) -> str:
        return part.get("feed") or f"{self.path(table)}/{part['folder']}"

    def read_parts(self, table: str, parts: Iterable[dict]) -> DataFrame:
        """The rows of some parts of a table, also of parts that are not committed yet."""
        layout = schemas.schema(table)
        parts = list(parts)
        own = [self.folder(table, part) for part in parts if "feed" not in part]
        frames = [self.spark.read.parquet(part["feed"]).select([F.col(f.name).cast(f.dataType).alias(f.name)
                                                                for f in layout.fields])
                  for part in parts if "feed" in part]
        if own:
            frames.append(self.spark.read.schema(layout).parquet(*own))
        out = frames[0] if frames else no_rows(self.spark, layout)
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def read(self, table: str) -> DataFrame:
        """The current rows of a table.  Later commits do not change what the DataFrame reads."""
        return self.read_parts(table, self.state(table)["parts"].values())

    def read_load(self, table: str, load_id: str) -> DataFrame:
        """The rows that one load added; no other load's files are opened."""
        return self.read_parts(table, [p for name, p in self.state(table)["parts"].items() if name == load_id])

    def read_other_loads(self, table: str, load_id: str) -> DataFrame:
        """The rows of all parts but the one that ``load_id`` wrote."""
        return self.read_parts(table, [p for name, p in self.state(table)["parts"].items() if name != load_id])

    def count(self, table: str) -> int:
        return self.read(table).count()

    def rows(self, table: str) -> int:
        """The row count by the manifest; only attached parts are counted anew."""
        parts = self.state(table)["parts"].values()
        attached = [p for p in parts if "feed" in p]
        return sum(p["rows"] for p in parts if "feed" not in p) + (
            self.read_parts(table, attached).count() if attached else 0)

    def next_id(self, table: str, load_id: str | None = None) -> int:
        """The first id after every id of the table, leaving out what ``load_id`` itself wrote before."""
        parts = [p for name, p in self.state(table)["parts"].items() if name != load_id]
        ids = [p["last_id"] for p in parts if p.get("last_id") is not None]
        attached = [p for p in parts if "feed" in p]
        if attached:
            ids.append(self.read_parts(table, attached).agg(F.max(schemas.ID_COLUMNS[table])).first()[0] or 0)
        return max(ids, default=0) + 1

    def loads(self, table: str) -> list[str]:
        """The loads whose rows a table holds, oldest first."""
        return sorted(name for name in self.state(table)["parts"] if name not in (LANDED, WHOLE))

    def done(self, table: str, run: str) -> int | None:
        """How many rows a load wrote to the table, or None if it has not written it."""
        return self.state(table)["runs"].get(run)

    # -- writes --------------------------------------------------------------
    @staticmethod
    def _fitted(table: str, df: DataFrame) -> list[Column]:
        """The table's columns from ``df``.

        A column that the table lacks is refused, a missing one becomes NULL,
        and the write fails on text longer than its column allows.
        """
        layout = schemas.schema(table)
        unknown = [c for c in df.columns if c not in layout.names]
        if unknown:
            raise ValueError(f"{table} has no column {', '.join(unknown)}")
        limits = schemas.MAX_LENGTHS.get(table, {})
        columns = []
        for field in layout.fields:
            value = (F.col(field.name) if field.name in df.columns else F.lit(None)).cast(field.dataType)
            if field.name in limits:
                message = F.lit(f"{table}.{field.name} is longer than {limits[field.name]} characters")
                value = F.when(F.char_length(value) > limits[field.name], F.raise_error(message).cast(field.dataType)
                               ).otherwise(value)
            columns.append(value.alias(field.name))
        return columns

    def _store(self, table: str, rows: DataFrame, write: Callable[[DataFrame, str], None]) -> dict:
        """Write rows to a new folder; they are counted during the write, so no second pass is needed."""
        folder = uuid.uuid4().hex
        id_column = schemas.ID_COLUMNS.get(table)
        observation = Observation()
        measures = [F.count(F.lit(1)).alias("rows")] + ([F.max(id_column).alias("last_id")] if id_column else [])
        write(rows.observe(observation, *measures), f"{self.path(table)}/{folder}")
        self._made.setdefault(table, set()).add(folder)
        found = observation.get
        return {"folder": folder, "rows": int(found["rows"]), "last_id": found.get("last_id")}

    def write(self, table: str, df: DataFrame) -> dict:
        """Store rows as a part that no reader sees until it is committed with ``put``."""
        return self._store(table, df.select(self._fitted(table, df)), lambda rows, path: rows.write.parquet(path, compression=COMPRESSION))

    def replace(self, table: str, df: DataFrame, on_written: Callable[[str, str], None] | None = None, **notes) -> int:
        """Make ``df`` the table's whole content, written once; returns its row count."""
        return self.append(table, df, WHOLE, on_written, whole=True, **notes)

    def append(self, table: str, df: DataFrame, load_id: str | None = None,
               on_written: Callable[[str, str], None] | None = None, whole: bool = False, **notes) -> int:
        """Add one load's rows, repeats included; returns how many.

        The same load again replaces its earlier rows instead of adding them
        twice; without a ``load_id`` every call adds.  ``whole`` drops all
        other loads.  ``on_written(table, 'before_publish')`` is called when
        the rows are stored but not yet visible.
        """
        part = self.write(table, df)
        if on_written is not None:
            on_written(table, "before_publish")
        if "run" in notes:
            notes.setdefault("written", part["rows"])
        self.put(table, {load_id or f"added-{uuid.uuid4().hex}": part}, whole=whole, **notes)
        return part["rows"]

    def replace_parts(self, table: str, df: DataFrame, part: Column, touched: Iterable[str], gathered: bool = False,
                      **notes) -> dict[str, int]:
        """Rewrite only the ``touched`` parts of a table; returns their new row counts.

        ``part`` names the part of each row of ``df``, which holds all rows
        that the touched parts shall have; rows where it is NULL form the part
        ``none``.  Other parts keep their files.  Tasks sort their rows by
        ``part``, which is much faster for dates and numbers than for text.
        ``gathered`` rows already lie together by part and are not shuffled.
        """
        split = df.select(*self._fitted(table, df), part.alias(PART_COLUMN))
        if not gathered:
            split = split.hint("rebalance", PART_COLUMN)
        stored = self._store(table, split, lambda rows, path: rows.write.partitionBy(PART_COLUMN).parquet(
            path, compression=COMPRESSION))
        layout = StructType([StructField(PART_COLUMN, StringType())])
        found = [] if not stored["rows"] else self.spark.read.schema(layout).parquet(
            self.folder(table, stored)).groupBy(PART_COLUMN).count().collect()
        written = {NO_PART if name is None else name: {
            "folder": f"{stored['folder']}/{PART_COLUMN}={NULL_FOLDER if name is None else name}", "rows": n}
            for name, n in found}
        counts = {name: part["rows"] for name, part in written.items()}
        self.put(table, {**{name: {"rows": 0} for name in touched}, **written}, **notes)
        return {name: counts.get(name, 0) for name in touched}

    # -- folders that are no longer needed --------------------------------------
    def unused_folders(self, table: str) -> list[str]:
        """Folders of a table that its newest version does not name."""
        folder, fs = self._fs(self.path(table))
        used = {p["folder"].split("/")[0] for p in self.state(table)["parts"].values() if "folder" in p}
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(f"{self.path(table)}/{name}" for name in names if name not in used and name[0] not in "_.")

    def drop_superseded(self, table: str) -> None:
        """Delete the folders that this object wrote and that the two newest versions do not name."""
        version = self.version(table)
        used = {p["folder"].split("/")[0] for v in (version, version - 1) if v > 0
                for p in self.read_json(self._manifest(table, v))["parts"].values() if "folder" in p}
        for folder in self._made.get(table, set()) - used:
            path, fs = self._fs(f"{self.path(table)}/{folder}")
            fs.delete(path, True)
        self._made[table] = self._made.get(table, set()) & used

    # -- intermediate results --------------------------------------------------
    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once below the warehouse and return it read back.

        Cuts the lineage, so that several writes fed from one result do not
        each recompute it, and a lost executor costs a re-read, not a rerun.
        """
        path = f"{self.location}/_scratch/{name}"
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, name: str) -> None:
        """Delete what ``materialize`` wrote under this name in the same run."""
        path, fs = self._fs(f"{self.location}/_scratch/{name}")
        fs.delete(path, True)

    # -- names in SQL ------------------------------------------------------------
    def register(self, tables: list[str]) -> None:
        """Make tables readable in SQL as layer.table.

        The views follow the commits of this object; another process
        registers again to see them.
        """
        for table in tables:
            fields = schemas.schema(table).fields
            columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
            nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
            parts = self.state(table)["parts"].values()
            own = ",".join(p["folder"] for p in parts if "folder" in p)
            sources = [p["feed"] for p in parts if "feed" in p] + ([f"{self.path(table)}/{{{own}}}"] if own else [])
            rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{s}`" for s in sources)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {table} AS {rows or f'SELECT {nothing} WHERE false'}")
            self._named.add(table)
