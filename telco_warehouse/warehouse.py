"""A warehouse of versioned Parquet tables with an atomic commit log.

Plain Parquet has no transactions, so every write goes to a new version
folder and becomes visible only through a commit record:

    <root>/tables/<name>/<version>/part-*.parquet
    <root>/_log/seq=<n>/part-*.json     one record per commit, holding the
                                       full state: every table's current
                                       version(s) and every processed folder

A commit is a single small file written by one task, so a job that dies
before it leaves the previous state untouched; a job that dies after it has
published everything at once.  Readers therefore see the old or the new
tables, never a mix.  Each table is also exposed as a catalog view
``<database>.<name>`` that is repointed after a commit (and re-synced when a
warehouse is opened), so ``spark.table`` users follow the same rule.

Keyed tables that change a little every day keep a base version plus the
change versions committed since (``commit(changes=...)``).  A change version
holds one whole row per key, and a later one wins; readers merge
them on read - while the changed keys are few, the base passes through a
broadcast anti-join on the map side and is never shuffled or rewritten; when
they are many, their keys are, and few whole rows.
Tables without a key (quarantined rows, report history) take appended
versions the same way, read as their union.  After ``max_deltas`` changes,
or when they have outgrown the base, the next commit folds them into a new base.

Old versions are never deleted here: a long reader can keep reading the
version it started on, and clean-up is left to the operator.
"""

from __future__ import annotations

import copy
import json
import re
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .operators.joins import split_by_keys, without_keys

_LOG_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("meta", T.StringType()),
]
_LOG_SCHEMA = T.StructType(_LOG_FIELDS)
_LOG_READ_SCHEMA = T.StructType(_LOG_FIELDS + [T.StructField("seq", T.LongType())])

# Marks a folder of the log whose report has been exported.
REPORT = "report:"

# Keys of changed rows are broadcast for the merge on read; past this many, a
# bitmap of them is, and keys of base rows that it does not rule out are shuffled.
MAX_MERGED_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``; only where that is unset (a local
    session) is a folder under the SQL warehouse chosen and registered.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", d)
    try:
        spark.sparkContext.setCheckpointDir(d)
    except Exception:  # a remote session has no local SparkContext
        pass
    return d.rstrip("/")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """Versioned tables under ``root`` with views in catalog ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, max_deltas: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.max_deltas = max_deltas
        self._seq, self._tables, self._deltas, self._folders = self._load()
        if self.database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)}")
            self._point_views(list(self._tables))

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse under the shared folder, with its own database."""
        token = uuid.uuid4().hex[:12]
        root = f"{shared_dir(spark)}/telco_warehouse/{label}-{token}"
        return cls(spark, root, database=f"tw_{re.sub(r'[^a-z0-9_]', '_', label.lower())}_{token}")

    # -- state -------------------------------------------------------------
    def _load(self, seq: int | None = None):
        """The state that commit ``seq`` recorded, the newest one by default."""
        try:
            log = self.spark.read.schema(_LOG_READ_SCHEMA).json(f"{self.root}/_log")
            rows = log.where(log.seq == (log.agg({"seq": "max"}).first()[0] if seq is None else seq)).collect()
        except (AnalysisException, TypeError):
            return 0, {}, {}, set()
        if not rows:
            return 0, {}, {}, set()
        seq = rows[0]["seq"]
        tables = {r["name"]: (r["path"], r["schema"]) for r in rows if r["kind"] == "table"}
        deltas: dict[str, list[tuple[str, dict]]] = {}
        for r in rows:
            if r["kind"] == "delta":
                deltas.setdefault(r["name"], []).append((r["path"], json.loads(r["meta"])))
        for name in deltas:
            deltas[name].sort(key=lambda d: d[1]["order"])
        folders = {r["name"] for r in rows if r["kind"] == "folder"}
        return seq, tables, deltas, folders

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    @property
    def processed_folders(self) -> set[str]:
        return {f for f in self._folders if not f.startswith(REPORT)}

    @property
    def reported_folders(self) -> set[str]:
        """Processed folders whose report has been exported."""
        return {f.removeprefix(REPORT) for f in self._folders if f.startswith(REPORT)}

    def before_folder(self, folder: str) -> "Warehouse":
        """The tables as last committed before ``folder`` or a later one was
        processed, to read from only."""
        log = self.spark.read.schema(_LOG_READ_SCHEMA).json(f"{self.root}/_log")
        processed = F.when((F.col("kind") == "folder") & ~F.startswith("name", F.lit(REPORT)), F.col("name"))
        per_commit = log.groupBy("seq").agg(F.max(processed).alias("newest"))
        seq = per_commit.where(F.col("newest").isNull() | (F.col("newest") < folder)).agg(F.max("seq")).first()[0]
        past = copy.copy(self)
        _, past._tables, past._deltas, past._folders = self._load(seq)
        return past

    def mark_reported(self, folders: set[str]) -> None:
        self.commit({}, folders={REPORT + f for f in folders})

    def has(self, name: str) -> bool:
        return name in self._tables

    def path(self, name: str) -> str:
        return self._tables[name][0]

    def version(self, name: str) -> tuple[str, str]:
        """The stored version under the table's changes, as :meth:`commit` takes it."""
        return self._tables[name]

    def delta_count(self, name: str) -> int:
        return len(self._deltas.get(name, ()))

    def view_name(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}" if self.database else name

    # -- reading -------------------------------------------------------------
    def _schema(self, name: str) -> T.StructType:
        return T.StructType.fromJson(json.loads(self._tables[name][1]))

    def read_base(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(self._tables[name][0])

    def read(self, name: str, short_plan: bool = False) -> DataFrame:
        """The table's current rows: its base merged with its change versions.

        ``short_plan`` is for queries that use the table many times over: replaced
        rows are then shuffled whole where changes are many, but the plan stays small."""
        return self._merged(name, lambda df: df, short_plan)

    def read_near(self, name: str, keys: DataFrame, key: str, small: bool = False) -> DataFrame:
        """The current rows that may have one of ``keys`` in the table's key column
        ``key`` (only those that do, if the keys are ``small``).  Other rows are then left
        out before the merge, so it shuffles none of them.  Many keys are looked up
        after it: their plan would otherwise be repeated for every change version."""
        if not small:
            return split_by_keys(self.read(name, short_plan=True), keys, key)[1]
        return self._merged(name, lambda df: split_by_keys(df, keys, key, small)[1], short_plan=True)

    def _merged(self, name: str, chosen: Callable[[DataFrame], DataFrame], short_plan: bool) -> DataFrame:
        base = chosen(self.read_base(name))
        deltas = self._deltas.get(name)
        if not deltas:
            return base
        key = deltas[0][1]["key"]
        schema = self._schema(name)
        if key is None:
            # Appended rows: the table is its base plus every appended version.
            parts = [chosen(self.spark.read.schema(schema).parquet(p)) for p, _ in deltas]
            return reduce(DataFrame.unionByName, [base, *parts])
        parts = [
            chosen(self.spark.read.schema(schema).parquet(p)).withColumn("__order", F.lit(meta["order"]))
            for p, meta in deltas
        ]
        changed = reduce(DataFrame.unionByName, parts)
        latest = changed
        if len(deltas) > 1:
            w = Window.partitionBy(key).orderBy(F.col("__order").desc())
            latest = changed.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
        keys = changed.select(key)
        if sum(meta["rows"] for _, meta in deltas) <= MAX_MERGED_ROWS:
            kept = base.join(F.broadcast(keys), on=key, how="left_anti").select(*base.columns)
        elif short_plan:
            kept, near = split_by_keys(base, keys, key)
            kept = kept.unionByName(near.join(keys, on=key, how="left_anti").select(*base.columns))
        else:
            kept = without_keys(base, keys, key)
        return kept.unionByName(latest.select(*base.columns))

    # -- writing -------------------------------------------------------------
    def new_version_path(self, name: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/tables/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def stage(self, name: str, df: DataFrame) -> tuple[str, str]:
        """Write ``df`` as a new, not yet visible version of ``name``."""
        path = self.new_version_path(name)
        df.write.option("compression", "zstd").parquet(path)
        return path, df.schema.json()

    def stage_many(self, frames: dict[str, DataFrame], parallelism: int = 8) -> dict[str, tuple[str, str]]:
        """Stage several independent tables at once.

        Each write is its own Spark job; submitting them from a few threads
        lets the scheduler run small writes side by side instead of leaving
        most cores idle between them.
        """
        if not frames:
            return {}
        with ThreadPoolExecutor(max_workers=min(parallelism, len(frames))) as pool:
            futures = {name: pool.submit(self.stage, name, df) for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    def stage_change(self, name: str, df: DataFrame, key: str | None) -> tuple[str, str]:
        """Write changed rows of a keyed table, one per key (or, with ``key`` None, rows to
        append to a table without a key) as a not yet visible change version;
        returns ``(path, meta)`` for :meth:`commit`."""
        path = self.new_version_path(name + "__changes")
        df.write.option("compression", "zstd").parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        return path, json.dumps({"key": key, "rows": rows})

    def commit(
        self,
        versions: dict[str, tuple[str, str]],
        folders: set[str] | None = None,
        changes: dict[str, tuple[str, str]] | None = None,
        without: str | None = None,
        onto: Warehouse | None = None,
    ) -> None:
        """Make staged versions, change versions and processed folders
        visible at once.  A new version of a table replaces its base and its
        changes; a change version is added on top of the current ones, or of those
        in ``onto``, an earlier state, and then replaces what followed; the
        table named by ``without`` goes.

        If the record cannot be written, this object and the stored warehouse
        keep their state."""
        tables = {n: v for n, v in {**self._tables, **versions}.items() if n != without}
        deltas = {n: list(d) for n, d in self._deltas.items() if n not in versions and n != without}
        for name, (path, meta) in (changes or {}).items():
            info = json.loads(meta)
            info["order"] = self._seq + 1
            if onto is not None:
                tables[name], deltas[name] = onto._tables[name], list(onto._deltas.get(name, ()))
            deltas.setdefault(name, []).append((path, info))
        done = self._folders | set(folders or ())
        # The "commit" row keeps a record non-empty even with no tables left.
        rows = [("commit", None, None, None, None)]
        rows += [("table", n, p, s, None) for n, (p, s) in sorted(tables.items())]
        rows += [("delta", n, p, None, json.dumps(m)) for n, ds in sorted(deltas.items()) for p, m in ds]
        rows += [("folder", f, None, None, None) for f in sorted(done)]
        seq = self._write_record(self.spark.createDataFrame(rows, _LOG_SCHEMA))
        self._seq, self._tables, self._deltas, self._folders = seq, tables, deltas, done
        self._point_views(list(versions) + list(changes or {}))

    def _write_record(self, record: DataFrame) -> int:
        """Write the record under the next free number, and return that.

        A number may be taken by a record that a stopped run left unfinished:
        it holds no rows and is passed over.  A finished one is another
        writer's commit, which must not be lost."""
        seq = self._seq + 1
        while True:
            try:
                record.coalesce(1).write.json(f"{self.root}/_log/seq={seq}")
                return seq
            except AnalysisException as e:
                if e.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                if self._load()[0] != self._seq:
                    raise RuntimeError(f"another run has committed to {self.root}; open the warehouse again") from e
                seq += 1

    def needs_folding(self, name: str) -> bool:
        """Whether the next commit should fold the table's changes into a new base."""
        deltas = self._deltas.get(name, ())
        rows = sum(m["rows"] for _, m in deltas)
        return len(deltas) >= self.max_deltas or (rows > MAX_MERGED_ROWS and rows > self.read_base(name).count())

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's rows and definition; returns the stored table."""
        self.commit({name: self.stage(name, df)})
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows by column position, cast to the stored types, without
        rewriting existing files.  They become visible in one commit."""
        target = self._schema(name)
        src = df.select(*[df[df.columns[i]].cast(f.dataType).alias(f.name) for i, f in enumerate(target)])
        if any(meta["key"] for _, meta in self._deltas.get(name, ())):
            return self.write(name, self.read(name).unionByName(src))  # changes by key and appended rows don't mix
        self.commit({}, changes={name: self.stage_change(name, src, None)})
        return self.read(name)

    def truncate(self, name: str) -> None:
        """Empty a table, keeping its definition."""
        self.write(name, self.spark.createDataFrame([], self._schema(name)))

    def create(self, name: str, schema: T.StructType) -> DataFrame:
        """Declare an empty table with the given columns and types."""
        return self.write(name, self.spark.createDataFrame([], schema))

    def insert_overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's rows, matched to its columns by position and cast
        to its types, keeping its definition."""
        target = self._schema(name)
        if len(df.columns) != len(target):
            raise ValueError(f"{name} has {len(target)} columns, the rows have {len(df.columns)}")
        rows = df.select(*[df[df.columns[i]].cast(f.dataType).alias(f.name) for i, f in enumerate(target)])
        return self.write(name, rows)

    def drop(self, name: str) -> None:
        """Remove a table from the warehouse (and its view).  Its files stay,
        so a reader that already opened it can finish."""
        if name not in self._tables:
            return
        self.commit({}, without=name)
        if self.database:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.view_name(name)}")

    # -- catalog -------------------------------------------------------------
    def _point_views(self, names: list[str]) -> None:
        """Repoint several views; each resolves its own files, so they run side by side."""
        names = list(dict.fromkeys(n for n in names if n in self._tables))
        if not self.database or not names:
            return
        if len(names) == 1:
            self._point_view(names[0])
            return
        with ThreadPoolExecutor(max_workers=min(8, len(names))) as pool:
            for f in [pool.submit(self._point_view, n) for n in names]:
                f.result()

    def _point_view(self, name: str) -> None:
        path, _ = self._tables[name]
        cols = ", ".join(_quote(f.name) for f in self._schema(name))
        deltas = self._deltas.get(name)
        if not deltas:
            body = f"SELECT {cols} FROM parquet.`{path}`"
        elif deltas[0][1]["key"] is None:
            body = " UNION ALL ".join(f"SELECT {cols} FROM parquet.`{p}`" for p in [path] + [p for p, _ in deltas])
        else:
            key = _quote(deltas[0][1]["key"])
            changed = " UNION ALL ".join(
                f"SELECT {cols}, {m['order']} AS __order FROM parquet.`{p}`" for p, m in deltas
            )
            body = (
                f"SELECT {cols} FROM parquet.`{path}` b LEFT ANTI JOIN "
                f"(SELECT {key} FROM ({changed})) c ON b.{key} = c.{key} "
                f"UNION ALL SELECT {cols} FROM (SELECT *, row_number() OVER "
                f"(PARTITION BY {key} ORDER BY __order DESC) AS __r FROM ({changed})) WHERE __r = 1"
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name(name)} AS {body}")
