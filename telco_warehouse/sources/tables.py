"""Readers for the warehouse's inputs.

Source tables and change feeds arrive as one Parquet dataset per table under
a root folder (``<root>/<table>.parquet``), as daily CSV folders
(``<root>/<feed>/batch_date=YYYY-MM-DD/*.csv``) or over JDBC.  Every reader
applies the table's declared schema, so types never depend on inference and
a column that drifts in type fails loudly instead of leaking into a report.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..schemas import TableSpec

# Text conventions of delivered CSV files: '\N' marks NULL so that an empty
# string stays an empty string, and edge spaces are data, not padding.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "multiLine": "true",
}


#: Groups of keys with the same beginning that are enough to find ranges.
MAX_KEY_GROUPS = 10_000


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, each cast to its declared type."""
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def read_parquet_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one Parquet dataset with its declared schema."""
    return spark.read.schema(spec.schema).parquet(path)


class SourceSet:
    """The tables of one snapshot export: ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        spec = schemas.SOURCES.get(name) or schemas.FEEDS[name]
        return read_parquet_table(self.spark, self.path(name), spec)

    def raw(self, name: str) -> DataFrame:
        """A table with the types it was stored with (for tables without a spec)."""
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SOURCES or name in schemas.FEEDS:
            return self.table(name)
        raise AttributeError(name)


def read_feed_folders(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Read every daily CSV folder of a feed with its explicit schema.

    Folders are named ``batch_date=YYYY-MM-DD``; the date comes from the
    folder name, never from the file contents.  A feed that delivered no folder
    at all has no rows.  Values may hold line breaks, so a file is read by one
    task: large deliveries should come in several files a day.
    """
    base = TableSpec(spec.name, tuple(c for c in spec.columns if c.name != "batch_date"), spec.key, spec.version)
    schema = base.schema.add("batch_date", schemas.DATE)
    try:
        return spark.read.options(**CSV_OPTIONS).schema(schema).csv(f"{root.rstrip('/')}/{spec.name}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_csv_folder(spark: SparkSession, path: str, spec: TableSpec | None = None) -> DataFrame:
    """Read a folder of CSV files with a header.

    With a spec the declared schema is applied; without one, every column is
    text exactly as delivered (``plans.profiles`` tells what types it suggests).
    """
    reader = spark.read.options(**CSV_OPTIONS)
    return reader.csv(path) if spec is None else reader.schema(spec.schema).csv(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    spec: TableSpec | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a whole database table over JDBC, in parallel where possible.

    Numeric keys split into ``num_partitions`` range reads; text keys can be
    split with explicit ``predicates`` (one read per predicate).  With a spec
    the result is cast to the declared types (database NUMERIC(10) becomes
    BIGINT, for instance).
    """
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    elif partition_column is not None and num_partitions > 1:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if spec is not None:
        lowered = df.toDF(*[c.lower() for c in df.columns])
        df = cast_to_schema(lowered, spec)
    return df


def key_bounds(
    spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str], quote: str = '"'
) -> tuple:
    """Smallest and largest key of a database table (one tiny query).

    The key is quoted with ``quote`` (ANSI double quotes by default), as
    Spark quotes column names when it creates tables."""
    query = f"(SELECT MIN({quote}{key}{quote}) AS lo, MAX({quote}{key}{quote}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row[0], row[1]


def text_key_ranges(
    spark: SparkSession, url: str, table: str, key: str, length: int, properties: dict[str, str], parts: int, quote: str = '"'
) -> list[str]:
    """Predicates that split a table into about ``parts`` equal ranges of a text key.

    The database counts its keys by their first characters, one more each time
    until no group is larger than a range should be; bounds between the groups
    then give the ranges.  Each row, also one without a key, meets exactly one
    predicate, whatever order the database gives its texts."""
    text = f"CAST({quote}{key}{quote} AS VARCHAR({length}))"
    for size in range(1, length + 1):
        counts = f"(SELECT p, COUNT(*) AS n FROM (SELECT SUBSTR({text}, 1, {size}) AS p FROM {table}) t GROUP BY p) counts"
        groups = sorted((r[0], r[1]) for r in spark.read.jdbc(url, counts, properties=properties).collect() if r[0] is not None)
        total = sum(n for _, n in groups)
        if not groups or max(n for _, n in groups) * parts <= total or len(groups) >= MAX_KEY_GROUPS:
            break
    bounds, done = [], 0
    for prefix, n in groups:
        if done * parts >= total * (len(bounds) + 1):
            bounds.append("'" + prefix.replace("'", "''") + "'")
        done += n
    if not bounds:
        return []
    middle = [f"{text} >= {low} AND {text} < {high}" for low, high in zip(bounds, bounds[1:], strict=False)]
    return [f"({text} < {bounds[0]} OR {quote}{key}{quote} IS NULL)", *middle, f"{text} >= {bounds[-1]}"]


def read_database_tables(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    specs=None,
    num_partitions: int = 8,
    table_names: dict[str, str] | None = None,
    predicates: dict[str, list[str]] | None = None,
) -> dict[str, DataFrame]:
    """Every source table read whole over JDBC, cast to its declared types.

    Tables with an integer key are read as ``num_partitions`` parallel range
    reads between the key's bounds.  A text-keyed table that grows (address)
    is read in ranges of its key with about as many rows each, or by
    ``predicates[name]``, which must cover every row exactly once.  The
    fixed-size lookups are one read.
    """
    specs = specs or list(schemas.SOURCES.values())
    names = table_names or {}
    splits = predicates or {}
    out = {}
    for spec in specs:
        table = names.get(spec.name, spec.name)
        if splits.get(spec.name):
            out[spec.name] = read_jdbc_table(spark, url, table, properties, spec, predicates=splits[spec.name])
            continue
        first = spec.columns[0]
        if isinstance(first.dtype, type(schemas.BIGINT)) and num_partitions > 1:
            lo, hi = key_bounds(spark, url, table, spec.key, properties)
            if lo is not None and hi is not None and hi > lo:
                out[spec.name] = read_jdbc_table(
                    spark, url, table, properties, spec, partition_column=spec.key,
                    lower_bound=int(lo), upper_bound=int(hi) + 1, num_partitions=num_partitions,
                )
                continue
        ranges = []
        if spec not in schemas.LOOKUPS and num_partitions > 1 and first.max_length:
            ranges = text_key_ranges(spark, url, table, spec.key, first.max_length, properties, num_partitions)
        out[spec.name] = read_jdbc_table(spark, url, table, properties, spec, predicates=ranges)
    return out
