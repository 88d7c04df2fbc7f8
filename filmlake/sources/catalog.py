"""The catalog: the five movie tables and the side tables, stored as Parquet folders.

A catalog is a root folder with one Parquet folder per table. Tables are read
by path with their declared schema, so no metastore is needed and a stream's
micro-batch always sees the latest files. ``register`` also names each table in
the session's catalog for SQL.

Tables that loads look keys up in are partitioned by a hash bucket of their key,
so a load reads only the buckets that its own keys fall into. Every append leaves
small files; ``compact`` rewrites a table into one file a bucket. It writes them as
a new generation beside the old files, and one row in the ``layout`` table then
makes that generation the current one. A rewrite that stops halfway therefore
changes nothing, and running it again completes it. Files of earlier generations
stay for readers that still use them.

A table may start with rows stored elsewhere. They are read in place, whatever
their size, and never written; the catalog's own folder holds what was added.
``move_in`` copies them into the catalog's buckets, which pays off once many
loads look keys up in them. One process at a time may write to a catalog.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake import schemas as S

SIDE_SCHEMAS = {
    "rejects": S.REJECT,
    "dump_rejects": S.DUMP_REJECT,
    "audit": S.AUDIT,
    "word_counts": S.BATCH_WORD_COUNT,
    "word_preview": S.BATCH_WORD_COUNT,
    "replayed": S.REPLAYED_LINE,
    "layout": S.LAYOUT,
    "movie_figures": S.MOVIE_FIGURES,
    "company_totals": S.COMPANY_TOTALS,
}

# The column whose hash says which bucket a row belongs to.
BUCKET_KEYS = {
    "movie": "movie_id",
    "genre": "id",
    "company": "id",
    "movie_genre": "movie_id",
    "movie_company": "movie_id",
    "movie_figures": "movie_id",
    "company_totals": "company_id",
}
FEWEST_BUCKETS = 4
# A bucket of so many movie rows is about a gigabyte of Parquet.
BUCKET_ROWS = 30_000_000


def write_counted(rows: DataFrame, path: str, options: Callable[[DataFrameWriter], DataFrameWriter]) -> int:
    """Write rows and return their number. They are counted behind the last shuffle, since Spark drops counts of stages without rows."""
    count = Observation()
    options(rows.observe(count, F.count(F.lit(1)).alias("rows")).write).parquet(path)
    return int(count.get["rows"])


class Layout(NamedTuple):
    buckets: int = FEWEST_BUCKETS
    first: int = 0
    latest: int = 0


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions present in ``df``.

    Rebalancing by the column groups each value's rows into few files, and
    adaptive execution splits a value holding a large share of the rows over
    several tasks; null values get their own partition.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


class Catalog:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: dict[str, T.StructType] | None = None,
        stored: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        # Where tables keep their earlier rows.
        self.stored = dict(stored or {})
        self.schemas = dict(S.CATALOG_SCHEMAS)
        self.schemas.update(SIDE_SCHEMAS)
        if schemas:
            self.schemas.update(schemas)
        # Tables this catalog object has created or found; a table never disappears,
        # so they need no further checks.
        self._present: set[str] = set()
        self._known_layouts: dict[str, Layout] | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """True when the table folder holds a Parquet table (possibly empty)."""
        if name in self._present:
            return True
        if name in BUCKET_KEYS:
            return name in self._layouts()
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        self._present.add(name)
        return True

    def ensure(self, *names: str) -> None:
        """Create tables empty, with their declared schema, where they are absent."""
        absent = [name for name in names if name not in self.stored and not self.exists(name)]
        for name in absent:
            self._write_empty(name, Layout())
            self._present.add(name)
        self._set_layouts({name: Layout() for name in absent if name in BUCKET_KEYS})

    def ensure_all(self, names=tuple(S.CATALOG_SCHEMAS)) -> None:
        self.ensure(*names)

    def _write_empty(self, name: str, layout: Layout) -> None:
        """A file without rows, which tells readers the columns of a table."""
        folder = f"{self.path(name)}/bucket=0/generation={layout.latest}" if name in BUCKET_KEYS else self.path(name)
        self.spark.createDataFrame([], self.schemas[name]).write.mode("append").parquet(folder)

    def _layouts(self) -> dict[str, Layout]:
        """The layout of every bucketed table; kept in memory, since one process writes at a time."""
        if self._known_layouts is None:
            self.spark.createDataFrame([], S.LAYOUT).write.mode("ignore").parquet(self.path("layout"))
            rows = self.table("layout").orderBy("latest", "first").collect()
            self._known_layouts = {name: Layout(*layout) for name, *layout in rows}
        return self._known_layouts

    def _set_layouts(self, layouts: dict[str, Layout]) -> None:
        if layouts:
            self.append("layout", self.spark.createDataFrame([(name, *layout) for name, layout in layouts.items()], S.LAYOUT).coalesce(1))
            self._layouts().update(layouts)

    def bucket(self, name: str, key: Column) -> Column:
        """The bucket of a table that a key belongs to."""
        return F.pmod(F.xxhash64(key), F.lit(self._layouts().get(name, Layout()).buckets)).cast("int")

    def table(self, name: str, session: SparkSession | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a table; tables without a declared schema use the schema stored in their files.

        With ``buckets``, rows of the catalog's own folder come from these only.
        """
        own = self._own(name, session, buckets) if name not in self.stored or self.exists(name) else None
        if name not in self.stored:
            return own
        stored = self._reader(name, session).parquet(self.stored[name])
        return stored.unionByName(own) if own is not None else stored

    def added(self, name: str) -> DataFrame:
        """The rows that a table was given since it took over the rows stored elsewhere."""
        if self.exists(name):
            return self._own(name, since=self._layouts()[name].latest if name in BUCKET_KEYS else 0)
        return self.spark.createDataFrame([], self.schemas[name])

    def file_count(self, name: str) -> int:
        """How many data files hold the current rows in the catalog's own folder."""
        return self._own(name, columns=["_metadata.file_path"]).distinct().count()

    def _reader(self, name: str, session: SparkSession | None = None, more: str = ""):
        reader = (session or self.spark).read
        if name not in self.schemas:
            return reader
        schema = T.StructType(list(self.schemas[name].fields))
        return reader.schema(schema.add("bucket", "integer").add("generation", "integer") if more else schema)

    def _own(
        self, name: str, session: SparkSession | None = None, buckets: Collection[int] | None = None, since: int = 0,
        columns: Collection[str] = (),
    ) -> DataFrame:
        if name not in BUCKET_KEYS:
            rows = self._reader(name, session).parquet(self.path(name))
            return rows.select(*columns) if columns else rows
        layout = self._layouts()[name]
        rows = self._reader(name, session, "partitioned").parquet(self.path(name))
        rows = rows.where(F.col("generation").between(max(layout.first, since), layout.latest))
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(sorted(buckets)))
        return rows.select(*(columns or self.schemas[name].names))

    def _write_buckets(self, name: str, df: DataFrame, layout: Layout, mode: str, sized: bool = False) -> int:
        """Write rows as the latest generation of a layout.

        With as many buckets as the rows need (``sized``), each becomes one file, and
        only buckets of this generation are overwritten; otherwise large ones are split.
        """
        bucket = F.pmod(F.xxhash64(F.col(BUCKET_KEYS[name])), F.lit(layout.buckets)).cast("int")
        rows = self.conform(name, df).withColumns({"bucket": bucket, "generation": F.lit(layout.latest)})
        rows = rows.repartition(layout.buckets, "bucket") if sized else rows.hint("rebalance", "bucket")
        overwrite = "dynamic" if sized else "static"
        options = lambda writer: writer.mode(mode).option("partitionOverwriteMode", overwrite).partitionBy("bucket", "generation")
        return write_counted(rows, self.path(name), options)

    def move_in(self, *names: str) -> None:
        """Copy the rows that tables have stored elsewhere into the catalog's buckets; they do not count as added."""

        def copy(name: str) -> Layout:
            rows = self._reader(name).parquet(self.stored[name])
            layout = Layout(FEWEST_BUCKETS + rows.count() // BUCKET_ROWS)
            self._write_buckets(name, rows, layout, "overwrite", sized=True)
            return layout._replace(latest=1)

        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            self._set_layouts(dict(zip(names, pool.map(copy, names), strict=True)))
        for name in names:
            self.stored.pop(name)
            self._present.add(name)

    def compact(self, name: str, reduce: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Rewrite a table into one file a bucket, with as many buckets as its rows need now.

        ``reduce`` may replace the rows by fewer ones that say the same.
        """
        rows = self.table(name)
        rows = reduce(rows) if reduce else rows
        latest = self._layouts()[name].latest + 1
        layout = Layout(FEWEST_BUCKETS + rows.count() // BUCKET_ROWS, latest, latest)
        self._write_buckets(name, rows, layout, "overwrite", sized=True)
        self._set_layouts({name: layout})

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        schema = self.schemas.get(name)
        if schema is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows and return their number. Loads hand over the output of a shuffle, which adaptive execution has already
        coalesced; only rows of bucketed tables are shuffled once more, for one new file a bucket."""
        if name not in BUCKET_KEYS:
            return write_counted(self.conform(name, df), self.path(name), lambda writer: writer.mode("append"))
        if not self.exists(name):
            self._set_layouts({name: Layout()})
        return self._write_buckets(name, df, self._layouts()[name], "append")

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: str) -> int:
        """Replace only the partitions present in ``df`` (a retried batch rewrites its own partition)."""
        options = lambda writer: writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
        return write_counted(self.conform(name, df).hint("rebalance", partition_by), self.path(name), options)

    def write_partition(self, name: str, df: DataFrame, column: str, value: int) -> None:
        """Give one partition these rows, in place of those it may have; a small write that needs no shuffle."""
        kept = [f.name for f in self.schemas[name].fields if f.name != column]
        self.conform(name, df.withColumn(column, F.lit(value))).select(*kept).write.mode("overwrite").parquet(f"{self.path(name)}/{column}={value}")

    def replace(self, name: str, df: DataFrame) -> int:
        """Replace the whole table. ``df`` may read its earlier rows where they are stored, but not the own folder."""
        if name in BUCKET_KEYS:
            if not self.exists(name):
                self._set_layouts({name: Layout()})
            rows = self._write_buckets(name, df, self._layouts()[name], "overwrite")
        else:
            rows = write_counted(self.conform(name, df), self.path(name), lambda writer: writer.mode("overwrite"))
        self.stored.pop(name, None)
        self._present.add(name)
        return rows

    def register(self, database: str = "default", names=None) -> None:
        """Name the tables in ``database``: bucketed ones as views of their current rows, others as external tables."""
        for name in names or self.schemas:
            if not self.exists(name):
                continue
            if name in BUCKET_KEYS:
                if not self._own(name).inputFiles():
                    self._write_empty(name, self._layouts()[name])
                bound = lambda column: f"(SELECT max({column}) FROM parquet.`{self.path('layout')}` WHERE table_name = '{name}')"
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {', '.join(self.schemas[name].names)} "
                    f"FROM parquet.`{self.path(name)}` WHERE generation BETWEEN {bound('first')} AND {bound('latest')}"
                )
            else:
                self.spark.catalog.createTable(f"{database}.{name}", path=self.path(name), source="parquet")
