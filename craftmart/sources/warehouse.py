"""The warehouse store: versioned Parquet directories with a publication log.

Plain Parquet has no transactions, so every write goes to a new directory
and becomes visible only through a publication record:

* dimensions, the fact and the quarantine are published by appending a row
  to ``_catalog`` after their directory is completely written;
* the customer report is published by the load log: each log row names the
  report directory it makes current, so the report and its high-water mark
  change together.

A merge or a refresh writes only the parts of a table that hold changed rows. Its
version names the one it builds on, from which readers take the other parts. Parts
are ranges of ids, in the report groups of customers.

A job that stops between a data write and its publication record leaves the
previous version in force. Nothing is ever written over a directory that a
plan may be reading. A single writer is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from craftmart import schemas
from craftmart.operators.quality import ConstraintViolation, assert_valid
from craftmart.session import small_table, work_tables
from craftmart.sources.files import data_files, read_table, remove_folder, table_path

LOADED = StructType([f for f in schemas.LOAD_HISTORY.fields if f.name != "load_dttm"])

CATALOG = StructType([
    StructField("seq", LongType(), True),
    StructField("published_at", TimestampNTZType(), True),
    StructField("table_name", StringType(), True),
    StructField("path", StringType(), True),
    StructField("max_id", LongType(), True),
    StructField("rows", LongType(), True),
    StructField("max_stamp", TimestampNTZType(), True),
    StructField("parts", ArrayType(LongType()), True),
    StructField("part_size", LongType(), True),
    StructField("base", StringType(), True),
    StructField("loaded", ArrayType(LOADED), True),
])


@dataclass
class Version:
    """What the catalog records of a published version.

    ``parts`` are the numbers of the parts it holds, NULL if it is stored whole;
    ``base`` is the path of the version that holds the others. ``part_size`` is the
    number of ids in a part, for the report the number of parts. ``loaded`` is
    set for the record of a load: what it did to each table.
    """

    name: str
    path: str | None
    max_id: int | None = None
    rows: int | None = None
    max_stamp: dt.datetime | None = None
    parts: list[int] | None = None
    part_size: int | None = None
    base: str | None = None
    loaded: list[dict] | None = None


# Ids in a part of a table, and report rows in a part when it is first written.
PART_IDS = 2_000_000
PART_REPORT_ROWS = 1_000_000
PART = "part"

# Tables to which each load adds a slice: a version is the slice and, through
# ``base``, all slices before it. One without a base starts the table over.
APPEND_TABLES = frozenset({"quarantine", "source_checks"})


def _read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


class Warehouse:
    """Dimensions, fact, quarantine, customer report and load log under ``root``."""

    def __init__(self, spark: SparkSession, root: str, part_ids: int = PART_IDS,
                 part_report_rows: int = PART_REPORT_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.part_ids, self.part_report_rows = part_ids, part_report_rows
        self._catalog_path = f"{self.root}/_catalog"
        self._catalog: list[Version] | None = None
        # The newest load-log row, read once; this object's own appends keep
        # it current (a single writer is assumed).
        self._log_head: tuple | None = None
        # What this object has written, (table, folder), and where its work tables begin.
        self._made: list[tuple[str, str]] = []
        self._first_work_table = len(work_tables)

    # -- catalog -----------------------------------------------------------
    def _versions(self) -> list[Version]:
        """All published versions, oldest first."""
        if self._catalog is None:
            df = _read_if_present(self.spark, self._catalog_path, CATALOG)
            rows = [] if df is None else df.collect()
            self._catalog = [Version(*r[2:]) for r in sorted(rows, key=lambda r: r.seq)]
        return self._catalog

    def current(self, name: str) -> Version | None:
        """The newest published version of a table."""
        return next((v for v in reversed(self._versions()) if v.name == name), None)

    def publish_many(self, versions: list[Version]) -> None:
        """Make several written versions current together: one catalog file,
        so readers see all of them or none."""
        if not versions:
            return
        first = len(self._versions()) + 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(first + i, now, *(getattr(v, f) for f in Version.__dataclass_fields__))
                for i, v in enumerate(versions)]
        (small_table(self.spark, rows, CATALOG).coalesce(1)
         .write.mode("append").parquet(self._catalog_path))
        self._catalog = [*self._versions(), *versions]

    def stats(self, name: str) -> tuple[int, int, dt.datetime | None]:
        """(largest id, row count, latest load stamp) of the published version.

        Recorded in the catalog when the version was written; a version
        published without them (an attached table) is measured once, in one
        aggregation, and its catalog entry is repeated with the figures.
        """
        version = self.current(name)
        if version and None not in (version.max_id, version.rows) and \
                (version.max_stamp is not None or version.rows == 0):
            return version.max_id, version.rows, version.max_stamp
        spec = schemas.WAREHOUSE_SPECS[name]
        got = self.read(name).agg(F.max(spec.id_col), F.count(F.lit(1)),
                                  F.max("load_dttm")).collect()[0]
        figures = (int(got[0] or 0), int(got[1]), got[2])
        if version:
            self.publish_many([Version(name, version.path, *figures, version.parts,
                                       version.part_size, version.base)])
        return figures

    def row_count(self, name: str) -> int:
        """Rows in the published version."""
        return self.stats(name)[1]

    def max_id(self, name: str) -> int:
        """The published version's largest id (0 for an empty table)."""
        return self.stats(name)[0]

    def max_stamp(self, name: str) -> dt.datetime | None:
        """The published version's latest load stamp."""
        return self.stats(name)[2]

    def attach(self, tables: dict[str, str]) -> "Warehouse":
        """Publish existing table locations (for example an initial extract)
        for every table that has no published version yet. Nothing is copied."""
        known = {v.name for v in self._versions()}
        new = {name: path for name, path in tables.items() if name not in known}
        for name, path in new.items():
            read_table(self.spark, path, schemas.WAREHOUSE_SPECS[name].schema)
        self.publish_many([Version(name, path) for name, path in new.items()])
        return self

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, folder: str,
                    names=("d_craftsman", "d_product", "d_customer", "f_order")) -> "Warehouse":
        """A warehouse under ``root`` whose first version of each table is the
        Parquet table of that name in ``folder``."""
        return cls(spark, root).attach({n: table_path(folder, n) for n in names})

    def _folders(self, path: str) -> list[str]:
        """The folders that hold version ``path``: the version itself if it was
        stored whole, or its parts and those it takes from earlier versions."""
        by_path = {v.path: v for v in self._versions() if v.path}
        version, found = by_path.get(path), {}
        if version is None or version.parts is None:
            return [path]
        while version is not None:
            for part in version.parts:
                found.setdefault(part, f"{version.path}/{PART}={part}")
            version = by_path.get(version.base)
        return [found[part] for part in sorted(found)]

    def folders(self, name: str) -> list[str]:
        """The folders that hold a table's published rows."""
        version = self.current(name)
        if name not in APPEND_TABLES:
            return self._folders(version.path) if version else []
        by_path, found = {v.path: v for v in self._versions() if v.path}, []
        while version is not None:
            found.append(version.path)
            version = by_path.get(version.base)
        return found

    def read(self, name: str) -> DataFrame:
        """The published version of a table, held to its declared schema."""
        if name == "load_history":
            return self._load_history()
        return self._read_folders(self.folders(name), schemas.WAREHOUSE_SPECS[name].schema)

    def _read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return schemas.empty(self.spark, schema)
        # One scan over every folder, however many versions they come from. They were
        # written under this schema, or checked when they were attached.
        return self.spark.read.schema(schema).parquet(*folders)

    def read_parts(self, path: str | None, parts: list[int], schema: StructType) -> DataFrame:
        """The given parts of version ``path``, as far as it has them; all of a
        version that is stored whole."""
        ends = tuple(f"/{PART}={part}" for part in parts)
        version = next((v for v in self._versions() if v.path == path), None)
        folders = [] if path is None else self._folders(path)
        if version is not None and version.parts is not None:
            folders = [f for f in folders if f.endswith(ends)] if ends else []
        return self._read_folders(folders, schema)

    def write_parts(self, name: str, path: str, df: DataFrame, spec: schemas.TableSpec, part: Column,
                    part_size: int, base: str | None) -> Version:
        """Write ``df`` to ``path``, a folder for each ``part``, and return the version
        to publish. Rows are checked for required columns on the way, so nothing
        is read back; parts that ``df`` lacks are those of ``base``."""
        seen = Observation()
        measures = [F.count(F.lit(1)).alias("rows"), F.collect_set(PART).alias("parts"),
                    *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in spec.required]]
        (schemas.conform(df, spec.schema).withColumn(PART, part).observe(seen, *measures)
         .write.mode("errorifexists").partitionBy(PART).parquet(path))
        found = seen.get
        if missing := [c for c in spec.required if found[f"null_{c}"]]:
            raise ConstraintViolation(f"{spec.name}: NULL(s) in {', '.join(missing)}")
        return Version(name, path, rows=found["rows"], parts=sorted(found["parts"]),
                       part_size=part_size, base=base)

    def new_dir(self, name: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        self._made.append((name, f"{self.root}/{name}/v{stamp}-{uuid.uuid4().hex[:10]}"))
        return self._made[-1][1]

    def write_unpublished(self, name: str, df: DataFrame, spec: schemas.TableSpec,
                          check_unique: bool = True, cache: bool = True) -> str:
        """Check and write ``df`` to a new directory; return its path.

        Required-column NULLs and repeated keys raise before anything is
        written. Unless the caller has persisted ``df`` already (``cache``
        false), it is persisted so the check and the write share one
        computation.
        """
        out = schemas.conform(df, spec.schema)
        if cache:
            out = out.persist()
        try:
            assert_valid(out, spec.required, spec.key if check_unique else (), spec.name)
            path = self.new_dir(name)
            out.write.mode("errorifexists").parquet(path)
        finally:
            if cache:
                out.unpersist()
        return path

    def write(self, name: str, df: DataFrame, check_unique: bool = True,
              cache: bool = True) -> str:
        """Check, write and publish a new version of a warehouse table."""
        spec = schemas.WAREHOUSE_SPECS[name]
        path = self.write_unpublished(name, df, spec, check_unique, cache)
        self.publish_many([self.slice_of(name, path) if name in APPEND_TABLES else Version(name, path)])
        return path

    def slice_of(self, name: str, path: str) -> Version:
        """``path`` as one more slice of a table that loads add to."""
        before = self.current(name)
        return Version(name, path, base=before.path if before else None)

    def _load_history(self) -> DataFrame:
        df = _read_if_present(self.spark, self._catalog_path, CATALOG)
        if df is None:
            return schemas.empty(self.spark, schemas.LOAD_HISTORY)
        return df.select(F.col("max_stamp").alias("load_dttm"), F.inline("loaded"))

    def load_stamps(self) -> list[dt.datetime]:
        """Stamps of all finished loads, ascending, from the catalog alone."""
        return sorted(v.max_stamp for v in self._versions() if v.name == "load_history")

    # -- customer report and its load log -------------------------------------
    @property
    def _log_path(self) -> str:
        """The current load log: the folder named by the newest 'load_log'
        catalog row, or the first one."""
        version = self.current("load_log")
        return version.path if version else f"{self.root}/load_log"

    def reset_report(self) -> None:
        """Start the report over: publish a new, empty load log, so readers
        get an empty typed report and the next refresh rebuilds every
        customer. Earlier reports and logs stay on disk, unreferenced."""
        self.publish_many([Version("load_log", f"{self.root}/load_log-{uuid.uuid4().hex[:10]}")])
        self._log_head = (None,)

    def read_log(self) -> DataFrame:
        df = _read_if_present(self.spark, self._log_path, schemas.LOAD_LOG)
        return schemas.empty(self.spark, schemas.LOAD_LOG) if df is None else df

    def latest_log_row(self):
        """The newest log row as a Row, or None when the log is empty."""
        if self._log_head is None:
            rows = self.read_log().orderBy(F.col("id").desc()).limit(1).collect()
            self._log_head = (rows[0] if rows else None,)
        return self._log_head[0]

    def read_report(self) -> DataFrame:
        """The report that readers get: the version named by the newest log row."""
        row = self.latest_log_row()
        if row is None:
            return schemas.empty(self.spark, schemas.REPORT)
        return self.read_report_version(row.report_version)

    def read_report_version(self, version: str) -> DataFrame:
        return self._read_folders(self._folders(self.report_path(version)), schemas.REPORT)

    def report_version(self) -> Version | None:
        """The current report: what the catalog has of the version that the log
        names, or None for an empty log."""
        row = self.latest_log_row()
        if row is None:
            return None
        path = self.report_path(row.report_version)
        return next((v for v in self._versions() if v.path == path), Version("customer_report", path))

    def report_path(self, version: str) -> str:
        return f"{self.root}/report/{version}"

    def new_report_version(self) -> str:
        name = (f"v{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S')}"
                f"-{uuid.uuid4().hex[:10]}")
        self._made.append(("customer_report", self.report_path(name)))
        return name

    # -- clean-up ------------------------------------------------------------
    def used_folders(self, name: str) -> list[str]:
        """The folders that readers of a table, or of the report, need."""
        if name != "customer_report":
            return self.folders(name)
        version = self.report_version()
        return self._folders(version.path) if version else []

    def remove_unused(self) -> dict[str, int]:
        """Delete what no current table uses, and return the files deleted per table.

        That is replaced versions, replaced parts of versions still in use, versions
        that were never published, and work tables (under ``work``). Only folders
        that this object has written are touched; tables it was given, the
        catalog and the load log stay. It never runs by itself: a DataFrame that was
        read before may still need an old version.
        """
        deleted, kept = Counter(), []
        for name, folder in self._made:
            used = [f for f in self.used_folders(name) if f == folder or f.startswith(f"{folder}/")]
            if not used:
                deleted[name] += remove_folder(self.spark, folder)
                continue
            kept.append((name, folder))
            version = next(v for v in self._versions() if v.path == folder)
            for part in version.parts or []:
                if f"{folder}/{PART}={part}" not in used:
                    deleted[name] += remove_folder(self.spark, f"{folder}/{PART}={part}")
        self._made = kept
        for folder in work_tables[self._first_work_table:]:
            deleted["work"] += remove_folder(self.spark, folder)
        del work_tables[self._first_work_table:]
        return dict(deleted)

    def unused_files(self, name: str) -> list[str]:
        """Data files stored for a table that its current version doesn't use."""
        folder = f"{self.root}/{'report' if name == 'customer_report' else name}"
        used = tuple(f"{f.split(':', 1)[-1].rstrip('/')}/" for f in self.used_folders(name))
        return [f for f in data_files(self.spark, folder) if not any(u in f for u in used)]

    def write_report(self, df: DataFrame, version: str | None = None,
                     cache: bool = True) -> str:
        """Check and write a report version; it is not current until logged."""
        version = version or self.new_report_version()
        out = schemas.conform(df, schemas.REPORT)
        if cache:
            out = out.persist()
        try:
            assert_valid(out, schemas.REPORT_SPEC.required, schemas.REPORT_SPEC.key,
                         "customer_report")
            out.write.mode("errorifexists").parquet(self.report_path(version))
        finally:
            if cache:
                out.unpersist()
        return version

    def append_log(self, watermark: dt.datetime, report_version: str) -> int:
        """Append one log row publishing ``report_version`` at ``watermark``."""
        last = self.latest_log_row()
        new_id = 1 if last is None else last.id + 1
        row = [(new_id, watermark, report_version)]
        (small_table(self.spark, row, schemas.LOAD_LOG).coalesce(1)
         .write.mode("append").parquet(self._log_path))
        self._log_head = (Row(id=new_id, load_dttm=watermark, report_version=report_version),)
        return new_id

    def install_report(self, report: DataFrame, watermark: dt.datetime,
                       version: str) -> None:
        """Install an existing report (a restore or a migration) as version
        ``version``, current as of ``watermark``."""
        self.write_report(report, version)
        self.append_log(watermark, version)
