"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode clears a folder before writing, so a failed load would lose the table.
Instead, each load is a regular Parquet write to a new folder, and is committed by writing a
small version file that references that folder::

    <table>/data/<load>/part-*.parquet
    <table>/versions/0000000001.json

Readers use the latest version and never see a partial write. Restarts need no cleanup, and
nothing is ever deleted: ``unused_folders`` lists the folders a retention job can remove.
Small loads are compacted as they accumulate, so folder count scales with data size, not age.
Only one writer per table is supported at a time.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlake.sources.folder import Folder

TARGET_FILE_BYTES = 128 * 1024**2
MAX_SMALL_LOADS = 24

CommitMetadata = Mapping[str, str | int]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its load folders with their byte sizes, and its row count if known.

    ``appended`` lists the folders of rows added by this version, or None if it also removed rows.
    """

    number: int = 0
    schema: dict | None = None
    folders: dict[str, int] = field(default_factory=dict)
    rows: int | None = 0
    appended: list[str] | None = None
    notes: CommitMetadata = field(default_factory=dict)


@dataclass(frozen=True)
class Load:
    """Staged data that is not visible to readers until committed."""

    folders: list[str]
    schema: StructType

    def __add__(self, other: "Load") -> "Load":
        return Load(self.folders + other.folders, self.schema)


@dataclass(frozen=True)
class SplitLoad:
    """Loads staged by one partitioned write; ``rows`` reads them all back from the files."""

    rows: DataFrame
    loads: Mapping[str, Load]
    schema: StructType

    def part(self, value: int | str) -> Load:
        """Return the load for a partition value, or an empty load if no row had that value.

        The value must be an integer or a string that needs no path escaping.
        """
        return self.loads.get(str(value), Load([], self.schema))

    def whole(self) -> Load:
        return sum(self.loads.values(), Load([], self.schema))


class Table:
    """A table at ``path``. With a declared ``schema`` it reads as empty until the first load."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._data = f"{path}/data"
        self._versions = Folder(spark, f"{path}/versions")

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version (default: latest). Version 0 means the table does not exist."""
        if number is None:
            # Version numbers are contiguous, so exponential search avoids a directory listing.
            upper = 1
            while self._has_version(upper):
                upper *= 2
            number = bisect_left(
                range(1, upper), True, key=lambda n: not self._has_version(n)
            )
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(self._versions.read_text(_version_filename(number)))
        )

    def exists(self) -> bool:
        """Check whether any load has been committed, even an empty one."""
        return self._has_version(1)

    def has_noted(self, notes: CommitMetadata) -> bool:
        """Check whether the current commit metadata contains every key-value pair in ``notes``."""
        return notes.items() <= self.version().notes.items()

    def read(
        self, version: TableVersion | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (default: latest), or just the folders listed in ``only``.

        The result is a snapshot and is unaffected by later loads.
        """
        version = version or self.version()
        if not (self.schema or version.schema):
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = self.schema or StructType.fromJson(version.schema)
        if folders := version.folders if only is None else only:
            return self.spark.read.schema(schema).parquet(*map(self._address, folders))
        columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
        return self.spark.range(1).select(*columns).limit(0)

    def count(self) -> int:
        """Return the row count, skipping the Spark job if the last commit recorded it."""
        version = self.version()
        return self.read(version).count() if version.rows is None else version.rows

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, self._address(name))

    def appended_between(
        self, start: TableVersion, end: TableVersion
    ) -> DataFrame | None:
        """Return the rows appended between two versions, or None if they cannot be determined."""
        appends = [
            self.version(n + 1).appended for n in range(start.number, end.number)
        ]
        if None in appends:
            return None
        folders = [name for appended in appends for name in appended]
        all_exist = all(
            name in end.folders or self.folder(name).exists() for name in folders
        )
        return self.read(end, folders) if all_exist else None

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.commit(self.stage(rows), append=False, notes=notes)

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        self.commit(self.stage(rows), append=True, notes=notes)

    def adopt(self, path: str) -> None:
        """Initialize the table from external Parquet files without copying or modifying them."""
        schema = self._conformed(self.spark.read.parquet(path)).schema
        self.commit(Load([Folder(self.spark, path).uri()], schema), append=False)

    def stage(self, rows: DataFrame) -> Load:
        """Write rows without committing them."""
        rows = self._conformed(rows)
        folder = uuid.uuid4().hex
        rows.write.parquet(self._address(folder))
        return Load([folder], rows.schema)

    def stage_split(self, rows: DataFrame, partition_col: str) -> SplitLoad:
        """Stage one load per value of ``partition_col`` in a single job.

        Columns outside the declared schema are also written, but are ignored on table reads.
        """
        folder = uuid.uuid4().hex
        path = self._address(folder)
        schema = self._conformed(rows.drop(partition_col)).schema
        rows.write.partitionBy(partition_col).parquet(path)
        loads = {
            name.partition("=")[2]: Load([f"{folder}/{name}"], schema)
            for name in self.folder(folder).names()
        }
        return SplitLoad(
            self.spark.read.schema(rows.schema).parquet(path), loads, schema
        )

    def commit(
        self,
        load: Load,
        append: bool,
        retire: Collection[str] = (),
        notes: CommitMetadata | None = None,
        rows: int | None = None,
    ) -> None:
        """Commit a load, with optional metadata (``notes``) and total row count (``rows``).

        The load either overwrites the table or is appended, replacing the folders in ``retire``.
        """
        current = self.version()
        appended = load.folders if append and not retire else None
        notes = {**(current.notes if append else {}), **(notes or {})}
        retire = retire if append else current.folders
        current = self._publish(
            replace(current, rows=rows, notes=notes), load, retire, appended
        )
        small_folders = [
            name for name, size in current.folders.items() if size < TARGET_FILE_BYTES
        ]
        if len(small_folders) > MAX_SMALL_LOADS:
            self.merge(small_folders)

    def merge(
        self,
        folders: Collection[str],
        file_bytes: int = TARGET_FILE_BYTES,
        spare: Collection[str] = (),
    ) -> None:
        """Compact folders into one, with files of about ``file_bytes``. The data is unchanged.

        ``spare`` lists the URIs of files to leave in place, which must be the folders' largest.
        """
        current = self.version()
        df = self.read(current, folders)
        size = sum(map(current.folders.get, folders))
        if skip_sizes := [self.folder(uri).size() for uri in spare]:
            df = df.where(F.col("_metadata.file_size") < min(skip_sizes))
            size = size - sum(skip_sizes)
        compacted = self.stage(df.repartition(math.ceil(size / file_bytes)))
        self._publish(
            current, compacted + Load([*spare], compacted.schema), folders, appended=[]
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced or failed loads. Call only when no load is running."""
        referenced = {
            part for folder in self.version().folders for part in folder.split("/")
        }
        names = Folder(self.spark, self._data).names()
        return [self._address(name) for name in names if name not in referenced]

    def _publish(
        self,
        previous: TableVersion,
        load: Load,
        retire: Collection[str],
        appended: list[str] | None,
    ) -> TableVersion:
        removed = set(retire)
        folders = {
            name: size for name, size in previous.folders.items() if name not in removed
        }
        folders |= {name: self.folder(name).size() for name in load.folders}
        number = previous.number + 1
        schema = load.schema.jsonValue()
        version = TableVersion(
            number, schema, folders, previous.rows, appended, previous.notes
        )
        self._versions.write_text(
            _version_filename(number), json.dumps(asdict(version))
        )
        return version

    def _has_version(self, number: int) -> bool:
        return self._versions.exists(_version_filename(number))

    def _address(self, folder: str) -> str:
        """Resolve a folder's path. External folders are full URIs; managed ones are relative."""
        return folder if ":/" in folder else f"{self._data}/{folder}"

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Select the declared schema's columns by name, raising if any is missing or mistyped."""
        if self.schema is None:
            return rows
        dtypes = dict(rows.dtypes)
        invalid = [
            f.name
            for f in self.schema
            if dtypes.get(f.name) != f.dataType.simpleString()
        ]
        if invalid:
            raise ValueError(
                f"missing or mistyped columns for {self.path}: {', '.join(invalid)}"
            )
        return rows.select(*self.schema.names)


def _version_filename(number: int) -> str:
    return f"{number:010}.json"
