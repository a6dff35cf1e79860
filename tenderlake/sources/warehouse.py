"""Warehouse storage layout for the landing table, marts, supporting tables and checkpoints."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tenderlake import schemas
from tenderlake.session import new_scratch_path
from tenderlake.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """A collection of named tables under one root folder."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(
        cls, spark: SparkSession, landing_path: str | None = None
    ) -> "Warehouse":
        """Create a warehouse in shared scratch storage, optionally registering a landing table."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        if landing_path:
            warehouse.landing.adopt(landing_path)
        return warehouse

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.path}/{name}", schema)

    @property
    def landing(self) -> Table:
        """The landing table, with one flattened, typed row per loaded notice."""
        return self.table("raw_licitacoes", schemas.LANDING)

    @property
    def quarantine(self) -> Table:
        """The table of rejected source rows, stored unchanged with the rejection reason."""
        return self.table("quarantine", schemas.QUARANTINE)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.path}/checkpoints/{stream_name}"
