"""Update the marts incrementally from new notices, without rescanning earlier ones.

The ``mart_totals`` table holds exact aggregates of all notices merged so far. Every commit to
it or to a mart records a watermark: the landing version and as-of date it covers. This makes
the merge idempotent, so a rerun or a restart after partial failure never double-counts.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tenderlake.jobs.models import replace_marts
from tenderlake.operators.skew import null_safe_join, skew_join
from tenderlake.operators.snapshot import materialize, temporary_snapshots
from tenderlake.plans import marts
from tenderlake.plans.enrichment import enrich
from tenderlake.plans.staging import stage
from tenderlake.sources.table import CommitMetadata, Table, TableVersion
from tenderlake.sources.warehouse import Warehouse

# New totals are appended, then re-aggregated after this many loads to keep the table small.
_MAX_LOADS_OF_TOTALS = 20


@dataclass(frozen=True)
class _MergeTarget:
    """The landing version and as-of date that every table should reflect after the merge."""

    landing: Table
    version: TableVersion
    today: date

    @property
    def notes(self) -> CommitMetadata:
        return {"landing_version": self.version.number, "today": self.today.isoformat()}

    def totals_of(self, notices: DataFrame) -> DataFrame:
        return marts.to_totals(enrich(stage(notices), self.today))

    def missing_from(self, table: Table) -> DataFrame | None:
        """Return totals for notices not yet merged into a table, or None if it needs a rebuild.

        A full rebuild is needed if the table has no watermark, landing rows were overwritten,
        or the as-of date moved backwards.
        """
        watermark = table.version().notes
        if (
            "landing_version" not in watermark
            or watermark["today"] > self.notes["today"]
        ):
            return None
        last_merged_version = self.landing.version(watermark["landing_version"])
        notices = self.landing.appended_between(last_merged_version, self.version)
        return None if notices is None else self.totals_of(notices)


@temporary_snapshots()
def merge_new_notices(
    warehouse: Warehouse,
    today: date,
    chosen: Collection[marts.Mart] = marts.MARTS.values(),
) -> None:
    """Update marts incrementally, with the same result as a full rebuild from the landing table."""
    target = _MergeTarget(warehouse.landing, warehouse.landing.version(), today)
    totals = _merge_totals(warehouse.table("mart_totals"), target)
    stale = [
        mart
        for mart in chosen
        if not warehouse.table(mart.name).has_noted(target.notes)
    ]
    dfs = {
        mart: _merge_mart(mart, warehouse.table(mart.name), totals, target)
        for mart in stale
    }
    replace_marts(dfs, warehouse, target.notes)


def _merge_totals(table: Table, target: _MergeTarget) -> DataFrame:
    def read_totals() -> DataFrame:
        return marts.roll_forward_totals(table.read(), target.today)

    if table.has_noted(target.notes):
        return read_totals()
    delta_df = target.missing_from(table)
    if delta_df is None:
        full_totals_df = target.totals_of(target.landing.read(target.version))
        table.replace(marts.aggregate_totals(full_totals_df), target.notes)
    elif len(table.version().folders) >= _MAX_LOADS_OF_TOTALS:
        table.replace(
            marts.aggregate_totals(read_totals().unionByName(delta_df)), target.notes
        )
    else:
        table.append(marts.aggregate_totals(delta_df), target.notes)
    return read_totals()


def _merge_mart(
    mart: marts.Mart, table: Table, totals: DataFrame, target: _MergeTarget
) -> DataFrame:
    """Recompute only the affected groups of the agency mart and keep its other rows unchanged.

    The other two marts are rebuilt from the totals: they have few groups, and nearly every load
    affects all of them.
    """
    delta_df = target.missing_from(table) if mart is marts.AGENCY else None
    if delta_df is None:
        return mart.build(totals)
    current_df = table.read()
    affected_keys = delta_df.select(*mart.keys)
    if not table.has_noted({"today": target.notes["today"]}):
        affected_keys = affected_keys.union(
            current_df.where("total_ativas > 0").select(*mart.keys)
        )
    affected_keys = materialize(affected_keys.distinct())
    recomputed_df = mart.build(skew_join(totals, affected_keys, mart.keys, "semi"))
    return null_safe_join(current_df, affected_keys, mart.keys, "anti").unionByName(
        recomputed_df
    )
