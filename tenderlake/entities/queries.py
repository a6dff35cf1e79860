"""Agency and purchase entity resolution queries over a dataset's landing table."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.entities import identities, purchases
from tenderlake.sources.dataset import landing
from tenderlake.sources.warehouse import Warehouse


def agency_master_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the agency master table, with one name and total per tax id."""
    table = Warehouse.scratch(spark).table("agencies")
    table.replace(identities.master_records(landing(spark, data_dir)))
    return table.read()


def agency_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate agency names within each municipality."""
    return identities.name_matches(landing(spark, data_dir))


def agency_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each tax id to the group of tax ids that belong to the same agency."""
    return identities.identity_groups(landing(spark, data_dir))


def resolved_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's totals across all its tax ids."""
    return identities.resolved_agencies(landing(spark, data_dir))


def notice_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each notice id to the family of ids that refer to the same purchase."""
    return purchases.families(landing(spark, data_dir))


def purchases_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much reissued and re-collected notices inflate each state's volume and value."""
    return purchases.counted_once(landing(spark, data_dir))


def reissued_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cancelled notice with its successor, if any."""
    return purchases.reissues(landing(spark, data_dir))
