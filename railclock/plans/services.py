"""Plans for delay analysis by service, operator and cause."""

from pyspark.sql import DataFrame, SparkSession

from railclock.datasets.tables import Source, Tables
from railclock.jobs.archive import export_table
from railclock.reports import services
from railclock.sources.readers import read_regularity
from railclock.sources.scratch import create_scratch_dir


def delays_by_activity(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank activities (service types) by five-minute late rate across all years."""
    return services.delays_by_activity(Tables(spark, data_dir).read("trips"))


def delays_by_operator(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank operators by five-minute late rate across all years."""
    return services.delays_by_operator(Tables(spark, data_dir).read("trips"))


def delays_by_service_category(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare open-access and contracted services using the reference data valid in each year."""
    tables = Tables(spark, data_dir)
    return services.delays_by_service_category(
        tables.read("trips"), tables.read("activity_ref")
    )


def official_punctuality(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare the five-minute late rate with the operator's looser rule and published figures."""
    tables = Tables(spark, data_dir)
    return services.official_punctuality(
        tables.read("trips"), tables.read("regularity")
    )


def delay_cause_shares(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Break down monthly delays into six causes, reading the operator's figures from CSV."""
    path = export_table(
        Tables(spark, data_dir), "regularity", create_scratch_dir(spark, "regularity")
    )
    regularity = read_regularity(spark, path, exact=True)
    return services.cause_contributions(services.cause_shares(regularity))
