"""Queries on the raw credit lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.jobs import lists as list_jobs
from castgraph.jobs.editions import MonthlyReports
from castgraph.jobs.maintenance import ListStore
from castgraph.operators import audit, cleaning, identity
from castgraph.operators.list_distances import changed_distances, record_distances
from castgraph.plans.inputs import read_list_records, origin_name
from castgraph.sources.tables import read_table
from castgraph.workspace import scratch_path


def record_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's name and non-series credits, dropping records that have none."""
    profiles = cleaning.parse_records(read_list_records(spark, data_dir))
    films = cleaning.exclude_series(
        profiles.withColumn("all_credits", F.size("credits"))
    )
    series_credits = (F.col("all_credits") - F.size("credits")).alias("series_credits")
    records_with_credits = cleaning.drop_records_without_credits(films)
    return records_with_credits.select(
        "cohort", "record_no", "name", "credits", series_credits
    )


def credit_years_and_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and title key from each raw credit."""
    credits = cleaning.extract_years(
        cleaning.parse_records(read_list_records(spark, data_dir))
    )
    return credits.select("cohort", "record_no", "credit_no", "name", "year", "title")


def credit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the medium, episode, role and billing from each raw credit."""
    credits = cleaning.extract_details(
        cleaning.parse_records(read_list_records(spark, data_dir))
    )
    return credits.select(
        "cohort", "record_no", "credit_no", "medium", "episode", "role_name", "billing"
    )


def lenient_filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's titles after lenient cleaning, which drops and merges fewer credits."""
    rules = cleaning.CleaningRules(lenient=True)
    cleaned_credits = cleaning.get_cleaned_credits(
        read_list_records(spark, data_dir), rules
    )
    return cleaned_credits.groupBy("cohort", "name", "title", "year").agg(
        F.count("*").alias("credits")
    )


def lenient_distance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people whose distance differs between strict and lenient cleaning."""
    records = read_list_records(spark, data_dir)
    strict_distances, lenient_distances = (
        record_distances(
            records,
            origin_name(spark),
            rules=cleaning.CleaningRules(lenient=is_lenient),
        )
        for is_lenient in (False, True)
    )
    return changed_distances(strict_distances, lenient_distances)


def title_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title keys shared by different works after cleaning, which creates spurious edges."""
    return audit.title_key_collisions(read_list_records(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule and the rows remaining, per cohort."""
    return audit.cleaning_funnel(read_list_records(spark, data_dir))


def repeated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple records, which affects who is treated as the same person."""
    return audit.repeated_names(read_list_records(spark, data_dir))


def dense_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's deterministic, contiguous ID and distinct titles after cleaning."""
    return identity.build_filmographies_with_ids(
        cleaning.get_cleaned_credits(read_list_records(spark, data_dir))
    )


def quarantine_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed records and credits to a quarantine table and return it."""
    output_path = scratch_path(spark, "quarantine")
    return list_jobs.quarantine_credits(read_list_records(spark, data_dir), output_path)


def merge_record_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored lists and return the result."""
    store = ListStore(spark, scratch_path(spark, "lists"), origin_name(spark))
    store.load(read_list_records(spark, data_dir))
    return store.merge(read_table(spark, data_dir, "record_updates"))


def refresh_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the people whose distance or reachability changed."""
    store = ListStore(spark, scratch_path(spark, "lists"), origin_name(spark))
    store.load(read_list_records(spark, data_dir))
    store.measure()
    return store.refresh(read_table(spark, data_dir, "record_updates"))


def publish_report_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report after each month of the change feed and return its people per distance."""
    monthly_reports = MonthlyReports(
        spark, scratch_path(spark, "editions"), origin_name(spark)
    )
    updates = read_table(spark, data_dir, "record_updates")
    return monthly_reports.publish(read_list_records(spark, data_dir), updates)
