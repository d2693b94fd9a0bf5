"""Data quality checks on raw lists: malformed records, dropped credits and key collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.defaults import COHORT_NAMES, COHORTS
from castgraph.functions.credits import (
    extract_credit_work,
    extract_credit_year,
    is_blank,
    is_padded,
)
from castgraph.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_records,
    drop_records_without_credits,
    exclude_series,
    explode_credits,
    get_cleaned_credits,
    parse_records,
)
from castgraph.operators.frames import union_by_name, zero_fill_grid


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return one row per malformed record (``credit_no`` 0) or undated credit, with the reason."""
    profiles = parse_records(records)
    name = F.col("name")
    text = F.col("record_text")
    credit = F.col("credit")

    record_reason = (
        F.when(is_blank(text), "blank")
        .when(is_blank(name), "no_name")
        .when(F.size("credits") == 0, "no_credits")
        .when(is_padded(name), "padded_name")
    )
    invalid_records = profiles.withColumns(
        {"credit_no": F.lit(0), "reason": record_reason, "raw_text": text}
    ).where(F.col("reason").isNotNull())

    has_year_after_trim = extract_credit_year(
        F.rtrim(credit, F.lit("\r\n"))
    ).isNotNull()
    credit_reason = F.when(has_year_after_trim, "year_at_line_end").otherwise("no_year")
    invalid_credits = (
        explode_credits(profiles)
        .where(extract_credit_year(credit).isNull())
        .withColumns({"reason": credit_reason, "raw_text": credit})
    )
    violations = union_by_name(invalid_records, invalid_credits)
    return violations.select("cohort", "record_no", "credit_no", "reason", "raw_text")


def cleaning_funnel(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the credits dropped by each rule and those retained, per cohort, in a single pass."""
    films = exclude_series(
        parse_records(records).withColumn("total", F.size("credits"))
    )
    years = F.transform(
        "credits", lambda credit: extract_credit_year(credit, rules.lenient)
    )
    dated_count = F.size(F.array_compact("years"))
    kept_count = F.size(
        F.filter("years", lambda year: year.between(rules.first_year, rules.last_year))
    )
    record_metrics = {
        "records": F.lit(1),
        "credits": F.col("total"),
        "series": F.col("total") - F.size("years"),
        "undated": F.size("years") - dated_count,
        "outside_years": dated_count - kept_count,
        "kept": kept_count,
        "kept_records": (kept_count > 0).cast("int"),
    }
    per_name = (
        films.withColumn("years", years)
        .groupBy("cohort", "name")
        .agg(*(F.sum(expr).alias(metric) for metric, expr in record_metrics.items()))
    )
    per_cohort = per_name.groupBy("cohort").agg(
        *(F.sum(metric).alias(metric) for metric in record_metrics),
        F.count_if(F.col("kept") > 0).alias("kept_people"),
    )
    return zero_fill_grid(per_cohort, cohort=COHORTS)


def repeated_names(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find names shared by multiple records with retained credits, within or across cohorts."""
    cohort_columns = {f"in_{label}": cohort for cohort, label in COHORT_NAMES.items()}
    per_text = (
        drop_records_without_credits(clean_records(records, rules))
        # Group by a hash of the text to avoid shuffling whole records.
        .groupBy("name", F.unhex(F.sha2("record_text", 256))).agg(
            *(
                F.count_if(F.col("cohort") == c).alias(name)
                for name, c in cohort_columns.items()
            )
        )
    )
    per_name = per_text.groupBy("name").agg(
        *(F.sum(name).alias(name) for name in cohort_columns),
        F.count("*").alias("distinct_texts"),
    )
    return per_name.where(sum(F.col(name) for name in cohort_columns) > 1)


def title_key_collisions(records: DataFrame) -> DataFrame:
    """Find title keys shared by multiple works, with the number of people each key links."""
    cleaned = get_cleaned_credits(records).withColumn(
        "work", extract_credit_work(F.col("credit"))
    )
    # Emit works and people as separate rows so that one shuffle deduplicates both.
    as_work = F.explode(F.lit([True, False]))
    works_and_people = cleaned.withColumn("as_work", as_work).select(
        "title",
        F.when(F.col("as_work"), F.col("work")).alias("work"),
        F.when(~F.col("as_work"), F.col("cohort")).alias("cohort"),
        F.when(~F.col("as_work"), F.col("name")).alias("name"),
    )
    per_title = (
        works_and_people.distinct()
        .groupBy("title")
        .agg(
            F.sort_array(F.collect_list("work")).alias("works"),
            F.count("name").alias("people"),
        )
    )
    return per_title.where(F.size("works") > 1)
