"""Data quality jobs that report invalid or missing source data.

If `warehouse_dir` is set, jobs read the closing bars stored there instead of recomputing them from raw prices.
"""

from pyspark.sql import DataFrame, SparkSession

from bourselake.models import audits, companies
from bourselake.operators.quality import DataQualityError
from bourselake.plans.common import read_closing_bars, read_raw_prices
from bourselake.scratch import resolve_output_folder
from bourselake.sinks.tables import replace_table
from bourselake.sources import broker_csv, pages
from bourselake.sources.tables import read_documents, read_table, spread


def price_strict_validation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return every raw price value that is present but unparseable, and quarantine the affected rows.

    A single write puts each row in exactly one partition of `validated_prices`: parsed in `verdict=clean`, or
    unchanged in `verdict=quarantined`. With `strict`, an invalid value raises DataQualityError before the write.
    """
    raw = read_raw_prices(spark, source_dir)
    if strict and (example := audits.find_invalid_values(raw).first()):
        raise DataQualityError(
            f"Unreadable price values, such as {example.column_name} = {example.bad_text!r}"
        )
    path = f"{resolve_output_folder(spark, output_dir)}/validated_prices"
    stored = replace_table(
        audits.validate_price_rows(spread(raw)), path, partition_by="verdict"
    )
    return audits.find_invalid_values(
        stored.filter("verdict = 'quarantined'").select("raw_row.*")
    )


def broker_strict_validation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine raw broker rows whose scrape time is blank or unparseable, and return them with the reason.

    A single write puts each row in exactly one partition of `validated_brokers`: staged in `verdict=clean`, or
    unchanged in `verdict=quarantined`. With `strict`, an invalid row raises DataQualityError before the write.
    """
    validated = audits.validate_broker_rows(
        read_table(spark, source_dir, "broker_holding")
    )
    if strict and (
        example := validated.filter("reason IS NOT NULL")
        .select("raw_row.scraped_at")
        .first()
    ):
        raise DataQualityError(
            f"Unreadable scrape times, such as {example.scraped_at!r}"
        )
    stored = replace_table(
        validated,
        f"{resolve_output_folder(spark, output_dir)}/validated_brokers",
        partition_by="verdict",
    )
    return stored.filter("verdict = 'quarantined'").select("raw_row.*", "reason")


def price_consistency_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return closing bars with inconsistent values, each with the rule it violates."""
    return audits.find_consistency_violations(
        read_closing_bars(spark, source_dir, warehouse_dir)
    )


def trading_gaps(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find each stock's trading gaps, with the market days missed and whether the gap is ongoing."""
    return audits.trading_gaps(read_closing_bars(spark, source_dir, warehouse_dir))


def company_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate ids, symbols and names in the raw company table."""
    return companies.find_duplicates(read_table(spark, source_dir, "company"))


def company_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group source ids that refer to the same company, matching transitively on shared symbols and names."""
    groups = companies.resolve_identities(read_table(spark, source_dir, "company"))
    return groups.select("company_id", "group_id", "group_size")


def scrape_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each menu symbol's status per scrape: 'ok', 'empty', 'failed' or 'no_page' (needs rescraping)."""
    expected_symbols = pages.extract_menu_symbols(
        read_documents(spark, source_dir, "symbol_menus")
    )
    return audits.compute_scrape_coverage(
        expected_symbols,
        pages.parse_broker_pages(read_documents(spark, source_dir, "broker_pages")),
    )


def broker_csv_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the CSV files that a strict load would reject, with reasons, without loading any data."""
    parsed_files = broker_csv.parse_csv_contents(
        read_documents(spark, source_dir, "broker_csv_files")
    )
    return broker_csv.get_rejected_files(broker_csv.check_strictly(parsed_files))
