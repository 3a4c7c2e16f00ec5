"""Jobs that ingest stored company and price feed responses into the raw zone, `<output_dir>/raw`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.functions.dates import timestamp_literal
from bourselake.operators.joins import lookup_join
from bourselake.operators.rows import max_subquery
from bourselake.plans.common import store
from bourselake.raw_zone import RawZone
from bourselake.schemas import COMPANY_SCHEMA
from bourselake.scratch import materialize, resolve_output_folder
from bourselake.session import cached
from bourselake.sources import feeds
from bourselake.sources.tables import read_documents, read_table
from bourselake.warehouse import Warehouse


def company_reload(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw company table with the latest fetch whose pages are all valid, and return it.

    A fetch with any invalid page is ignored, because loading it would silently drop companies.
    """
    zone = _open_raw_zone(spark, source_dir, resolve_output_folder(spark, output_dir))
    payloads = read_documents(spark, source_dir, "company_payloads")
    _reload_companies(
        zone, payloads, feeds.get_complete_fetches(feeds.decode_companies(payloads))
    )
    return zone.read("company")


def price_append(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all entries from valid price responses to the raw price table and return the full table.

    Values are stored as the original strings, without trimming, casting or deduplication.
    """
    zone = _open_raw_zone(spark, source_dir, resolve_output_folder(spark, output_dir))
    _append_prices(zone, _decode_new_price_responses(zone, source_dir))
    return zone.read("stock_market_data")


def market_ingest_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload companies, append prices, and return a load log with the status of every response.

    A response is 'loaded' or 'invalid'. A valid company page can also be 'rolled_back' if its fetch
    has an invalid page, or 'replaced' by a later fetch. Reruns are idempotent.
    """
    folder = resolve_output_folder(spark, output_dir)
    return land_responses(_open_raw_zone(spark, source_dir, folder), source_dir, folder)


def land_responses(zone: RawZone, source_dir: str, log_dir: str) -> DataFrame:
    """Ingest both feeds into the raw zone, write the load log to `log_dir`, and return the log."""
    company_payloads = read_documents(zone.spark, source_dir, "company_payloads")
    pages = materialize(_count_entries(feeds.decode_companies(company_payloads)))
    complete_fetches = feeds.get_complete_fetches(pages)
    _reload_companies(zone, company_payloads, complete_fetches)

    already_loaded = read_table(zone.spark, source_dir, "price_payloads").join(
        zone.landed_payloads(), "payload_id"
    )
    with cached(
        _decode_new_price_responses(zone, source_dir).drop("body")
    ) as responses:
        _append_prices(zone, responses)
        price_log = _build_price_load_log(
            _count_entries(responses).unionByName(already_loaded.drop("body"))
        )
        load_log = _build_company_load_log(pages, complete_fetches).unionByName(
            price_log
        )
        return store(
            "load_log",
            load_log.select("source", "payload_id", "fetched_at", "status", "entries"),
            log_dir,
        )


def payloads_to_daily_movers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the price pipeline: ingest new responses, refresh the latest day's bars, and publish its top movers."""
    folder = resolve_output_folder(spark, output_dir)
    raw_tables = {"stock_market_data": price_append(spark, source_dir, folder)}
    return Warehouse(spark, folder).run(raw_tables, up_to=["daily_gainers_losers"])[
        "daily_gainers_losers"
    ]


def _open_raw_zone(spark: SparkSession, source_dir: str, folder: str) -> RawZone:
    return RawZone(spark, f"{folder}/raw", seed_dir=source_dir)


def _reload_companies(
    zone: RawZone, payloads: DataFrame, complete_fetches: DataFrame
) -> None:
    latest_fetched_at = complete_fetches.select(F.max("fetched_at")).first()[0]
    pages = feeds.decode_companies(
        payloads.filter(F.col("fetched_at") == timestamp_literal(latest_fetched_at))
    )
    zone.replace_companies(
        None
        if latest_fetched_at is None
        else feeds.explode_company_rows(pages).select(*COMPANY_SCHEMA)
    )


def _decode_new_price_responses(zone: RawZone, source_dir: str) -> DataFrame:
    """Decode the price responses that have not been ingested yet."""
    payloads = read_documents(zone.spark, source_dir, "price_payloads")
    if zone.table("stock_market_data").exists():
        payloads = payloads.join(zone.landed_payloads(), "payload_id", "left_anti")
    return feeds.decode_prices(payloads)


def _append_prices(zone: RawZone, decoded: DataFrame) -> None:
    zone.append_prices(feeds.explode_price_rows(decoded).drop("entry_no"))


def _count_entries(decoded: DataFrame) -> DataFrame:
    return decoded.selectExpr(
        "payload_id", "fetched_at", "bigint(array_size(entries)) AS entries"
    )


def _build_company_load_log(pages: DataFrame, complete_fetches: DataFrame) -> DataFrame:
    status = (
        F.when(F.isnull("entries"), "invalid")
        .when(F.isnull("complete"), "rolled_back")
        .when(
            F.col("fetched_at") < max_subquery(complete_fetches, "fetched_at"),
            "replaced",
        )
        .otherwise("loaded")
    )
    flagged_pages = lookup_join(
        pages, complete_fetches.withColumn("complete", F.lit(True)), ["fetched_at"]
    )
    return flagged_pages.withColumns(
        {"source": F.lit("company"), "status": status}
    ).drop("complete")


def _build_price_load_log(responses: DataFrame) -> DataFrame:
    status = F.when(F.isnull("entries"), "invalid").otherwise("loaded")
    return responses.withColumns({"source": F.lit("price"), "status": status})
