"""Streaming jobs that maintain the latest state per key, accepting out-of-order and arbitrarily late rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.functions.keys import surrogate_key
from bourselake.models import brokers, prices
from bourselake.operators.ranking import keep_first
from bourselake.schemas import BAR_SCHEMA, TIMESTAMP
from bourselake.session import cached
from bourselake.sinks.merged import CopyOnWriteTable
from bourselake.sinks.tables import AppendOnlyTable
from bourselake.streaming.base import StreamJob

_STOCK_WEEK_SCHEMA = {
    "scraped_date": "date",
    "symbol": "string",
    "period_range": "string",
}
_SCRAPE_SCHEMA = {
    **_STOCK_WEEK_SCHEMA,
    "broker_id": "string",
    "transaction_type": "string",
    "quantity": "bigint",
    "scraped_at": TIMESTAMP,
}
_PRESSURE_SCHEMA = {
    **_STOCK_WEEK_SCHEMA,
    "total_buy_qty": "bigint",
    "total_sell_qty": "bigint",
    "weekly_buy_pressure_pct": "double",
    "weekly_sell_pressure_pct": "double",
    "sentiment_status": "string",
}


class LatestQuotes(StreamJob):
    """Maintains the latest bar per stock. Spark's state store holds the top-ranked raw row for each symbol.

    Each micro-batch appends quotes only for the symbols it contains. Every `batches_per_board` batches, the
    latest quotes for all symbols are compacted into one batch, so readers can skip all earlier batches.
    """

    name = "latest_quotes"
    source_table = "stock_market_data"
    batches_per_board = 100

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.quotes = AppendOnlyTable(
            spark, f"{self.folder}/quotes", {**BAR_SCHEMA, "batch_no": "bigint"}
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        keyed_df = stream.withColumns(
            {
                "time": prices.snapshot_time(),
                "key": surrogate_key(*prices.SNAPSHOT_KEYS),
            }
        )
        latest_row = F.max(
            F.struct("time", "key", "landed_at", *prices.TIE_BREAKERS, "as_of_date")
        ).alias("newest")
        quotes_df = (
            keyed_df.filter("stock_symbol IS NOT NULL AND time IS NOT NULL")
            .groupBy("stock_symbol")
            .agg(latest_row)
        )
        return prices.parse_price_rows(quotes_df.select("stock_symbol", "newest.*"))

    def store(self, batch: DataFrame, batch_no: int) -> None:
        quotes_df = batch.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
        if self.quotes.newest_batch() == batch_no:
            # This batch was written before a restart, but must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
        elif batch_no and batch_no % self.batches_per_board == 0:
            self.quotes.append(
                self._newest(self._recent_quotes().unionByName(quotes_df)), batch_no
            )
        else:
            self.quotes.append(quotes_df, batch_no)

    def result(self) -> DataFrame:
        return self._newest(self._recent_quotes()).drop("batch_no")

    def _recent_quotes(self) -> DataFrame:
        latest_batch_no = max(self.quotes.newest_batch(), 0)
        return self.quotes.read(
            self.quotes.batches(
                start=latest_batch_no - latest_batch_no % self.batches_per_board
            )
        )

    @staticmethod
    def _newest(quotes_df: DataFrame) -> DataFrame:
        return keep_first(quotes_df, ["stock_symbol"], [F.desc("batch_no")])


class BrokerPressure(StreamJob):
    """Maintains buying pressure and sentiment per stock and week.

    Lateness is unbounded, so a state store could never evict anything. Each broker's latest scrape is kept
    in a date-partitioned table instead, and a micro-batch reads and rewrites only the affected dates.
    """

    name = "broker_pressure"
    source_table = "broker_holding"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.scrapes = CopyOnWriteTable(
            spark, f"{self.folder}/latest_scrapes", _SCRAPE_SCHEMA, "scraped_date"
        )
        self.pressure = CopyOnWriteTable(
            spark, f"{self.folder}/pressure", _PRESSURE_SCHEMA, "scraped_date"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return brokers.staged(stream)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        with cached(brokers.get_latest_scrapes(batch)) as updates_df:
            self.scrapes.merge(
                updates_df,
                lambda existing_df, new_df: brokers.get_latest_scrapes(
                    existing_df.unionByName(new_df)
                ),
            )
            affected_df = self.scrapes.read_days_of(updates_df)
        self.pressure.upsert(
            brokers.compute_sentiment(brokers.with_side_quantities(affected_df)),
            brokers.STOCK_WEEK_KEYS,
        )

    def result(self) -> DataFrame:
        return self.pressure.read()


def stream_latest_quotes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the latest snapshot for each stock, including corrections."""
    return LatestQuotes(spark, output_dir).drain(source_dir)


def stream_broker_pressure(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update pressure and sentiment from new broker rows. Later scrapes supersede earlier ones."""
    return BrokerPressure(spark, output_dir).drain(source_dir)
