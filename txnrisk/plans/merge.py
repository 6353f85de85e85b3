"""One transaction table from the batch export and the transaction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import domains
from ..functions.text import in_domain
from ..functions.time import utc_date
from ..operators import clean
from ..sources.tables import Lake, materialize
from ..streaming.decode import decoded_rows, parse_records


def first_arrivals(decoded: DataFrame) -> DataFrame:
    """Streamed transactions in the batch table's columns, one per txn_id: the record that arrived first.

    An aggregation, so that replays of a record collapse before the shuffle.
    """
    values = {
        "timestamp": F.col("event_ts"),
        "currency": in_domain(F.col("currency"), domains.CURRENCIES),
        "merchant_category": in_domain(F.col("merchant_category"), domains.CATEGORIES),
        "country": in_domain(F.col("country"), domains.COUNTRIES),
        "channel": in_domain(F.col("channel"), domains.CHANNELS),
    }
    row = F.struct(*(values.get(c, F.col(c)).alias(c) for c in clean.TXN_COLUMNS[1:]))
    first = F.min_by(row, F.struct("ingest_ts", "kafka_partition", "kafka_offset"))
    return decoded.groupBy("txn_id").agg(first.alias("row")).select("txn_id", "row.*")


def merge_transactions(batch: DataFrame, streamed: DataFrame) -> DataFrame:
    """One row per txn_id of either side, with ``source`` batch, stream or both.

    Both sides have a unique txn_id and the same columns. What the batch holds is
    taken from it as a whole, nulls included.
    """
    b = batch.select("txn_id", F.struct(*clean.TXN_COLUMNS[1:]).alias("b"))
    s = streamed.select("txn_id", F.struct(*clean.TXN_COLUMNS[1:]).alias("s"))
    source = F.when(F.col("b").isNull(), "stream").when(F.col("s").isNull(), "batch").otherwise("both")
    return (b.join(s, "txn_id", "full").select("txn_id", F.coalesce("b", "s").alias("row"), source.alias("source"))
            .select("txn_id", "row.*", utc_date("row.timestamp").alias("txn_date"), "source"))


def merge_stream_into_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The batch export plus the topic's transactions that it does not hold yet, written by txn_date.

    The table at ``out`` is replaced as a whole, from both sources: when a later
    export brings a transaction that only the stream had, its row moves to the
    export's date and leaves no copy behind. A rerun changes nothing.
    """
    lake = Lake(spark, root)
    streamed = first_arrivals(decoded_rows(parse_records(lake.txn_stream)))
    merged = merge_transactions(clean.clean_transactions(lake.card_transactions), streamed)
    return materialize(spark, merged, "merged-transactions", ("txn_date",), out)
