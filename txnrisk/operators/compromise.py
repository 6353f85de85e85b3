"""Merchants that many cards used shortly before their first card fraud, and other cards used there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.domains import CONFIRMED
from ..functions.numeric import ratio
from ..sources.tables import materialize

#: Kinds of fraud that need the card's data, not its holder's account or identity.
CARD_DATA_FRAUD = ("card_not_present", "counterfeit")


def card_onsets(txns: DataFrame, reports: DataFrame) -> DataFrame:
    """card_id and onset: the time of each compromised card's first fraud with stolen card data."""
    stolen = reports.where((F.col("resolution") == CONFIRMED) & F.col("fraud_type").isin(*CARD_DATA_FRAUD))
    return (txns.where("timestamp is not null").join(stolen.select("txn_id").distinct(), "txn_id", "left_semi")
            .groupBy("card_id").agg(F.min("timestamp").alias("onset")))


def _visits(labelled: DataFrame) -> DataFrame:
    return labelled.where("timestamp is not null and not is_fraud").select("card_id", "merchant_id", "timestamp")


def compromised_merchants(labelled: DataFrame, reports: DataFrame, days: int = 30) -> DataFrame:
    """Merchants where cards were used in the ``days`` before their data was first abused.

    ``labelled`` has the transactions with ``is_fraud``, ``reports`` standardised
    reports. A visit is a transaction that is no fraud. Returns for each merchant
    with an exposed card: n_exposed and n_cards (distinct cards exposed there, and
    with any visit), exposed_share, lift over the share of all merchants, and the
    first and last visit that exposed a card.

    Visits are reduced to one row for each card and merchant before merchants are
    counted, so neither a busy merchant nor a busy card lands in one task.
    """
    spark = labelled.sparkSession
    visits = _visits(labelled)
    onsets = materialize(spark, card_onsets(labelled, reports), "card-onsets")
    exposing = F.when((F.col("timestamp") < F.col("onset"))
                      & (F.col("timestamp") >= F.col("onset") - F.make_dt_interval(F.lit(days))), F.col("timestamp"))
    pairs = (visits.join(onsets, "card_id", "left").groupBy("merchant_id", "card_id")
             .agg(F.min(exposing).alias("first"), F.max(exposing).alias("last")))
    merchants = materialize(spark, pairs.groupBy("merchant_id").agg(
        F.count("first").alias("n_exposed"), F.count(F.lit(1)).alias("n_cards"),
        F.min("first").alias("first_exposure"), F.max("last").alias("last_exposure")), "merchant-exposure")
    total = merchants.agg(F.sum("n_exposed").alias("exposed"), F.sum("n_cards").alias("cards")).first()
    share = ratio(F.col("n_exposed"), F.col("n_cards"))
    overall = total["exposed"] / total["cards"] if total["cards"] else None
    return merchants.where("n_exposed > 0").select(
        "merchant_id", "n_exposed", "n_cards", share.alias("exposed_share"),
        F.try_divide(share, F.lit(overall).cast("double")).alias("lift"), "first_exposure", "last_exposure")


def cards_to_reissue(labelled: DataFrame, reports: DataFrame, suspects: DataFrame) -> DataFrame:
    """Cards without fraud by stolen card data that were used at suspects while these exposed other cards.

    ``suspects`` are rows of ``compromised_merchants``. A risky visit lies between
    a suspect's first and last exposure, both included. Returns for each card:
    n_suspects (distinct suspects visited so), n_visits, first_visit and last_visit
    of the risky visits, and max_lift, the largest lift among those suspects.

    Visits are reduced to one row for each card and merchant, then for each card,
    before compromised cards are taken out.
    """
    # Written first, so that a busy suspect's visits can be split over tasks in the join.
    suspects = materialize(labelled.sparkSession, suspects.select("merchant_id", "lift", "first_exposure", "last_exposure"), "suspects")
    risky = _visits(labelled).join(suspects, "merchant_id").where(F.col("timestamp").between(F.col("first_exposure"), F.col("last_exposure")))
    pairs = risky.groupBy("card_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.max("lift").alias("lift"))
    cards = pairs.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_suspects"), F.sum("n").alias("n_visits"), F.min("first").alias("first_visit"),
        F.max("last").alias("last_visit"), F.max("lift").alias("max_lift"))
    return cards.join(card_onsets(labelled, reports), "card_id", "left_anti")
