"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), the folder holding the corpus tables,
and works on all that the stage before it kept. Stages return the columns of
``documents``, except the last, which returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.decontamination import find_contamination
from txnrisk.llm.jaccard_join import near_duplicates
from txnrisk.llm.packing import pack_documents
from txnrisk.llm.pii import mask_personal_data
from txnrisk.llm.tables import staged, table
from txnrisk.llm.tokens import default_file
from txnrisk.llm.toxicity import train, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that a model trained on the labelled ones calls toxic."""
    return without_toxic(docs, train(docs, table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each class of near copies: 5-word shingles, similarity 0.8 or more."""
    classes = near_duplicates(docs, width=5, percent=80)
    return docs.join(classes.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents of which benchmark passages make up a twentieth or more."""
    found = find_contamination(docs, table(spark, folder, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into token sequences."""
    return pack_documents(docs, default_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written and read back."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace("_", "-"))
    return docs
