"""Documents held out from training by their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's decimal text leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold
