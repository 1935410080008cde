"""Split rows by their id, alike in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a row's id falls into one of ``parts`` equal parts; rows without id do not."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part, F.lit(False))
