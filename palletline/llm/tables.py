"""Intermediate tables and row keys shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletline.session import checkpoint_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on shuffle files of
    executors that may be gone.  Each call uses a new folder.
    """
    path = f"{checkpoint_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row's id and text.  Only used to find candidate rows
    again; whatever is found is then checked on the row itself."""
    return F.xxhash64(F.col(id_col), F.col(text_col))
