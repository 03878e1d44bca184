"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id whose embedding has a direction: not null, finite, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def lengths_of(vectors: DataFrame) -> list[int]:
    """The different lengths of a table's vectors; only vectors of one length can be compared."""
    return sorted(row[0] for row in vectors.select(F.size("embedding")).distinct().collect())


def part_of(key: str, count: Column, rows: int) -> Column:
    """Deal rows of a group of ``count`` into parts of about ``rows`` by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.ceil(count / rows)).cast("int")


def matrix(lists: pa.StructArray, field: str = "embedding") -> np.ndarray:
    """The vectors of a list of structs as rows of a double matrix."""
    vectors = lists.field(field)
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first avoids overflow."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def rotation(size: int) -> np.ndarray:
    """A fixed random orthogonal matrix: it spreads distances evenly over dimensions."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
