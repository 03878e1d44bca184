"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Vectors are rotated and split into blocks of a few dimensions.  If two unit vectors are
within a squared distance, then in at least one block they are within that block's
share of it.  Each block is range-joined on its own under that budget, on a grid over its
first dimensions; the union of the candidates is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.components import connected_components
from tiffin.llm.stages import Stages
from tiffin.llm.vectors import lengths_of, matrix, part_of, rotation, unit, usable_vectors
from tiffin.sources.tables import read_table

BLOCK_DIMENSIONS = 8
GRID_DIMENSIONS = 2
# Grid cells are this many search radii wide.
CELL_RADII = 4
ROWS_PER_PART = 1024


def _block_radius(cosine: float, dimensions: int, total: int) -> float:
    """Distance budget of a block of ``dimensions`` out of ``total``, with room for rounding."""
    return float(np.sqrt((2 - 2 * cosine) * dimensions / total * (1 + 1e-9) + 1e-12))


def _cells(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Post each vector in its own grid cell of every block and in all cells in reach."""
    for batch in batches:
        embedding = batch.column("embedding")
        rows = unit(embedding.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)) if len(batch) else None
        if rows is None:
            continue
        turned = rows @ rotation(rows.shape[1])
        for block, start in enumerate(range(0, rows.shape[1], BLOCK_DIMENSIONS)):
            part = turned[:, start:start + BLOCK_DIMENSIONS]
            radius = _block_radius(cosine, part.shape[1], rows.shape[1])
            grid = part[:, :GRID_DIMENSIONS]
            home = np.floor(grid / (CELL_RADII * radius)).astype(int)
            low = np.floor((grid - radius) / (CELL_RADII * radius)).astype(int)
            high = np.floor((grid + radius) / (CELL_RADII * radius)).astype(int)
            for steps in np.ndindex(*(2,) * grid.shape[1]):
                cell = low + np.array(steps)
                here = np.flatnonzero((cell <= high).all(1))
                code = np.zeros(len(here), np.int64)
                for k in range(grid.shape[1]):
                    code = code * 100_003 + cell[here, k]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(here)), batch.column("label").take(pa.array(here)),
                     batch.column("copies").take(pa.array(here)), pa.array(np.full(len(here), block, np.int32)),
                     pa.array(code), pa.array((cell[here] == home[here]).all(1)), embedding.take(pa.array(here))],
                    ["id", "label", "copies", "block", "cell", "home", "embedding"])


def linked_in_block(one: np.ndarray, two: np.ndarray, block: int, cosine: float) -> np.ndarray:
    """Pairs of rows similar enough whose first block within budget is ``block``."""
    one, two = unit(one), unit(two)
    size = one.shape[1]
    turn = rotation(size)
    a, b = one @ turn, two @ turn

    def within(k: int, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        span = slice(k * BLOCK_DIMENSIONS, min((k + 1) * BLOCK_DIMENSIONS, size))
        gap = ((a[rows, span] - b[cols, span]) ** 2).sum(1)
        return gap <= _block_radius(cosine, span.stop - span.start, size) ** 2

    span = slice(block * BLOCK_DIMENSIONS, min((block + 1) * BLOCK_DIMENSIONS, size))
    x, y = a[:, span], b[:, span]
    near = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T
    row, col = np.nonzero(near <= _block_radius(cosine, x.shape[1], size) ** 2 + 1e-9)
    keep = within(block, row, col)
    for earlier in range(block):
        keep[keep] = ~within(earlier, row[keep], col[keep])
    row, col = row[keep], col[keep]
    links = np.zeros((len(one), len(two)), bool)
    exact = (one[row] * two[col]).sum(1) >= cosine
    links[row[exact], col[exact]] = True
    return links


def _links(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Per vector: links found here, and a vector that stands for those it hangs together with."""
    for batch in batches:
        for block, homes, others in zip(batch.column("block"), batch.column("homes"), batch.column("others")):
            homes, others = homes.values, others.values
            a, b = homes.field("id").to_numpy(), others.field("id").to_numpy()
            links = linked_in_block(matrix(homes), matrix(others), block.as_py(), cosine)
            links[a[:, None] == b] = False
            counts = links @ others.field("copies").to_numpy()
            used, reached = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
            links = links[np.ix_(used, reached)]
            top = np.iinfo(np.int64).max
            root_a, root_b = a[used], b[reached]
            while len(used):
                new_b = np.minimum(root_b, np.where(links, root_a[:, None], top).min(0))
                new_a = np.minimum(root_a, np.where(links, new_b, top).min(1))
                if (new_a == root_a).all() and (new_b == root_b).all():
                    break
                root_a, root_b = new_a, new_b
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([a[used], b[reached]])),
                 pa.array(np.concatenate([counts[used], np.zeros(len(reached), np.int64)])),
                 pa.array(np.concatenate([root_a, root_b]))], ["id", "n", "root"])


def vector_duplicates(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label with a cosine of at least ``cosine`` and group them.

    ``vectors`` needs unique long ``vec_id``, ``embedding`` and ``label``.  Returns one
    row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept``.  Vectors that are
    null, zero or not finite, or without a label, link with nothing, nor do vectors of
    different lengths.

    Equal vectors are compared once.  Each pair is counted in the first block that
    finds it, so no list of pairs is built: tasks return link counts and one
    representative for each vector.  Cells of any size are joined in parts.
    """
    stages = Stages(vectors.sparkSession, "vector-duplicates")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    classes = stages.keep(
        usable_vectors(rows.where("label is not null")).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    schema = "id long, label string, copies long, block int, cell long, home boolean, embedding array<double>"
    # Cells of different lengths stay apart by their label.
    named = classes.withColumn("label", F.concat_ws(" ", F.size("embedding"), "label"))
    cells = [named.where(F.size("embedding") == n).mapInArrow(lambda b: _cells(b, cosine), schema) for n in lengths_of(classes)]
    posted = stages.keep(reduce(DataFrame.union, cells, vectors.sparkSession.createDataFrame([], schema)), "cells")
    key = ["label", "block", "cell"]

    def parts(rows: DataFrame, name: str) -> DataFrame:
        counts = rows.groupBy(*key).agg(F.count("*").alias("n"))
        return (rows.join(counts, key).groupBy(*key, part_of("id", F.col("n"), ROWS_PER_PART).alias("part"))
                .agg(F.collect_list(F.struct("id", "copies", "embedding")).alias(name)).drop("part"))

    found = stages.keep(
        parts(posted.where("home"), "homes").join(parts(posted, "others"), key).select("block", "homes", "others")
        .mapInArrow(lambda b: _links(b, cosine), "id long, n long, root long"), "links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), stages, "groups")
    merged = (classes.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(components, "id", "left")
              .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (rows.join(merged, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal vectors of the embeddings table."""
    return vector_duplicates(read_table(spark, tables_dir, "embeddings"))
