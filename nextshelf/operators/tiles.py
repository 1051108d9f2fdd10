"""Blockwise scoring of query vectors against a catalogue of any size.

Queries are hash-partitioned into blocks and the catalogue into shards. A tile pairs one block with
one shard: a task multiplies the two matrices and emits only the reduced result. The full score
matrix is never materialized as rows, and nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextshelf.functions.arrays import find_run_starts
from nextshelf.functions.draws import bucket
from nextshelf.limits import Limits, count_chunks
from nextshelf.session import task_count

# Below this many queries per block, shuffling a shard costs more than scoring it.
MIN_BLOCK_VECTORS = 64
# Number of scores that a task holds in memory at a time.
CHUNK_SCORES = 2_000_000


@dataclass(frozen=True)
class TileGrid:
    """Partitioning of ``queries`` and ``items`` vectors into ``blocks`` x ``shards`` tiles."""

    queries: int
    items: int
    blocks: int
    shards: int

    @classmethod
    def plan(
        cls,
        spark: SparkSession,
        num_queries: int,
        num_items: int,
        block_factor: int = 1,
    ) -> TileGrid:
        """Size a grid to fit the session's limits and use its cores in full task waves."""
        limits = Limits.of(spark)
        num_shards = count_chunks(num_items, limits.shard_vectors)
        blocks_per_wave = min(
            count_chunks(spark.sparkContext.defaultParallelism, num_shards),
            count_chunks(num_queries, min(MIN_BLOCK_VECTORS, limits.block_vectors)),
        )
        num_waves = count_chunks(
            num_queries, blocks_per_wave * block_factor * limits.block_vectors
        )
        return cls(num_queries, num_items, blocks_per_wave * num_waves, num_shards)

    @property
    def tiles(self) -> int:
        return self.blocks * self.shards

    def block(self, query_col: str) -> Column:
        """Hash the id in ``query_col`` to a block."""
        return bucket(self.blocks, F.lit("block"), query_col)

    def shard(self, item_col: str) -> Column:
        """Hash the id in ``item_col`` to a shard."""
        return bucket(self.shards, F.lit("shard"), item_col)

    def tile(self, block: Column, shard: Column) -> Column:
        """Return the tile id for a block and shard."""
        return block * self.shards + shard

    def to_every_shard(self, df: DataFrame, block: Column) -> DataFrame:
        """Replicate query-side rows to every tile of their block."""
        first_tile = block * self.shards
        tile_ids = F.sequence(first_tile, first_tile + (self.shards - 1))
        return explode_tiles(df, tile_ids, self.queries * (self.shards - 1))

    def to_every_block(self, df: DataFrame, shard: Column) -> DataFrame:
        """Replicate catalogue rows to every tile of their shard."""
        tile_ids = F.sequence(
            shard, shard + (self.tiles - self.shards), F.lit(self.shards)
        )
        return explode_tiles(df, tile_ids, self.items * (self.blocks - 1))


def explode_tiles(df: DataFrame, tile_ids: Column, extra_rows: int) -> DataFrame:
    """Explode ``tile_ids`` into one row per ``tile``.

    Repartitions first if needed, as one small file can fan out to more than a task should write.
    """
    spark = df.sparkSession
    num_tasks = task_count(
        spark, count_chunks(4 * extra_rows, Limits.of(spark).task_rows)
    )
    partitioned = df.repartition(num_tasks, df.columns[0]) if num_tasks > 1 else df
    return partitioned.withColumn("tile", F.explode(tile_ids))


def score_tiles(
    queries: DataFrame,
    items: DataFrame,
    tasks: int,
    kernel: Callable[[pa.Table, pa.Table], dict | None],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each ``tile`` with queries. It must return a dict of columns or None."""
    # ``toDF`` re-aliases the columns, which a cogroup confuses when both sides share a source.
    left, right = (
        group_by_tile(df.toDF(*df.columns), tasks) for df in (queries, items)
    )
    return apply_cogrouped_tiles(left, right, kernel, schema)


def apply_cogrouped_tiles(
    left: GroupedData,
    right: GroupedData,
    kernel: Callable[[pa.Table, pa.Table], dict | None],
    schema: str,
) -> DataFrame:
    """Like ``score_tiles``, but for inputs that are already grouped."""
    output_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        columns = kernel(query_table, item_table) if len(query_table) else None
        return (
            pa.table(columns).cast(output_schema)
            if columns
            else output_schema.empty_table()
        )

    return left.cogroup(right).applyInArrow(apply_kernel, schema)


def stream_tiles(
    df: DataFrame,
    tasks: int,
    kernel: Callable[[Iterator[pa.Table]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each ``tile``, streaming one table per ``step`` in ascending order."""

    def split_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, pa.RecordBatch]]:
        for batch in batches:
            tile_ids = batch["tile"].to_numpy()
            steps = batch["step"].to_numpy()
            bounds = [*find_run_starts(tile_ids, steps), len(batch)]
            for start, stop in zip(bounds, bounds[1:]):
                yield tile_ids[start], steps[start], batch[start:stop]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile_group in groupby(split_batches(batches), itemgetter(0)):
            step_batches = (
                map(itemgetter(2), step_group)
                for _, step_group in groupby(tile_group, itemgetter(1))
            )
            yield from kernel(map(pa.Table.from_batches, step_batches))

    return (
        repartition_by_tile(df, tasks)
        .sortWithinPartitions("tile", "step")
        .mapInArrow(process_partition, schema)
    )


def union_vectors_and_pairs(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Union query ``vectors`` with the ``pairs`` that their tiles require."""
    # Use empty arrays, since converting consecutive null lists to Arrow takes quadratic time.
    empty_vector = F.array().cast(vectors.schema["features"].dataType)
    return vectors.unionByName(
        pairs.withColumn("features", empty_vector), allowMissingColumns=True
    )


def group_by_tile(df: DataFrame, tasks: int) -> GroupedData:
    """Repartition and group by ``tile``."""
    return repartition_by_tile(df, tasks).groupBy("task", "tile")


def repartition_by_tile(df: DataFrame, tasks: int) -> DataFrame:
    """Assign tiles to partitions round-robin rather than by hash, as each is compute-heavy."""
    tasks = task_count(df.sparkSession, tasks)
    df = df.withColumn("task", (F.col("tile") % tasks).cast("int"))
    return df.repartitionById(tasks, "task")


def iter_query_chunks(num_queries: int, num_items: int) -> Iterator[slice]:
    """Yield slices of query rows whose scores against ``num_items`` items fit in memory."""
    chunk_size = max(1, CHUNK_SCORES // num_items)
    return (
        slice(start, min(start + chunk_size, num_queries))
        for start in range(0, num_queries, chunk_size)
    )
