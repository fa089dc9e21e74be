"""Labelled rows packed into blocks for iterative algorithms.

Each block holds thousands of rows, using one byte per feature and eight per model margin. A pass
is one Spark job: each task computes partial sums over its blocks, a shuffle merges them, and only
the final results, such as the best split of a leaf, are collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from nextbuy.columns import LABEL_COL
from nextbuy.models.binning import Binning
from nextbuy.models.model import BoostedTreeModel
from nextbuy.models.tree import Tree
from nextbuy.sources.scratch import ensure_checkpoint_dir
from nextbuy.tasks import settle_worker, ship_package

BLOCK_ROWS = 50_000
MAX_TASK_ROWS = 4_000_000
# Approximate limit on the number of sums per pass, equivalent to 128 MB per task.
MAX_SUMS = 2**24
# Partial sums are collected directly only within these limits on tasks and sums per task.
MAX_COLLECTED_TASKS = 16
MAX_COLLECTED_SUMS = 512
# Otherwise they are shuffled, with roughly this many sums per reducer.
SUMS_PER_REDUCER = 2**21
# Cached margins are updated at this interval; in between, each pass reapplies the pending trees.
TREES_PER_UPDATE = 3
TREES_PER_CHECKPOINT = 15

_BLOCK_SCHEMA = "bins binary, labels binary, margins binary"
_SUMS_PER_CHUNK = 2**16

Batches = Iterator[pa.RecordBatch]
# (chunk ID, (bitmap of non-empty cells, sums of those cells))
ChunkSums = tuple[int, tuple[bytes, bytes]]


class Block(NamedTuple):
    """A batch of rows within a task: a (slots, rows) bin matrix, labels and margins."""

    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray


class CachedBlock(NamedTuple):
    """A cached block, with margins for each model that is still training."""

    bins: np.ndarray
    labels: np.ndarray
    margins: dict[int, np.ndarray]

    def under(self, model: int, trees: Iterable[Tree]) -> Block:
        """Return the block for one model, adding the given trees' predictions to its margins."""
        predictions = (tree.predict(self.bins) for tree in trees)
        return Block(self.bins, self.labels, sum(predictions, self.margins[model]))


class NodeAggregator(Protocol):
    """Computes additive statistics per block and derives per-node results from their totals."""

    @property
    def shape(self) -> tuple[int, int, int]:
        """Shape of the sums array: (statistics, nodes, cells per node)."""

    def sums(self, block: Block) -> np.ndarray:
        """Return the partial sums for one block and model. The last statistic is the row count."""

    def conclude(self, totals: np.ndarray) -> np.ndarray:
        """Return one result row per node in ``totals``, which holds sums over all rows."""

    @property
    def size(self) -> int:
        """Number of elements in the sums array."""
        return math.prod(self.shape)

    def of(self, *blocks: Block) -> np.ndarray:
        """Return the results for all nodes, assuming ``blocks`` cover the whole dataset."""
        return self.conclude(sum(map(self.sums, blocks), np.zeros(self.shape)))


class BlockDataset(Protocol):
    """Training rows and their margins for models that are trained one tree at a time."""

    def add(self, model: int, tree: Tree) -> None:
        """Add a tree's predictions to one model's margins. The tree must split on bin indices."""

    def retire(self, model: int) -> None:
        """Stop tracking margins for a model that needs no further aggregation."""

    def totals(self, measures: Mapping[int, NodeAggregator]) -> dict[int, np.ndarray]:
        """Run each given model's aggregator in a single pass and return the results by model."""


def run_passes[Result](
    encoded: DataFrame,
    rows: int,
    binning: Binning,
    models: Sequence[BoostedTreeModel],
    algorithm: Callable[[BlockDataset], Iterable[Result]],
) -> Iterator[Result]:
    """Run an iterative algorithm over encoded, labelled data with the row count ``rows``.

    Each pass is a Spark job regardless of data size, and results are yielded as they are produced.
    """
    ship_package(encoded.sparkSession)
    num_tasks = tasks_per_pass(encoded.sparkSession, rows)
    input_df = encoded.select(
        *models[0].encoder.slot_names, col(LABEL_COL).cast("tinyint")
    )
    packed_df = input_df.repartition(num_tasks).mapInArrow(
        partial(_serialize_blocks, binning, models), _BLOCK_SCHEMA
    )
    with DistributedBlockDataset(packed_df, len(models), binning.dtype) as blocks:
        yield from algorithm(blocks)


def tasks_per_pass(spark: SparkSession, rows: int) -> int:
    """Return the task count: up to one per core and block, or more to respect ``MAX_TASK_ROWS``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / BLOCK_ROWS)
    )
    return max(1, parallelism, math.ceil(rows / MAX_TASK_ROWS))


class DistributedBlockDataset:
    """A ``BlockDataset`` partitioned across the cluster.

    Blocks are cached on the executors and checkpointed to shared storage, so losing an executor
    only requires a re-read and reapplying a few trees. An RDD is used because training takes
    hundreds of short passes, for which query planning would take longer than execution. Use as a
    context manager to release the cache.
    """

    def __init__(self, packed_df: DataFrame, models: int, bin_type: np.dtype):
        ensure_checkpoint_dir(packed_df.sparkSession)
        blocks = packed_df.rdd.map(partial(_deserialize_block, bin_type))
        self._tasks = blocks.getNumPartitions()
        self._recent: dict[int, list[Tree]] = {model: [] for model in range(models)}
        self._unsaved: Counter[int] = Counter()
        self._blocks = _persist_blocks(blocks)
        self._blocks.checkpoint()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def add(self, model: int, tree: Tree) -> None:
        """Add a tree's predictions to one model's margins. The tree must split on bin indices."""
        self._recent[model].append(tree)
        self._unsaved[model] += 1

    def retire(self, model: int) -> None:
        """Stop tracking margins for a model that needs no further aggregation."""
        del self._recent[model], self._unsaved[model]

    def totals(self, measures: Mapping[int, NodeAggregator]) -> dict[int, np.ndarray]:
        """Run each given model's aggregator in a single pass and return the results by model."""
        needs_checkpoint = any(
            count >= TREES_PER_CHECKPOINT for count in self._unsaved.values()
        )
        with ExitStack() as cleanup:
            if needs_checkpoint or any(
                len(trees) >= TREES_PER_UPDATE for trees in self._recent.values()
            ):
                # Defer the unpersist: this pass computes the updated blocks from the old cache.
                cleanup.callback(self._blocks.unpersist)
                self._blocks = _persist_blocks(
                    self._blocks.map(partial(_update_margins, self._recent))
                )
                self._recent = {model: [] for model in self._recent}
            if needs_checkpoint:
                self._blocks.checkpoint()
                self._unsaved.clear()
            return self._run_pass(measures)

    def _run_pass(
        self, measures: Mapping[int, NodeAggregator]
    ) -> dict[int, np.ndarray]:
        recent = {model: self._recent[model] for model in measures}
        if self._tasks == 1:
            results = self._blocks.mapPartitions(
                partial(_aggregate_single_partition, recent, measures)
            )
            return dict(results.collect())

        chunks = _plan_node_chunks(measures)
        num_sums = sum(aggregator.size for aggregator in measures.values())
        partial_sums = self._blocks.mapPartitions(
            partial(_compute_partial_sums, recent, measures)
        )
        if self._tasks <= MAX_COLLECTED_TASKS and num_sums <= MAX_COLLECTED_SUMS:
            results_by_chunk = dict(
                _merge_and_finalize(measures, partial_sums.collect())
            )
        else:
            target_reducers = math.ceil(self._tasks * num_sums / SUMS_PER_REDUCER)
            num_reducers = min(target_reducers, self._tasks, len(chunks))
            results = partial_sums.partitionBy(num_reducers, int).mapPartitions(
                partial(_reduce_partition, measures)
            )
            results_by_chunk = dict(results.collect())
            # Shuffle files from hundreds of passes would accumulate if left to garbage collection.
            results.cleanShuffleDependencies()

        results_by_model = {model: [] for model in measures}
        for chunk_id, (model, _) in enumerate(chunks):
            results_by_model[model].append(results_by_chunk[chunk_id])
        return {
            model: np.concatenate(parts) for model, parts in results_by_model.items()
        }


def _persist_blocks(blocks: RDD) -> RDD:
    # Unlike a mapped RDD, a union does not keep all its ancestors and their checkpoints alive.
    return blocks.context.union([blocks]).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _serialize_blocks(
    binning: Binning, models: Sequence[BoostedTreeModel], batches: Batches
) -> Batches:
    for table in _rebatch_by_rows(batches, BLOCK_ROWS):
        yield _to_record_batch(_to_block(binning, models, table))


def _to_block(
    binning: Binning, models: Sequence[BoostedTreeModel], table: pa.Table
) -> Block:
    *slots, labels = (column.to_numpy() for column in table.columns)
    features = np.stack(slots)
    # Sum trees sequentially, as training does, so a resumed fit matches an uninterrupted one.
    margins = [
        sum(
            (tree.predict(features) for tree in model.trees),
            np.full(len(labels), model.base_margin),
        )
        for model in models
    ]
    return Block(binning.apply(features), labels, np.stack(margins))


def _deserialize_block(bin_type: np.dtype, row: Row) -> CachedBlock:
    labels = np.frombuffer(row.labels, np.int8)
    bins = np.frombuffer(row.bins, bin_type).reshape(-1, len(labels))
    margins = np.frombuffer(row.margins).reshape(-1, len(labels))
    return CachedBlock(bins, labels, dict(enumerate(margins)))


def _update_margins(
    recent: Mapping[int, list[Tree]], block: CachedBlock
) -> CachedBlock:
    margins = {
        model: block.under(model, trees).margins for model, trees in recent.items()
    }
    return block._replace(margins=margins)


def _plan_node_chunks(
    measures: Mapping[int, NodeAggregator],
) -> list[tuple[int, slice]]:
    """Split each model's nodes into contiguous shuffle chunks. The list index is the chunk ID."""
    chunks = []
    for model, aggregator in measures.items():
        num_stats, num_nodes, num_cells = aggregator.shape
        step = max(1, _SUMS_PER_CHUNK // (num_stats * num_cells))
        chunks += [
            (model, slice(start, min(start + step, num_nodes)))
            for start in range(0, num_nodes, step)
        ]
    return chunks


def _aggregate_single_partition(
    recent: Mapping[int, list[Tree]],
    measures: Mapping[int, NodeAggregator],
    blocks: Iterable[CachedBlock],
) -> Iterator[tuple[int, np.ndarray]]:
    """Aggregate a single-partition dataset. Its sums are already totals, so skip the shuffle."""
    settle_worker()
    blocks = list(blocks)
    for model, aggregator in measures.items():
        yield model, aggregator.of(
            *(block.under(model, recent[model]) for block in blocks)
        )


def _compute_partial_sums(
    recent: Mapping[int, list[Tree]],
    measures: Mapping[int, NodeAggregator],
    blocks: Iterable[CachedBlock],
) -> Iterator[ChunkSums]:
    settle_worker()
    totals = {}
    for block in blocks:
        for model, aggregator in measures.items():
            sums = aggregator.sums(block.under(model, recent[model]))
            totals[model] = (
                np.add(sums, totals[model], out=sums) if model in totals else sums
            )
    for chunk_id, (model, node_slice) in enumerate(
        _plan_node_chunks(measures) if totals else ()
    ):
        sums = totals[model][:, node_slice].reshape(len(totals[model]), -1)
        has_rows = sums[-1] > 0
        yield chunk_id, (
            np.packbits(has_rows).tobytes(),
            sums.compress(has_rows, axis=1).tobytes(),
        )


def _reduce_partition(
    measures: Mapping[int, NodeAggregator], received: Iterable[ChunkSums]
) -> Iterator[tuple[int, np.ndarray]]:
    settle_worker()
    return _merge_and_finalize(measures, received)


def _merge_and_finalize(
    measures: Mapping[int, NodeAggregator], received: Iterable[ChunkSums]
) -> Iterator[tuple[int, np.ndarray]]:
    """Incrementally merge partial sums from all tasks, then yield each chunk's final results."""
    chunks, totals = _plan_node_chunks(measures), {}
    for chunk_id, (bitmap, sums) in received:
        if chunk_id not in totals:
            model, node_slice = chunks[chunk_id]
            num_stats, _, num_cells = measures[model].shape
            totals[chunk_id] = np.zeros(
                (num_stats, node_slice.stop - node_slice.start, num_cells)
            )
        nonempty_cells = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        )
        for total, partial_sum in zip(
            totals[chunk_id], np.split(np.frombuffer(sums), len(totals[chunk_id]))
        ):
            np.add.at(total.reshape(-1), nonempty_cells, partial_sum)
    for chunk_id, total in totals.items():
        model, _ = chunks[chunk_id]
        yield chunk_id, measures[model].conclude(total)


def _rebatch_by_rows(batches: Batches, rows: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_record_batch(block: Block) -> pa.RecordBatch:
    return pa.record_batch(
        {name: [array.tobytes()] for name, array in block._asdict().items()}
    )
