"""Run optimizers over cached batches without storing their history or collecting their gradients on the driver.

An optimizer keeps about twenty model-sized arrays, and every task of every pass produces a gradient of that size.
Only small problems are therefore optimized on the driver. For the others, a shuffle sends a model's gradients to one
task, which updates the optimizer and writes the next proposal to a shared directory. If only Spark can access that
directory, the optimizer state is kept in a cached RDD instead.
"""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import RDD
from pyspark.sql import SparkSession

from impactband.models.descent import DescentOptimizer
from impactband.models.passes import Passes
from impactband.runtime import scratch_folder
from impactband.sources import storage

# Optimization moves to the executors after collecting this many values. It starts on the driver only if this budget
# covers the minimum number of passes.
_DRIVER_NUMBERS = 8_000_000
_LEAST_DRIVER_PASSES = 20


class Objective(Protocol):
    """Loss functions for models, indexed from 0, that share passes over the data. Any method may run on executors."""

    def start(self, model: int) -> DescentOptimizer:
        """Return a model's optimizer in its initial state."""

    def measure(
        self, batches: Iterable, points: Mapping[int, np.ndarray]
    ) -> Iterable[tuple[int, Any]]:
        """Compute each model's partial loss and gradient at its point over one task's batches."""

    def merge(self, left: Any, right: Any) -> Any:
        """Merge two partial aggregates for the same model."""

    def outcome(
        self, model: int, point: np.ndarray, aggregate: Any
    ) -> tuple[float, np.ndarray]:
        """Return the regularized loss and gradient from the aggregate over all batches."""


class Minimum(NamedTuple):
    """The best point found by an optimizer."""

    point: np.ndarray
    loss: float
    evaluations: int
    converged: bool

    @classmethod
    def of(cls, optimizer: DescentOptimizer) -> "Minimum":
        return cls(
            optimizer.point,
            float(optimizer.loss),
            optimizer.evaluations,
            bool(optimizer.converged),
        )


class _Stored(NamedTuple):
    """A file-based optimizer checkpoint. Each history step has its own file, so it is written only once.

    Files are immutable and uniquely named, so a retried task starts from the same state.
    """

    proposal: str
    state: str
    steps: tuple[str, ...]
    converged: bool

    @classmethod
    def moved(
        cls,
        folder: str,
        optimizer: DescentOptimizer,
        step_uris: Mapping[int, str] | None = None,
    ) -> "_Stored":
        """Checkpoint ``optimizer`` to ``folder`` and clear its in-memory history.

        ``step_uris`` maps the ``id()`` of each previously written step to its file.
        """
        steps = tuple(
            (step_uris or {}).get(id(step)) or _write_pickle(folder, step)
            for step in optimizer.history
        )
        optimizer.history.clear()
        return cls(
            _write_pickle(folder, optimizer.proposal),
            _write_pickle(folder, optimizer),
            steps,
            bool(optimizer.converged),
        )

    def after(
        self, folder: str, evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]]
    ) -> "_Stored":
        """Restore the optimizer, update it with its proposal's loss and gradient, and return a new checkpoint."""
        optimizer = _read_pickle(self.state)
        history = [_read_pickle(uri) for uri in self.steps]
        optimizer.history.extend(history)
        optimizer.observe(*evaluate(optimizer.proposal))
        return self.moved(folder, optimizer, dict(zip(map(id, history), self.steps)))

    @property
    def files(self) -> set[str]:
        return {self.proposal, self.state, *self.steps}


def minimise(
    spark: SparkSession,
    passes: Passes,
    objective: Objective,
    sizes: Sequence[int],
    max_passes: int,
) -> list[Minimum]:
    """Optimize until all models converge or ``max_passes`` is reached. ``sizes`` holds their parameter counts."""
    sc, optimizers, remaining_passes = spark.sparkContext, [], max_passes
    initial_rdd = sc.parallelize(range(len(sizes)), len(sizes)).map(objective.start)
    driver_passes = _DRIVER_NUMBERS // max(
        1, sum(sizes) * passes.batches.getNumPartitions()
    )
    if driver_passes >= _LEAST_DRIVER_PASSES:
        optimizers = _step_on_driver(
            passes, objective, initial_rdd.collect(), min(driver_passes, max_passes)
        )
        remaining_passes -= driver_passes
        if remaining_passes <= 0 or all(
            optimizer.converged for optimizer in optimizers
        ):
            return [*map(Minimum.of, optimizers)]
    with scratch_folder(spark) as scratch:
        folder = storage.full_uri(spark, scratch.path)
        if not _is_reachable(folder):
            optimizer_rdd = (
                sc.parallelize(optimizers, len(optimizers))
                if optimizers
                else initial_rdd
            )
            return _step_in_cache(passes, objective, optimizer_rdd, remaining_passes)
        write_checkpoint = partial(_Stored.moved, folder)
        checkpoints = (
            [*map(write_checkpoint, optimizers)]
            if optimizers
            else initial_rdd.map(write_checkpoint).collect()
        )
        state_uris = [
            checkpoint.state
            for checkpoint in _step_in_tasks(
                passes, objective, checkpoints, remaining_passes, folder
            )
        ]
        return (
            sc.parallelize(state_uris, len(state_uris))
            .map(_read_pickle)
            .map(Minimum.of)
            .collect()
        )


def _step_on_driver(
    passes: Passes,
    objective: Objective,
    optimizers: list[DescentOptimizer],
    n_passes: int,
) -> list[DescentOptimizer]:
    for _ in range(n_passes):
        points = {
            model: optimizer.proposal
            for model, optimizer in enumerate(optimizers)
            if not optimizer.converged
        }
        if not points:
            break
        for model, aggregate in passes.fetch_each(
            objective.measure, objective.merge, points
        ).items():
            optimizers[model].observe(
                *objective.outcome(model, points[model], aggregate)
            )
    return optimizers


def _step_in_tasks(
    passes: Passes,
    objective: Objective,
    checkpoints: list[_Stored],
    n_passes: int,
    folder: str,
) -> list[_Stored]:
    def aggregate_partition(
        batches: Iterator, proposal_uris: Mapping[int, str]
    ) -> Iterator[tuple[int, Any]]:
        points = {model: _read_pickle(uri) for model, uri in proposal_uris.items()}
        return (
            (active_models.index(model), aggregate)
            for model, aggregate in objective.measure(batches, points)
        )

    def step(active_index: int, aggregate: Any) -> tuple[int, _Stored]:
        model = active_models[active_index]
        return model, checkpoints[model].after(
            folder, lambda point: objective.outcome(model, point, aggregate)
        )

    for _ in range(n_passes):
        active_models = [
            model
            for model, checkpoint in enumerate(checkpoints)
            if not checkpoint.converged
        ]
        if not active_models:
            break
        proposal_uris = {model: checkpoints[model].proposal for model in active_models}
        for model, new_checkpoint in passes.decide_each(
            aggregate_partition,
            objective.merge,
            step,
            proposal_uris,
            len(active_models),
        ):
            for stale_uri in checkpoints[model].files - new_checkpoint.files:
                file_system, path = fs.FileSystem.from_uri(stale_uri)
                file_system.delete_file(path)
            checkpoints[model] = new_checkpoint
    return checkpoints


def _step_in_cache(
    passes: Passes, objective: Objective, optimizer_rdd: RDD, n_passes: int
) -> list[Minimum]:
    """Run the optimizers in ``optimizer_rdd``, one per partition, for up to ``n_passes`` passes.

    This is slower than file checkpoints because every pass caches the full history again.
    """

    def emit_proposals(
        model: int, partition: Iterator[DescentOptimizer]
    ) -> Iterator[tuple[int, tuple]]:
        return (
            (0, (model, optimizer.proposal))
            for optimizer in partition
            if not optimizer.converged
        )

    def step(pair: tuple[DescentOptimizer, list]) -> DescentOptimizer:
        optimizer, aggregates = pair
        for model, aggregate in aggregates:
            optimizer.observe(*objective.outcome(model, optimizer.proposal, aggregate))
        return optimizer

    with Passes(optimizer_rdd) as state_cache:
        for _ in range(n_passes):
            points = (
                state_cache.batches.mapPartitionsWithIndex(emit_proposals)
                .partitionBy(1)
                .values()
                .glom()
                .map(dict)
            )
            merged_rdd = passes.merge_each(
                objective.measure,
                objective.merge,
                points,
                optimizer_rdd.getNumPartitions(),
            ).glom()
            state_cache.replace(state_cache.batches.zip(merged_rdd).map(step))
            all_converged = state_cache.total(
                lambda optimizer, _: optimizer.converged, min
            )
            merged_rdd.cleanShuffleDependencies()
            if all_converged:
                break
        return state_cache.batches.map(Minimum.of).collect()


def _is_reachable(folder: str) -> bool:
    try:
        file_system, path = fs.FileSystem.from_uri(folder)
        return file_system.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _write_pickle(folder: str, value: Any) -> str:
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    file_system, path = fs.FileSystem.from_uri(uri)
    with file_system.open_output_stream(path, compression=None) as stream:
        pickle.dump(value, stream, protocol=5)
    return uri


def _read_pickle(uri: str) -> Any:
    file_system, path = fs.FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as stream:
        return pickle.loads(stream.read_buffer())
