"""Iterative DataFrame transformations with periodic checkpointing."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stardelta.sources.scratch import store

CHECKPOINT_INTERVAL = 6


def iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, n_iterations: int
) -> DataFrame:
    """Apply ``step`` for ``n_iterations`` iterations and return the materialised result.

    The state is checkpointed to shared storage every few iterations. This truncates the lineage and
    limits recomputation after an executor failure to the iterations since the last checkpoint.
    """
    if n_iterations < 1:
        raise ValueError(f"At least one iteration is needed, got {n_iterations}")
    for remaining in reversed(range(n_iterations)):
        state = step(state)
        if remaining % CHECKPOINT_INTERVAL == 0:
            state = store(state)
    return state
