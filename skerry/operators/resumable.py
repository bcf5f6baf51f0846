"""Checkpointed component labelling that can be interrupted at any point and resumed by another process."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skerry.operators import contraction
from skerry.operators.components import drop_roots
from skerry.plans import files
from skerry.plans.journal import Journal
from skerry.plans.limits import IterationLimitError
from skerry.plans.scratch import Scratch

log = logging.getLogger(__name__)


def label_with_checkpoints(
    spark: SparkSession,
    checkpoint_dir: str,
    edges: DataFrame | None = None,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Start or resume the run checkpointed in ``checkpoint_dir``, and return its published labels.

    Every completed iteration is committed to a journal and never recomputed. The labels are published
    atomically to ``<checkpoint_dir>/labels``; subsequent calls only read them.

    Args:
        spark: The Spark session.
        checkpoint_dir: Directory holding the run state for a single graph.
        edges: The input graph. Required only until the first iteration is committed.
        stop_after: Stop and return ``None`` once this call has completed this many iterations.
    """
    output_path = f"{checkpoint_dir}/labels"
    if files.exists(spark, output_path):
        return spark.read.parquet(output_path)

    journal = Journal(spark, f"{checkpoint_dir}/iterations")
    checkpoints = [journal.load(iteration) for iteration in journal.numbers]
    if not checkpoints and edges is None:
        raise ValueError(
            f"{checkpoint_dir} holds no finished iteration, so the edges are needed"
        )
    num_restored = len(checkpoints)
    while not contraction.has_converged(levels := checkpoints[1:]):
        if len(checkpoints) >= contraction.MAX_ITERATIONS:
            raise IterationLimitError(
                f"Components are still merging after {len(checkpoints)} iterations"
            )
        if not checkpoints:
            checkpoints.append(
                journal.commit(1, contraction.build_initial_clusters(edges))
            )
        else:
            memberships = (
                contraction.get_merged_clusters(levels[-1])
                if levels
                else checkpoints[0]
            )
            next_level = contraction.merge_level(memberships, level=len(checkpoints))
            checkpoints.append(
                journal.commit(
                    len(checkpoints) + 1, next_level, **contraction.LEVEL_METRICS
                )
            )
        log.info("Committed iteration %d to %s", len(checkpoints), checkpoint_dir)
        if len(checkpoints) - num_restored == stop_after:
            return None

    staging_path = f"{checkpoint_dir}/{files.generate_unique_name('_labels')}"
    with Scratch(spark):
        labels = drop_roots(contraction.resolve_levels(levels).frame)
        labels.write.parquet(staging_path)
    files.rename(spark, staging_path, output_path)
    return spark.read.schema(labels.schema).parquet(output_path)
