"""Compute whole-graph hub and authority scores, with checkpointing and incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import fetches as feed
from linkloom.operators.graph import endpoints, valid_links
from linkloom.operators.hits import ITERATIONS, scoring_graph, uniform_hubs, with_zeros
from linkloom.plans.iteration import STEPS_PER_CHECKPOINT, blocks
from linkloom.plans.lineage import materialize
from linkloom.sources.tables import save_table
from linkloom.sources.versioned import VersionedTable


def score_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a score table versioned by the number of completed iterations."""
    return VersionedTable(spark, path, "page_id long, authority double, hub double")


def score_whole_graph(
    edges: DataFrame,
    ids: DataFrame,
    out_path: str,
    iterations: int = ITERATIONS,
    save_every: int = STEPS_PER_CHECKPOINT,
) -> DataFrame:
    """Score all pages in ``ids`` and write the results to ``out_path/scores``.

    Intermediate scores are checkpointed to ``out_path/progress``. A rerun on the same path resumes
    from the last committed version, whether the previous run was interrupted or requested fewer
    iterations.
    """
    checkpoint_table = score_table(edges.sparkSession, f"{out_path}/progress")
    output_table = score_table(edges.sparkSession, f"{out_path}/scores")
    latest_table = max(
        output_table, checkpoint_table, key=lambda table: table.latest_version() or 0
    )
    completed_iterations = latest_table.latest_version() or 0
    if completed_iterations > iterations:
        raise ValueError(
            f"{out_path} holds {completed_iterations} iterations already, more than {iterations}."
        )
    if not output_table.has(iterations):
        scores = latest_table.read() if completed_iterations else uniform_hubs(ids)
        with scoring_graph(valid_links(edges)) as graph:
            for block in blocks(iterations, completed_iterations, save_every):
                scores = graph.iterate(scores, len(block))
                if block[-1] < iterations:
                    checkpoint_table.replace(block[-1], scores)
        output_table.replace(iterations, with_zeros(scores, ids))
    return output_table.read()


def refresh_scores(
    saved: DataFrame,
    edges: DataFrame,
    fetches: DataFrame,
    out_path: str,
    iterations: int = 5,
) -> DataFrame:
    """Apply ``fetches`` to the graph and rescore it, warm-starting from the ``saved`` scores.

    Writes and returns the old and new scores of every page in the updated graph.
    """
    updated_edges = feed.replace_links(edges, feed.latest(feed.link_readings(fetches)))
    links = materialize(valid_links(updated_edges))
    with scoring_graph(links) as graph:
        new_scores = graph.iterate(saved, iterations)
    old_scores = saved.selectExpr(
        "page_id", "authority AS old_authority", "hub AS old_hub"
    )
    return save_table(
        with_zeros(old_scores.join(new_scores, "page_id", "full"), endpoints(links)),
        out_path,
    )
