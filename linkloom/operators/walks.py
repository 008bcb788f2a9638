"""Random-walk ranking algorithms over the full graph.

PageRank: S. Brin and L. Page, 1998. Topic-sensitive PageRank: T. Haveliwala, 2002.
TrustRank: Z. Gyongyi, H. Garcia-Molina and J. Pedersen, "Combating Web Spam with TrustRank", 2004.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import all_page_ids, valid_links
from linkloom.plans.iteration import blocks
from linkloom.plans.lineage import materialize, count_rows
from linkloom.plans.link_blocks import Superstep, link_blocks
from linkloom.plans.packed import Arrays
from linkloom.plans.skew import flag_matches

DAMPING = 0.85
ITERATIONS = 25


def pagerank(
    pages: DataFrame,
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute PageRank as ``(page_id, title, score)`` for every page. Scores sum to 1."""
    scores = random_walk_with_restart(
        edges, all_page_ids(pages, edges), iterations, damping
    )
    return scores.join(pages, "page_id", "left").select("page_id", "title", "score")


def topic_pagerank(
    edges: DataFrame,
    root: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(page_id, is_root, score)`` for pages reached by random walks from the root set."""
    root = materialize(root.select("page_id"))
    scores = random_walk_with_restart(edges, root, iterations, damping)
    return flag_matches(scores, root, "page_id", "is_root").select(
        "page_id", "is_root", "score"
    )


def random_walk_with_restart(
    edges: DataFrame,
    seeds: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute the visit probabilities of a random walk that starts and restarts at ``seeds``.

    The walk restarts with probability ``1 - damping``, and always from a dangling page. The restart
    mass is derived from a sum over all blocks, which is shuffled along with the scores.
    Pages that the walk never reaches are omitted.
    """
    seeds = materialize(seeds)
    seed_weight = F.lit(1 / max(count_rows(seeds), 1))
    state = seeds.select(
        "page_id", seed_weight.alias("score"), seed_weight.alias("start")
    )

    def send(pages: Arrays) -> Arrays:
        non_dangling_mass = pages["score"][pages["out_links"] > 0].sum()
        return {
            "score": _divide_by_out_degree(pages, "score"),
            "moving": non_dangling_mass,
        }

    def update(pages: Arrays, received: Arrays) -> Arrays:
        restart_mass = (1 - damping * received["moving"]) * pages["start"]
        return {
            "start": pages["start"],
            "score": damping * received["score"] + restart_mass,
        }

    step = Superstep(send, update, spent=["score"])
    return _walk(edges, state, step, iterations, "page_id long, score double").filter(
        "score > 0"
    )


def get_trusted_pages(labels: DataFrame) -> DataFrame:
    """Return the IDs of pages with at least one non-spam label and no spam label."""
    spam_flags = labels.groupBy("page_id").agg(F.bool_or("is_spam").alias("ever_spam"))
    return spam_flags.filter(~F.col("ever_spam")).select("page_id")


def propagate_trust(
    pages: DataFrame,
    edges: DataFrame,
    trusted: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute each page's link ``weight`` and the portion (``trust``) from trusted pages.

    A link farm accumulates weight from its own pages, so its ``trust_share`` is low.
    """
    flagged_pages = flag_matches(
        all_page_ids(pages, edges), trusted, "page_id", "trusted"
    )
    state = flagged_pages.selectExpr(
        "page_id", "double(trusted) AS seed", "1D AS weight", "double(trusted) AS trust"
    )

    def send(pages: Arrays) -> Arrays:
        return {
            name: _divide_by_out_degree(pages, name) for name in ("weight", "trust")
        }

    def update(pages: Arrays, received: Arrays) -> Arrays:
        return {
            "seed": pages["seed"],
            "weight": (1 - damping) + damping * received["weight"],
            "trust": (1 - damping) * pages["seed"] + damping * received["trust"],
        }

    step = Superstep(send, update, spent=["weight", "trust"])
    state = _walk(
        edges, state, step, iterations, "page_id long, weight double, trust double"
    )
    return state.withColumn("trust_share", F.col("trust") / F.col("weight"))


def _divide_by_out_degree(pages: Arrays, name: str) -> np.ndarray:
    return pages[name] / np.maximum(pages["out_links"], 1)


def _walk(
    edges: DataFrame, state: DataFrame, step: Superstep, iterations: int, schema: str
) -> DataFrame:
    *leading_batches, final_batch = blocks(iterations)
    with link_blocks(valid_links(edges).select("src", "dst")) as graph:
        for batch in leading_batches:
            state, _ = graph.advance(state, [step] * len(batch))
        return materialize(graph.run(state, [step] * len(final_batch), schema))
