"""Expected totals for an absorbing Markov chain estimated from observed transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.columns import all_not_null
from wardlake.operators.joins import lookup
from wardlake.sources.storage import cut_lineage

_NEGLIGIBLE_SHARE = 1e-15
_MAX_DOUBLINGS = 64


def expected_totals(transitions: DataFrame) -> DataFrame:
    """Compute the expected amount accumulated from entering each state until absorption.

    `transitions` has one row per visit, with `state`, `amount` and `next_state`, which is null for the last visit
    of a path. The result has `visits`, `mean_amount`, `exit_share` and `expected_total` for each state.
    Each iteration doubles the path length covered, so a 1% exit probability converges in about 12 iterations.
    """
    has_next = all_not_null("next_state")
    n = F.col("n")
    visits = F.col("visits")
    transition_stats = cut_lineage(
        transitions.groupBy("state", "next_state").agg(
            F.count("*").alias("n"), F.sum("amount").alias("amount")
        )
    )
    state_stats = transition_stats.groupBy("state").agg(
        F.sum(n).alias("visits"),
        (F.sum("amount") / F.sum(n)).alias("mean_amount"),
        (F.sum(F.when(has_next, 0).otherwise(n)) / F.sum(n)).alias("exit_share"),
    )
    probabilities = lookup(
        transition_stats.where(has_next), state_stats, "state"
    ).select("state", "next_state", (n / visits).alias("weight"))
    matrix = probabilities.union(
        state_stats.select("state", F.lit(None), "mean_amount")
    )
    for _ in range(_MAX_DOUBLINGS):
        matrix = cut_lineage(_square_transitions(matrix))
        if matrix.where(has_next & (F.col("weight") > _NEGLIGIBLE_SHARE)).isEmpty():
            return state_stats.join(
                matrix.where(~has_next).select(
                    "state", F.col("weight").alias("expected_total")
                ),
                "state",
            )
    raise ValueError("Some paths of the chain never end")


def _square_transitions(matrix: DataFrame) -> DataFrame:
    """Square the sparse n-step transition matrix with a self-join, doubling the number of steps.

    `weight` is the probability of being in `next_state` after n steps or, where `next_state` is null, the expected
    amount accumulated over those steps.
    """
    transitions = matrix.where(all_not_null("next_state")).toDF(
        "state", "via", "chance"
    )
    # Repartition across all cores, since the multiplication costs far more than its input size suggests.
    repartitioned = transitions.repartition(
        matrix.sparkSession.sparkContext.defaultParallelism, "state"
    )
    joined = lookup(
        repartitioned, matrix.withColumnRenamed("state", "via"), "via", "inner"
    )
    products = joined.select("state", "next_state", F.col("chance") * F.col("weight"))
    terms = matrix.where(~all_not_null("next_state")).union(products)
    return terms.groupBy("state", "next_state").agg(F.sum("weight").alias("weight"))
