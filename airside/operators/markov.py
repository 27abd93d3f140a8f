"""Compute the expected cost to absorption in an absorbing Markov chain.

The linear system is stored as a DataFrame. A state's expected cost is the sum, over its rows, of
``weight`` times the expected cost of ``term``; a null ``term`` marks the constant term. The system
is solved by state elimination in rounds. Cycles are eliminated algebraically rather than traversed,
so the result is exact however often a path loops.
"""

from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from airside.functions.columns import zero_if_null, all_not_null
from airside.operators.joins import skew_safe_join
from airside.sources.scratch import materialize

# Target number of states per block. One task eliminates each block as a dense matrix.
STATES_PER_BLOCK = 256


def compute_expected_remaining_cost(
    transitions: DataFrame, block_size: int = STATES_PER_BLOCK
) -> DataFrame:
    """Return ``(state, expected)``, each state's expected remaining cost, from observed transitions.

    ``transitions`` has one row per ``state`` and ``next_state`` (null on absorption), with the
    transition count ``times`` and the total ``cost``. For every state, the result satisfies::

        visits * expected = sum(cost) + sum(times * expected of next_state)

    Each round hash-partitions the remaining states into blocks. It eliminates at least one whole
    block and, if the chain is sparse, a constant fraction of all states.
    """
    equations = materialize(_build_equations(transitions))
    solved_rounds = []
    for seed in count():
        num_states = equations.filter(isnull("term")).count()
        if not num_states:
            break
        chosen = _find_independent_blocks(
            equations, ceil(num_states / block_size), seed
        )
        solved_rounds.append(materialize(_solve_blocks(equations, materialize(chosen))))
        remaining = equations.join(
            solved_rounds[-1].filter(isnull("term")), "state", "left_anti"
        )
        equations = materialize(_substitute_solved_states(remaining, solved_rounds[-1]))

    solution = solved_rounds.pop() if solved_rounds else equations
    for solved in reversed(solved_rounds):
        solution = materialize(
            solution.union(_substitute_solved_states(solved, solution))
        )
    return solution.select("state", col("weight").alias("expected"))


def _build_equations(transitions: DataFrame) -> DataFrame:
    totals = transitions.groupBy("state").agg(
        F.sum("times").alias("visits"), F.sum("cost").alias("sum")
    )
    state_terms = skew_safe_join(
        transitions.filter(all_not_null("next_state")), totals, ["state"], "inner"
    ).selectExpr("state", "next_state AS term", "times / visits AS weight")
    constant_terms = totals.select(
        "state", (zero_if_null("sum") / col("visits")).alias("weight")
    )
    return state_terms.unionByName(constant_terms, allowMissingColumns=True)


def _find_independent_blocks(
    equations: DataFrame, num_blocks: int, seed: int
) -> DataFrame:
    """Hash states into blocks and return those with no neighbour in a lower-numbered ``block``.

    No transition connects returned states in different blocks.
    """

    def assign_block(state_col: str) -> Column:
        return when(
            all_not_null(state_col),
            pmod(xxhash64(lit(seed), state_col), lit(num_blocks)),
        )

    min_block = least(assign_block("state"), assign_block("term"))
    return (
        equations.select(
            explode(array("state", "term")).alias("state"), min_block.alias("lower")
        )
        .groupBy("state")
        .agg(F.min("lower").alias("block"))
        .filter(col("block") == assign_block("state"))
    )


def _solve_blocks(equations: DataFrame, chosen: DataFrame) -> DataFrame:
    """Solve the equations of the ``chosen`` states in terms of the remaining states only."""

    def compute_fundamental_matrix(block: pa.Table) -> pa.Table:
        """Return the expected visits from each state to each ``via`` before leaving the block."""
        states = block["state"].unique().sort()
        transitions = block.drop_null()
        indices = tuple(
            pc.index_in(transitions[name], states).to_numpy()
            for name in ("state", "term")
        )
        visits = np.zeros((len(states), len(states)))
        visits[indices] = transitions["weight"].to_numpy()
        # Each intermediate state only adds non-negative terms, so unreachable pairs stay exactly 0.
        for via in range(len(states)):
            visits += np.outer(visits[:, via], visits[via]) / (1 - visits[via, via])
        visits += np.eye(len(states))
        source, via = np.nonzero(visits)
        columns = [states.take(source), states.take(via), visits[source, via]]
        return pa.table(columns, ["state", "via", "visits"])

    chosen_terms = chosen.select(
        col("state").alias("term"), lit(True).alias("is_inner")
    )
    block_equations = skew_safe_join(
        equations.join(chosen, "state"), chosen_terms, ["term"]
    )
    schema = equations.toDF("state", "via", "visits").schema
    internal_terms = block_equations.filter(isnull("term") | col("is_inner"))
    external_terms = block_equations.filter(isnull("is_inner")).withColumnRenamed(
        "state", "via"
    )
    return (
        internal_terms.groupBy("block")
        .applyInArrow(compute_fundamental_matrix, schema)
        .join(external_terms, "via")
        .groupBy("state", "term")
        .agg(F.sum(col("visits") * col("weight")).alias("weight"))
    )


def _substitute_solved_states(equations: DataFrame, solved: DataFrame) -> DataFrame:
    """Replace each term that refers to a solved state with that state's own terms."""
    expanded = skew_safe_join(
        equations, solved.toDF("term", "new_term", "factor"), ["term"]
    )
    term = when(isnull("factor"), col("term")).otherwise(col("new_term"))
    weight = col("weight") * coalesce("factor", lit(1.0))
    return expanded.groupBy("state", term.alias("term")).agg(
        F.sum(weight).alias("weight")
    )
