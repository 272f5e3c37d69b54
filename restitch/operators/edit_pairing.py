"""Match keyless deletes and inserts into likely updates using probabilistic record linkage.

Without a key, an update appears as a delete and an insert. Keyed changes serve as training data to estimate
how often each column changes and how much two versions of the same row can differ.

Blocking avoids an all-pairs comparison. Each row gets a few *signatures* (blocking keys): hashes of column
subsets that an update is unlikely to change. A signature yields a candidate pair if exactly one deleted and one
inserted row share it. A signature shared by more rows yields no pair; such rows are reported as ambiguous.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions.comparison import RowEquality
from restitch.operators.changes import CHANGED_ROW
from restitch.operators.skew import with_group_aggregates
from restitch.plans.spec import TableSpec
from restitch.storage.workspace import materialize

# An update preserves each signature with probability >= SIGNATURE_SURVIVAL, so about 1 in 3,500 changes all 16.
SIGNATURE_COUNT = 16
SIGNATURE_SURVIVAL = 0.4


@dataclass(frozen=True)
class EditModel:
    """Logistic model of whether a delete/insert pair in a table is an update.

    ``change_rates`` holds the fraction of updates that change each non-key column. The *cost* of a pair is
    the total surprisal, in nats, of its differing columns, and the log odds that it is an update are
    ``intercept + slope * cost``.
    """

    change_rates: tuple[float, ...]
    intercept: float
    slope: float


def fit_edit_model(keyed_changes: DataFrame, table: TableSpec) -> EditModel:
    """Fit a model on changes whose key is known.

    Candidate pairs are generated without the key, which then provides the ground-truth labels. The negative
    examples are therefore the false matches that blocking actually produces rather than random rows.
    """
    equality = RowEquality(keyed_changes.select("after.*"), table.json_columns)
    unpivoted = keyed_changes.selectExpr(
        "stack(2, false, before, true, after) AS (is_new, row)"
    ).filter("row IS NOT NULL")
    hashed = unpivoted.selectExpr(
        "is_new",
        f"{equality.fingerprint('row', table.keys)} AS id",
        f"{_column_fingerprints_expr(equality, table)} AS cells",
    )
    training_rows = materialize(
        hashed.groupBy("is_new", "id").agg(F.expr("min(cells) AS cells")), "known-edits"
    )

    change_rates = _estimate_change_rates(training_rows, len(table.value_names))
    cost_bins = (
        _find_candidate_pairs(training_rows, change_rates)
        # Exclude pairs that differ only in their key: they would cancel out in a keyless diff.
        .filter("cost > 0")
        .groupBy(F.expr("CAST(cost AS INT) + 0.5D AS cost"))
        .agg(
            F.expr("count_if(old_id = new_id) AS correct"),
            F.expr("count(*) AS proposed"),
        )
    )
    # Safe to collect: there is one row per unit-width cost bin, and cost is bounded by the number of columns.
    return EditModel(
        change_rates,
        *_fit_logistic_regression(
            np.array(sorted(cost_bins.collect()), dtype=float).reshape(-1, 3)
        ),
    )


def pair_edits(
    keyless_changes: DataFrame, table: TableSpec, model: EditModel
) -> DataFrame:
    """Assign a match ``outcome`` to all ``copies`` of every delete (``before``) and insert (``after``).

    A delete and an insert are ``paired`` if their match probability exceeds 0.5 and neither has a lower-cost candidate.
    Any other row stays one-sided: ``ambiguous`` if it shares a signature with rows on the other side, and ``unmatched``
    otherwise. ``candidates`` counts those rows for its most selective shared signature, without enumerating them.
    """
    equality = RowEquality(keyless_changes.select("after.*"), table.json_columns)
    distinct_rows = materialize(
        keyless_changes.selectExpr("op = 'c' AS is_new", f"{CHANGED_ROW} AS row")
        .selectExpr("*", f"{_column_fingerprints_expr(equality, table)} AS cells")
        .groupBy("is_new", "cells")
        .agg(F.expr("first(row) AS row"), F.expr("count(*) AS copies"))
        .selectExpr("*", "xxhash64(cells) AS id"),
        "unpaired-rows",
    )
    # A row has at most one candidate per signature, so these window partitions are tiny.
    best_matches = (
        _find_candidate_pairs(distinct_rows, model.change_rates)
        .selectExpr(
            "*",
            f"1 / (1 + exp(-({model.intercept!r}D + {model.slope!r}D * cost))) AS probability",
            "row_number() OVER (PARTITION BY new_id ORDER BY cost, old_id) AS new_choice",
            "row_number() OVER (PARTITION BY old_id ORDER BY cost, new_id) AS old_choice",
        )
        .filter("probability > 0.5 AND old_choice = 1 AND new_choice = 1")
    )
    best_matches = materialize(
        best_matches.selectExpr("*", "least(old.copies, new.copies) AS paired"),
        "paired-rows",
    )
    pairs = best_matches.selectExpr(
        "'paired' AS outcome",
        "old.row AS before",
        "new.row AS after",
        "probability",
        "1L AS candidates",
        "paired AS copies",
    )
    return pairs.union(
        _get_unpaired_rows(distinct_rows, best_matches, model.change_rates)
    )


def _get_unpaired_rows(
    df: DataFrame, pairs: DataFrame, change_rates: Sequence[float]
) -> DataFrame:
    shared_signatures = with_group_aggregates(
        _explode_signatures(df, change_rates),
        "signature",
        "id",
        having="old_rows > 0 AND new_rows > 0",
        old_rows=F.expr("count_if(NOT is_new)"),
        new_rows=F.count_if("is_new"),
    )
    candidate_counts = shared_signatures.groupBy("is_new", "id").agg(
        F.expr("min(IF(is_new, old_rows, new_rows)) AS candidates")
    )
    paired_counts = pairs.selectExpr(
        "stack(2, false, old_id, true, new_id) AS (is_new, id)", "paired"
    )
    joined = df.join(paired_counts, ["is_new", "id"], "left").join(
        candidate_counts, ["is_new", "id"], "left"
    )
    return joined.selectExpr(
        "IF(candidates IS NULL, 'unmatched', 'ambiguous')",
        "IF(is_new, NULL, row)",
        "IF(is_new, row, NULL)",
        "NULL",
        "coalesce(candidates, 0)",
        "copies - coalesce(paired, 0) AS copies",
    ).filter("copies > 0")


def _column_fingerprints_expr(equality: RowEquality, table: TableSpec) -> str:
    return f"array({', '.join(equality.fingerprint('row', [name]) for name in table.value_names)})"


def _select_side(df: DataFrame, side: str) -> DataFrame:
    return df.filter(f"is_new = {side == 'new'}").selectExpr(
        f"id AS {side}_id", f"struct(*) AS {side}"
    )


def _estimate_change_rates(df: DataFrame, num_columns: int) -> tuple[float, ...]:
    """Estimate the smoothed fraction of updates that change each column. Index -1 holds the total update count."""
    changed_indices = f"filter(sequence(0, {num_columns - 1}), place -> old.cells[place] <> new.cells[place])"
    counts = dict(
        _select_side(df, "old")
        .join(_select_side(df, "new"), F.expr("old_id = new_id"))
        .selectExpr(f"explode(array_append({changed_indices}, -1)) AS place")
        .groupBy("place")
        .count()
        .collect()
    )
    return tuple(
        (counts.get(i, 0) + 0.5) / (counts.get(-1, 0) + 1) for i in range(num_columns)
    )


def _choose_signature_columns(change_rates: Sequence[float]) -> list[list[int]]:
    """Choose deterministic pseudo-random column subsets, each as large as `SIGNATURE_SURVIVAL` allows."""
    rng = random.Random(0)
    subsets = []
    for _ in range(SIGNATURE_COUNT):
        subset, survival_prob = [], 1.0
        for i in rng.sample(range(len(change_rates)), len(change_rates)):
            if survival_prob * (1 - change_rates[i]) >= SIGNATURE_SURVIVAL:
                subset.append(i)
                survival_prob *= 1 - change_rates[i]
        subsets.append(subset)
    return subsets


def _explode_signatures(df: DataFrame, change_rates: Sequence[float]) -> DataFrame:
    subsets = (
        f"from_json('{_choose_signature_columns(change_rates)}', 'ARRAY<ARRAY<INT>>')"
    )
    signatures = f"transform({subsets}, (subset, number) -> xxhash64(number, transform(subset, place -> cells[place])))"
    return df.selectExpr("is_new", "id", f"explode({signatures}) AS signature")


def _find_candidate_pairs(df: DataFrame, change_rates: Sequence[float]) -> DataFrame:
    """Return pairs and their ``cost`` from signatures shared by exactly one ``old`` and one ``new`` row."""
    pairs = (
        _explode_signatures(df, change_rates)
        .groupBy("signature")
        .agg(
            F.expr("count(*) = 2 AND count_if(is_new) = 1 AS is_pair"),
            F.expr("max(IF(is_new, NULL, id)) AS old_id"),
            F.expr("max(IF(is_new, id, NULL)) AS new_id"),
        )
        .filter("is_pair")
        .select("old_id", "new_id")
        .distinct()
    )
    surprisals = ", ".join(f"{-math.log(rate)!r}D" for rate in change_rates)
    column_costs = f"transform(array({surprisals}), (nats, place) -> IF(old.cells[place] = new.cells[place], 0D, nats))"
    return (
        pairs.join(_select_side(df, "old"), "old_id")
        .join(_select_side(df, "new"), "new_id")
        .selectExpr(
            "*", f"aggregate({column_costs}, 0D, (total, nats) -> total + nats) AS cost"
        )
    )


def _fit_logistic_regression(cost_bins: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to (cost, match count, candidate count) rows using Newton's method.

    A small L2 penalty keeps the weights finite under perfect separation and gives even odds when there is no data.
    Match probability must not increase with cost, so a positive slope falls back to an intercept-only model.
    """
    cost, match_counts, candidate_counts = cost_bins.T
    features = np.column_stack([np.ones_like(cost), cost])
    l2_penalty = 0.1
    weights = np.zeros(2)
    for _ in range(50):
        probs = 0.5 * (1 + np.tanh(features @ weights / 2))
        gradient = (
            features.T @ (match_counts - candidate_counts * probs)
            - l2_penalty * weights
        )
        hessian = (
            features.T * (candidate_counts * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(2)
        weights += np.linalg.solve(hessian, gradient)
    if weights[1] > 0:
        return (
            math.log(
                (match_counts.sum() + 1) / ((candidate_counts - match_counts).sum() + 1)
            ),
            0.0,
        )
    return float(weights[0]), float(weights[1])
