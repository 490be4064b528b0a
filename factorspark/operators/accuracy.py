"""Marginals to a wanted accuracy: every linked group is sampled until it has settled.

After 8, 16, 32, ... sweeps the later half is looked at.  The chains are
independent, so the spread of their means gives the sampling error, however
slowly each of them moves; comparing it with the spread inside the chains tells
whether they have left their starting points.  A group is done once both are
small for all of its variables, and the others go on.

A group that fits a task is sampled there, beside others, without a Spark job
for each round.  Larger groups share the rounds of :mod:`factorspark.operators.packed`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.operators.clauses import open_clauses
from factorspark.operators.exact import unknown_components
from factorspark.operators.packed import PackedRun, _rows, _starts, hashed_uniform, packed, whole_runs
from factorspark.session import new_run_dir, once, shuffle_partitions

#: Sweeps before the first look.
FIRST_LOOK = 8
#: Chains have mixed if all draws spread at most so many times as much as those of one chain.
MIXED = 1.1
#: Literals met in a sweep, for groups that are sampled in one task.
TASK_TERMS = 20_000
#: Variables redrawn at once in a task.
AT_ONCE = 512
FOUND = "variable_id bigint, probability double, standard_error double, sweeps bigint, worlds bigint"
LOOKED = "variable_id bigint, probability double, standard_error double, settled boolean"

# The functions below run on executors, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chain_errors(ones: np.ndarray, sweeps: int, accuracy: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability, standard error and whether both tests pass, for each row of ``ones``.

    ``ones`` says in how many of the ``sweeps`` each chain (column) was 1.
    """
    mean = ones / sweeps
    between = mean.var(axis=1, ddof=1)
    within = (mean * (1 - mean)).mean(axis=1) * sweeps / (sweeps - 1)
    error = np.sqrt(between / ones.shape[1])
    mixed = (1 - 1 / sweeps) * within + between <= MIXED**2 * within
    return mean.mean(axis=1), error, mixed & (error <= accuracy)


def _words(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(_rows(packed(values))).view(np.uint64)


def _bits(words: np.ndarray, chains: int) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=1, count=chains, bitorder="little")


class GroupSampler:
    """Some whole groups in a task's memory; ``terms`` has the rows of :func:`group_terms`, sorted."""

    def __init__(self, terms: pa.RecordBatch, seed: int, chains: int):
        self.seed, self.chains = seed, chains
        first = _starts(terms, ("component_id", "variable_id"))
        self.ids = np.asarray(terms.column("variable_id"))[first]
        self.ends = np.append(first, terms.num_rows)
        groups = np.asarray(terms.column("component_id"))[first]
        self.group_starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        self.clause, self.weight = (np.asarray(terms.column(c)) for c in ("clause_id", "weight"))
        self.positive = np.asarray(terms.column("positive").to_numpy(zero_copy_only=False), dtype=bool)[:, None]
        by_id = np.argsort(self.ids)
        other = terms.column("other").fill_null(0).to_numpy()
        place = by_id[np.searchsorted(self.ids, other, sorter=by_id).clip(max=len(by_id) - 1)]
        # The last row of words stands for "no other literal".
        self.other = np.where(terms.column("other").is_null().to_numpy(zero_copy_only=False), len(self.ids), place)
        self.words = np.vstack([_words(hashed_uniform(seed, 0, self.ids, chains) >= 0.5), _words(np.ones((1, chains)))])
        self.color = self._colors()

    def _colors(self) -> np.ndarray:
        """The least colour that no variable of a common clause has, in order of ids."""
        color = [-1] * (len(self.ids) + 1)
        for v, (a, b) in enumerate(zip(self.ends, self.ends[1:])):
            taken, free = {color[o] for o in self.other[a:b].tolist()}, 0
            while free in taken:
                free += 1
            color[v] = free
        return np.array(color[:-1])

    def rounds(self, left: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """What to redraw together, colour by colour: variables, their terms, and where clauses and variables start."""
        found = []
        for color in np.unique(self.color[left]):
            own = np.flatnonzero(left & (self.color == color))
            for i in range(0, len(own), AT_ONCE):
                part = own[i : i + AT_ONCE]
                sizes = self.ends[part + 1] - self.ends[part]
                begins = np.cumsum(sizes) - sizes
                rows = np.arange(sizes.sum()) + np.repeat(self.ends[part] - begins, sizes)
                new = np.append(True, self.clause[rows][1:] != self.clause[rows][:-1])
                new[begins] = True
                clauses = np.flatnonzero(new)
                found.append((part, rows, clauses, np.searchsorted(clauses, begins)))
        return found

    def redraw(self, sweep: int, part: np.ndarray, rows: np.ndarray, clauses: np.ndarray, variables: np.ndarray) -> None:
        words = self.words[self.other[rows]]
        false = np.bitwise_and.reduceat(np.where(self.positive[rows], ~words, words), clauses, axis=0)
        delta = np.add.reduceat(_bits(false, self.chains) * self.weight[rows[clauses], None], variables, axis=0)
        with np.errstate(over="ignore"):
            ones = hashed_uniform(self.seed, sweep, self.ids[part], self.chains) > 1 / (1 + np.exp(delta))
        self.words[part] = _words(ones)

    def settle(self, accuracy: float, longest: int) -> Iterator[pa.RecordBatch]:
        """Sample until all groups have settled; gives each group's rows when it has."""
        left, done, last = np.ones(len(self.ids), dtype=bool), 0, FIRST_LOOK
        sizes = np.diff(np.append(self.group_starts, len(self.ids)))
        while left.any():
            rounds, at = self.rounds(left), np.flatnonzero(left)
            ones = np.zeros((len(at), self.chains), dtype=np.int32)
            for sweep in range(done + 1, last + 1):
                for part in rounds:
                    self.redraw(sweep, *part)
                if sweep > last // 2:
                    ones += _bits(self.words[at], self.chains)
            kept = last - last // 2
            probability, error, good = np.zeros(len(left)), np.zeros(len(left)), np.ones(len(left), dtype=bool)
            for i in range(0, len(at), AT_ONCE):
                some = at[i : i + AT_ONCE]
                probability[some], error[some], good[some] = chain_errors(ones[i : i + AT_ONCE], kept, accuracy)
            settled = np.repeat(np.logical_and.reduceat(good, self.group_starts), sizes) | (2 * last > longest)
            out = np.flatnonzero(left & settled)
            yield pa.record_batch({
                "variable_id": self.ids[out], "probability": probability[out], "standard_error": error[out],
                "sweeps": np.full(len(out), last), "worlds": np.full(len(out), kept * self.chains),
            })
            left &= ~settled
            done, last = last, 2 * last


def group_terms(clauses: DataFrame, groups: DataFrame) -> DataFrame:
    """For every literal of a clause its other literals; each variable also has a row that weighs nothing."""
    own = clauses.select("component_id", "clause_id", "weight", "literals", F.explode("literals").alias("own"))
    others = F.filter("literals", lambda x: x["variable_id"] != F.col("own.variable_id"))
    terms = own.select(
        "component_id", F.col("own.variable_id").alias("variable_id"), "clause_id",
        F.when(F.col("own.positive"), F.col("weight")).otherwise(-F.col("weight")).alias("weight"),
        F.explode_outer(others).alias("other"),
    ).select(
        "component_id", "variable_id", "clause_id", "weight",
        F.col("other.variable_id").alias("other"), F.coalesce("other.positive", F.lit(False)).alias("positive"),
    )
    return terms.unionByName(groups.select(
        "component_id", "variable_id", F.lit(0).cast("bigint").alias("clause_id"), F.lit(0.0).alias("weight"),
        F.lit(None).cast("bigint").alias("other"), F.lit(False).alias("positive"),
    ))


def _settle_in_rounds(clauses: DataFrame, groups: DataFrame, accuracy: float, seed: int, chains: int, longest: int,
                      run_dir: str) -> list[DataFrame]:
    """The rows of groups that are too large for a task, a table for each look."""
    spark = groups.sparkSession
    unknown = groups.select("variable_id", F.lit(None).cast("double").alias("known"))
    run = PackedRun(clauses.select("clause_id", "weight", "literals"), unknown, seed, chains, run_dir)
    found, last = [], FIRST_LOOK
    while run.rounds:
        run.sample(last, start=last // 2 + 1 if found else 0)
        kept = last - last // 2

        def looked(batches: Iterator[pa.RecordBatch], kept: int = kept) -> Iterator[pa.RecordBatch]:
            for batch in whole_runs(batches, ("variable_id",)):
                starts = _starts(batch, ("variable_id",))
                ones = np.add.reduceat(_bits(_rows(batch.column("bits")), chains), starts, axis=0, dtype=np.int32)
                probability, error, good = chain_errors(ones, kept, accuracy)
                yield pa.record_batch({
                    "variable_id": np.asarray(batch.column("variable_id"))[starts], "probability": probability,
                    "standard_error": error, "settled": good,
                })

        state = run.state(list(range(last // 2 + 1, last + 1))).select("variable_id", "bits")
        look = once(
            lambda: state.repartition("variable_id").sortWithinPartitions("variable_id").mapInArrow(looked, LOOKED)
            .join(groups, "variable_id"), spark, f"{run_dir}/look={last}",
        )
        moving = look.where(~F.col("settled") & F.lit(2 * last <= longest)).select("component_id").distinct()
        found.append(look.join(moving, "component_id", "left_anti").select(
            "variable_id", "probability", "standard_error",
            F.lit(last).cast("bigint").alias("sweeps"), F.lit(kept * chains).cast("bigint").alias("worlds"),
        ))
        run.narrow(look.join(moving, "component_id", "left_semi").select("variable_id"), f"{run_dir}/after={last}")
        last *= 2
    return found


def marginals_to_accuracy(
    edges: DataFrame,
    variables: DataFrame,
    accuracy: float = 0.01,
    seed: int = 42,
    chains: int = 512,
    longest: int = 2**14,
    task_terms: int = TASK_TERMS,
    run_dir: str | None = None,
) -> DataFrame:
    """Marginal probability of every variable, with a standard error of at most ``accuracy``.

    Returns variable_id, probability, standard_error, sweeps (the last one drawn for
    its group) and worlds (those retained, over all chains).  Evidence has its value
    and zeros.  A group that hasn't settled after ``longest`` sweeps, rounded down to a
    look, stops there and shows the larger error that it has.  Results depend on the
    seed only, and a stopped run goes on from what ``run_dir`` holds.
    """
    if accuracy <= 0 or chains < 2 or longest < FIRST_LOOK:
        raise ValueError(f"accuracy has to be above 0, chains at least 2 and longest at least {FIRST_LOOK}")
    spark = edges.sparkSession
    run_dir = (run_dir or new_run_dir(spark, "accuracy")).rstrip("/")
    groups = once(
        lambda: unknown_components(edges, variables, f"{run_dir}/components").select("component_id", "variable_id"),
        spark, f"{run_dir}/groups",
    )
    clauses = once(
        lambda: open_clauses(edges).withColumn("variable_id", F.col("literals")[0]["variable_id"])
        .join(groups, "variable_id").drop("variable_id"), spark, f"{run_dir}/group_clauses",
    )
    terms = clauses.select("component_id", (F.size("literals") * F.size("literals")).cast("bigint").alias("terms"))
    sizes = terms.unionByName(groups.select("component_id", F.lit(1).cast("bigint").alias("terms")))
    large = once(
        lambda: sizes.groupBy("component_id").agg(F.sum("terms").alias("terms")).where(F.col("terms") > task_terms)
        .select("component_id"), spark, f"{run_dir}/large",
    )

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, ("component_id",)):
            yield from GroupSampler(batch, seed, chains).settle(accuracy, longest)

    small = group_terms(*[t.join(large, "component_id", "left_anti") for t in (clauses, groups)])
    found = (
        small.repartition(shuffle_partitions(spark), "component_id")
        .sortWithinPartitions("component_id", "variable_id", "clause_id", "other").mapInArrow(settled, FOUND)
    )
    if not large.isEmpty():
        parts = [t.join(large, "component_id", "left_semi") for t in (clauses, groups)]
        for rows in _settle_in_rounds(*parts, accuracy, seed, chains, longest, f"{run_dir}/sampling"):
            found = found.unionByName(rows)
    none = F.lit(0).cast("bigint")
    known = variables.where("is_evidence").select(
        "variable_id", (F.col("initial_value") == 1.0).cast("double").alias("probability"),
        F.lit(0.0).alias("standard_error"), none.alias("sweeps"), none.alias("worlds"),
    )
    return once(lambda: found.unionByName(known), spark, f"{run_dir}/marginals")
