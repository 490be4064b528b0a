"""Made-up factor graphs small enough for brute force, and the plain formulas to check them with."""

from __future__ import annotations

import itertools
import math
import random

from factorspark.operators.graph import EDGE_COLUMNS

VARIABLES = "variable_id long, is_evidence boolean, initial_value double, data_type short, cardinality long"
EDGES = (
    "factor_id long, position int, variable_id long, positive boolean, weight_id long, weight double, func short,"
    " arity int, edge_count long, is_evidence boolean, initial_value double"
)


def truth(value: float, positive: bool) -> bool:
    return (value == 1) == positive


def factor_value(func: int, args: list[tuple[int, bool]], world: dict[int, float]) -> int:
    """The log-linear model's factor functions, as their definitions say."""
    truths = [truth(world[v], positive) for v, positive in args]
    if func == 0:
        return int(truths[-1] or not all(truths[:-1]) if len(truths) > 1 else truths[0])
    if func == 3:
        return int(len(set(truths)) == 1)
    return int({1: any(truths), 2: all(truths), 4: not truths[0]}[func])


class SmallGraph:
    """``variables``: id -> (is_evidence, value); ``factors``: id -> (weight_id, weight, func, args)."""

    def __init__(self, variables: dict, factors: dict):
        self.variables, self.factors = variables, factors

    def tables(self, spark):
        """The clean graph's (edges, variables)."""
        rows = [
            dict(factor_id=f, position=i, variable_id=v, positive=positive, weight_id=weight_id, weight=weight, func=func,
                 arity=len(args), edge_count=len(args), is_evidence=self.variables[v][0], initial_value=self.variables[v][1])
            for f, (weight_id, weight, func, args) in self.factors.items() for i, (v, positive) in enumerate(args)
        ]
        edges = spark.createDataFrame([tuple(r[c] for c in EDGE_COLUMNS) for r in rows], EDGES)
        variables = spark.createDataFrame([(v, known, value, 0, 2) for v, (known, value) in self.variables.items()], VARIABLES)
        return edges.repartition(3), variables.repartition(2)

    def energy(self, world: dict[int, float]) -> float:
        return sum(weight * factor_value(func, args, world) for _, weight, func, args in self.factors.values())

    def worlds(self):
        """Every world that agrees with the evidence."""
        unknown = [v for v, (known, _) in self.variables.items() if not known]
        for values in itertools.product((0.0, 1.0), repeat=len(unknown)):
            yield {v: value for v, (_, value) in self.variables.items()} | dict(zip(unknown, values))

    def marginals(self) -> dict[int, float]:
        total, ones = 0.0, dict.fromkeys(self.variables, 0.0)
        for world in self.worlds():
            mass = math.exp(self.energy(world))
            total += mass
            for v, value in world.items():
                ones[v] += mass * value
        return {v: x / total for v, x in ones.items()}


def random_graph(seed: int, unknown: int = 10, factors: int = 25, longest: int = 5) -> SmallGraph:
    """All five functions, evidence, repeated variables and repeated factors."""
    draw = random.Random(seed)
    variables = {i: (i >= unknown, float(draw.random() < 0.5)) for i in range(unknown + 4)}
    found = {}
    for f in range(10, 10 + factors):
        func = draw.randrange(5)
        n = 1 if func == 4 else draw.randint(1, longest)
        args = [(draw.randrange(unknown + 4), draw.random() < 0.7) for _ in range(n)]
        weight_id = draw.randrange(6)
        found[f] = (weight_id, weight_id / 2 - 1.25, func, args)
    found[10 + factors] = found[10]
    return SmallGraph(variables, found)
