"""Factor truth functions expressed over argument counts.

A factor's value depends only on how many of its arguments are true, how
many of its body arguments (all but the last) are true and whether its last
argument (the head) is true.  Writing the functions over these counts keeps
evaluation a plain aggregate plus arithmetic: no array lambdas and no
Python, so the sweep stays inside whole-stage code generation.

Function codes: 0 imply (body implies head; one argument is its own truth),
1 or, 2 and, 3 equal (all truths agree), 4 not (one argument, true when it
is false).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMPLY, OR, AND, EQUAL, NOT = 0, 1, 2, 3, 4
KNOWN_FUNCTIONS = (IMPLY, OR, AND, EQUAL, NOT)


def argument_truth(value: Column, positive: Column) -> Column:
    """An argument is true when (value == 1) equals its polarity flag.

    A missing value counts as 0.
    """
    is_one = F.coalesce(value == F.lit(1.0), F.lit(False))
    return is_one == positive


def factor_value(func: Column, n: Column, true_all: Column, true_body: Column, head: Column) -> Column:
    """0/1 value of a factor under the log-linear model's functions.

    ``n`` arguments, ``true_all`` of them true, ``true_body`` true among the
    first ``n - 1`` and ``head`` the truth of the last one.
    """
    imply = ~((true_body == n - 1) & ~head)
    value = (
        F.when(func == IMPLY, imply)
        .when(func == OR, true_all > 0)
        .when(func == AND, true_all == n)
        .when(func == EQUAL, (true_all == n) | (true_all == 0))
        .when(func == NOT, true_all == 0)
    )
    return value.cast("int")


def compat_implication(a: Column, b: Column) -> Column:
    """``a -> b`` as 0/1: the only function the original sampler wires in."""
    return (~(a & ~b)).cast("int")
