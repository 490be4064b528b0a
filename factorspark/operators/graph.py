"""Building the factor graph: numbering, parsing, cleaning and edge tables.

The raw tables are dirty: repeated and conflicting ids, nulls, unknown
references, malformed argument text.  ``load_factor_graph`` turns them into
a clean graph (weights, variables, factors, edges) and a quarantine that
lists every rejected line with its reason.  The smaller operators here are
the steps it is made of, plus the graph's co-clustered views.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.functions.arguments import parse_argument_text
from factorspark.functions.logic import NOT
from factorspark.operators.joins import find_hot_keys, join_split_hot
from factorspark.operators.ordinal import with_global_ordinal
from factorspark.session import once

FIRST_FACTOR_ID = 10
FACTOR_SORT_KEY = ("weight_id", "func", "predicate", "edge_count", "args")
FACTOR_STRUCT_FIELDS = ("factor_id", "func", "weight", "weight_id", "args")


# --------------------------------------------------------------------------
# Factor lines
# --------------------------------------------------------------------------

def assign_factor_ids(lines: DataFrame, start: int = FIRST_FACTOR_ID, derive=None, path: str | None = None) -> DataFrame:
    """Number every line from ``start`` in (weight_id, func, predicate, edge_count, args) order.

    Nulls sort first and text compares by code point, so ids depend only on
    the lines, never on file order or partitioning.  Repeated lines stay
    separate factors with consecutive ids.  ``derive`` and ``path`` are as in ``with_global_ordinal``.
    """
    order = [F.col(c).asc_nulls_first() for c in FACTOR_SORT_KEY]
    return with_global_ordinal(lines, order, "factor_id", start=start, derive=derive, path=path)


def parse_factor_arguments(lines: DataFrame, text_col: str = "args") -> DataFrame:
    """Replace the argument text with parsed pairs and add ``arity`` and ``reason``.

    ``args`` becomes ``array<struct<variable_id, positive>>`` (NULL when the
    text is malformed), ``args_text`` keeps the stored text, and ``reason``
    names the first parse failure or is NULL.
    """
    return (
        lines.withColumn("args_text", F.col(text_col))
        .withColumn("_parsed", parse_argument_text(F.col("args_text")))
        .withColumn("reason", F.col("_parsed.reason"))
        .withColumn("args", F.col("_parsed.args"))
        .withColumn("arity", F.when(F.col("reason").isNull(), F.size("args")))
        .drop("_parsed")
    )


def number_and_parse(lines: DataFrame, start: int = FIRST_FACTOR_ID, path: str | None = None) -> DataFrame:
    """Ids and parsed arguments for every factor line, each text parsed once."""
    return assign_factor_ids(lines, start, derive=parse_factor_arguments, path=path)


def read_factors(parsed: DataFrame) -> DataFrame:
    """Lines whose arguments parse, as typed factors."""
    return parsed.where(F.col("reason").isNull()).select(
        "factor_id", "weight_id", "func", "edge_count", "args"
    )


def malformed_factor_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine report: lines whose argument text cannot be parsed."""
    return parsed.where(F.col("reason").isNotNull()).select("factor_id", "args_text", "reason")


def explode_arguments(factors: DataFrame, keep: tuple[str, ...] = ("factor_id", "weight_id", "func")) -> DataFrame:
    """One row per (factor, argument position): the incidence table."""
    return factors.select(
        *keep, F.posexplode("args").alias("position", "arg")
    ).select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("arg.variable_id").alias("variable_id"),
        F.col("arg.positive").alias("positive"),
    )


def factors_touching(factors: DataFrame, variable_ids: DataFrame) -> DataFrame:
    """Factors with at least one argument in ``variable_ids`` (column ``variable_id``), once each."""
    ids = variable_ids.select("variable_id").distinct()
    hits = (
        explode_arguments(factors, keep=("factor_id",))
        .join(ids, "variable_id", "left_semi")
        .select("factor_id")
        .distinct()
    )
    return factors.join(hits, "factor_id", "left_semi")


# --------------------------------------------------------------------------
# Joins of the original loader
# --------------------------------------------------------------------------

def attach_weights(factors: DataFrame, weights: DataFrame, hot_weight_ids: list | None = None) -> DataFrame:
    """Each factor with the value of every weight line of its weight id.

    Factors whose weight id is on no line drop out; a weight id on ``k``
    lines gives ``k`` rows.  Hub rules are served by a broadcast slice.
    """
    w = weights.select("weight_id", "weight")
    return join_split_hot(factors, w, "weight_id", "inner", hot_weight_ids).select(*factors.columns, "weight")


def build_edges(weighted_factors: DataFrame, variables: DataFrame, hot_variable_ids: list | None = None) -> DataFrame:
    """One edge per (factor row, argument, matching variable line).

    Arguments naming no variable line drop out while the factor's other
    edges stay; a repeated argument gives one edge per slot.
    """
    slots = weighted_factors.select(
        "factor_id", "func", "weight", "weight_id", F.posexplode("args").alias("position", "arg")
    ).select(
        "factor_id",
        "func",
        "weight",
        "weight_id",
        F.col("position").cast("int").alias("position"),
        F.col("arg.variable_id").alias("variable_id"),
        F.col("arg.positive").alias("positive"),
    )
    v = variables.select("variable_id", "is_evidence", "initial_value")
    return join_split_hot(slots, v, "variable_id", "inner", hot_variable_ids).select(
        "variable_id",
        "is_evidence",
        "initial_value",
        "factor_id",
        "func",
        "weight",
        "weight_id",
        "position",
        "positive",
    )


def apply_weights(factors: DataFrame, new_weights: DataFrame) -> DataFrame:
    """Replace each factor's weight with its weight id's new value, when there is one."""
    nw = new_weights.select("weight_id", F.col("weight").alias("_new_weight"))
    return (
        factors.join(nw, "weight_id", "left")
        .withColumn("weight", F.coalesce("_new_weight", "weight"))
        .drop("_new_weight")
    )


# --------------------------------------------------------------------------
# Clean graph
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class FactorGraph:
    """The tables of a clean factor graph.

    ``weights``: weight_id, is_fixed, weight (one row per id).
    ``variables``: variable_id, is_evidence, initial_value, data_type, cardinality.
    ``factors``: factor_id, weight_id, func, weight, args, edge_count, arity.
    ``edges``: one row per (factor, argument position) with both endpoints'
    attributes and the factor's arity.
    ``quarantine``: table, entity_id, reason for every rejected line.
    ``hubs``: variables on very many edges, for joins that have to split them.
    """

    weights: DataFrame
    variables: DataFrame
    factors: DataFrame
    edges: DataFrame
    quarantine: DataFrame
    hubs: tuple[int, ...] = ()


def _id_line_stats(lines: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per id: number of distinct lines and the values of the first one."""
    distinct = lines.select(key, *cols).distinct()
    return distinct.groupBy(key).agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        *[F.first(c, ignorenulls=False).alias(c) for c in cols],
    )


def clean_weights(weights_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean weights (one agreeing, complete line per id) and per-id rejection reasons."""
    stats = _id_line_stats(weights_raw, "weight_id", ["is_fixed", "weight"])
    reason = (
        F.when(F.col("distinct_lines") > 1, F.lit("duplicate_weight"))
        .when(F.col("is_fixed").isNull() | F.col("weight").isNull(), F.lit("null_weight"))
    )
    judged = stats.withColumn("reason", reason)
    clean = judged.where(F.col("reason").isNull()).select("weight_id", "is_fixed", "weight")
    rejected = judged.where(F.col("reason").isNotNull()).select("weight_id", "reason")
    return clean, rejected


def clean_variables(variables_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean Boolean variables and per-id rejection reasons."""
    cols = ["is_evidence", "initial_value", "data_type", "cardinality"]
    stats = _id_line_stats(variables_raw, "variable_id", cols)
    reason = (
        F.when(F.col("distinct_lines") > 1, F.lit("duplicate_variable"))
        .when(
            F.col("is_evidence").isNull() | F.col("initial_value").isNull() | F.col("cardinality").isNull(),
            F.lit("null_variable"),
        )
        .when(F.col("cardinality") != 2, F.lit("non_boolean"))
        .when(F.col("is_evidence") & ~F.col("initial_value").isin(0.0, 1.0), F.lit("non_boolean"))
    )
    judged = stats.withColumn("reason", reason)
    clean = judged.where(F.col("reason").isNull()).select("variable_id", *cols)
    rejected = judged.where(F.col("reason").isNotNull()).select("variable_id", "reason")
    return clean, rejected


def clean_factors(
    parsed: DataFrame,
    weights: DataFrame,
    variables: DataFrame,
    hot_weight_ids: list | None = None,
    hot_variable_ids: list | None = None,
    stage=lambda df, name: df,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean factors, their edges and the rejected factor lines with reasons.

    A line is clean when its arguments parse, its function code is 0-4
    (4 only with one argument), its weight is clean and every argument names
    a clean variable.  Lines that name another variable are found first, from ids
    alone: they are few, so that the others need not be brought together again by
    factor.  ``stage`` may keep a table that later steps read again.
    """
    func_ok = F.col("func").isNotNull() & F.col("func").between(0, 4)
    arity_ok = (F.col("func") != NOT) | (F.col("arity") == 1)
    first_check = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~func_ok, F.lit("unknown_function"))
        .when(~arity_ok, F.lit("wrong_arity"))
    )
    judged = parsed.withColumn("reason", first_check)
    candidates = judged.where(F.col("reason").isNull()).select(
        "factor_id", "weight_id", "func", "edge_count", "args", "arity"
    )
    named = candidates.select("factor_id", "weight_id", F.explode("args.variable_id").alias("variable_id"))
    unclean = stage(
        join_split_hot(named, variables.select("variable_id"), "variable_id", "left_anti", hot_variable_ids)
        .select("factor_id", "weight_id").distinct(),
        "unclean_lines",
    )
    factors = stage(
        join_split_hot(
            candidates.join(unclean, "factor_id", "left_anti"), weights.select("weight_id", "weight"), "weight_id", "inner",
            hot_weight_ids,
        ).select("factor_id", "weight_id", "func", "weight", "args", "edge_count", "arity"),
        "factors",
    )
    slots = factors.select(
        "factor_id", "weight_id", "func", "weight", "edge_count", "arity", F.posexplode("args").alias("position", "arg")
    ).select(
        "factor_id",
        "weight_id",
        "func",
        "weight",
        "edge_count",
        "arity",
        F.col("position").cast("int").alias("position"),
        F.col("arg.variable_id").alias("variable_id"),
        F.col("arg.positive").alias("positive"),
    )
    edges = stage(
        join_split_hot(
            slots, variables.select("variable_id", "is_evidence", "initial_value"), "variable_id", "inner", hot_variable_ids
        ).select(*EDGE_COLUMNS),
        "edges",
    )
    clean_weight = weights.select("weight_id")
    rejected = (
        judged.where(F.col("reason").isNotNull())
        .select("factor_id", "reason")
        .unionByName(
            candidates.select("factor_id", "weight_id").join(clean_weight, "weight_id", "left_anti").select(
                "factor_id", F.lit("unclean_weight").alias("reason")
            )
        )
        .unionByName(
            unclean.join(clean_weight, "weight_id", "left_semi").select(
                "factor_id", F.lit("unclean_variable").alias("reason")
            )
        )
    )
    return factors, edges, rejected


def _stage(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Keep ``df`` under ``out_dir``, unless a stopped run has done so already, or pass it through."""
    if out_dir is None:
        return df
    return once(lambda: df, df.sparkSession, f"{out_dir.rstrip('/')}/{name}")


EDGE_COLUMNS = (
    "factor_id", "position", "variable_id", "positive", "weight_id", "weight",
    "func", "arity", "edge_count", "is_evidence", "initial_value",
)


def load_factor_graph(
    weights_raw: DataFrame,
    variables_raw: DataFrame,
    factor_lines: DataFrame,
    out_dir: str | None = None,
    hot_rows: int | None = None,
) -> FactorGraph:
    """Clean, typed factor graph plus quarantine of every rejected line.

    With ``out_dir`` the clean tables and the quarantine are written there
    as Parquet (``weights``, ``variables``, ``factors``, ``edges``,
    ``quarantine``, plus the sorted and parsed lines and the ids of lines
    with an unclean variable) and the returned
    frames read them back.  Each intermediate that several outputs share is
    stored once, so parsing and the large joins run a single time.
    """
    weights, weight_rejects = clean_weights(weights_raw)
    variables, variable_rejects = clean_variables(variables_raw)
    weights = _stage(weights, out_dir, "weights")
    variables = _stage(variables, out_dir, "variables")
    parsed = number_and_parse(factor_lines, path=out_dir and f"{out_dir.rstrip('/')}/parsed_lines")
    hot_kwargs = {} if hot_rows is None else {"min_rows": hot_rows}
    hot_w = find_hot_keys(parsed, "weight_id", **hot_kwargs)
    hot_v = find_hot_keys(
        parsed.where(F.col("args").isNotNull()).select(F.explode("args.variable_id").alias("variable_id")),
        "variable_id",
        **hot_kwargs,
    )
    factors, edges, factor_rejects = clean_factors(
        parsed, weights, variables, hot_w, hot_v, stage=lambda df, name: _stage(df, out_dir, name)
    )
    quarantine = (
        weights_raw.select("weight_id")
        .join(weight_rejects, "weight_id")
        .select(F.lit("weights").alias("table"), F.col("weight_id").alias("entity_id"), "reason")
        .unionByName(
            variables_raw.select("variable_id")
            .join(variable_rejects, "variable_id")
            .select(F.lit("variables").alias("table"), F.col("variable_id").alias("entity_id"), "reason")
        )
        .unionByName(
            factor_rejects.select(
                F.lit("factors").alias("table"), F.col("factor_id").alias("entity_id"), "reason"
            )
        )
    )
    quarantine = _stage(quarantine, out_dir, "quarantine")
    return FactorGraph(weights, variables, factors, edges, quarantine, tuple(hot_v))


# --------------------------------------------------------------------------
# Validation
# --------------------------------------------------------------------------

def validate_graph(weights_raw: DataFrame, variables_raw: DataFrame, factor_lines: DataFrame,
                   parsed: DataFrame | None = None) -> DataFrame:
    """Every problem that would silently drop rows or break inference.

    One row per distinct (issue, entity_id); factor issues carry the
    factor id, weight and variable issues their own ids.
    """
    if parsed is None:
        parsed = number_and_parse(factor_lines)
    f = parsed

    def factor_issue(name, cond):
        return f.where(F.coalesce(cond, F.lit(False))).select(
            F.lit(name).alias("issue"), F.col("factor_id").alias("entity_id")
        )

    malformed = factor_issue("malformed_args", F.col("reason").isNotNull())
    unknown_weight = (
        f.select("factor_id", "weight_id")
        .join(weights_raw.select("weight_id").distinct(), "weight_id", "left_anti")
        .select(F.lit("unknown_weight").alias("issue"), F.col("factor_id").alias("entity_id"))
    )
    unknown_variable = (
        explode_arguments(f.where(F.col("reason").isNull()), keep=("factor_id",))
        .join(variables_raw.select("variable_id").distinct(), "variable_id", "left_anti")
        .select(F.lit("unknown_variable").alias("issue"), F.col("factor_id").alias("entity_id"))
    )
    unknown_function = factor_issue(
        "unknown_function", F.col("func").isNull() | ~F.col("func").between(0, 4)
    )
    wrong_arity = factor_issue(
        "wrong_arity",
        ((F.col("func") == NOT) & (F.col("arity") != 1))
        | F.col("edge_count").isNull()
        | (F.col("edge_count") != F.col("arity")),
    )
    w_stats = _id_line_stats(weights_raw, "weight_id", ["is_fixed", "weight"])
    duplicate_weight = w_stats.where(F.col("distinct_lines") > 1).select(
        F.lit("duplicate_weight").alias("issue"), F.col("weight_id").alias("entity_id")
    )
    null_weight = weights_raw.where(F.col("is_fixed").isNull() | F.col("weight").isNull()).select(
        F.lit("null_weight").alias("issue"), F.col("weight_id").alias("entity_id")
    )
    v_cols = ["is_evidence", "initial_value", "data_type", "cardinality"]
    v_stats = _id_line_stats(variables_raw, "variable_id", v_cols)
    duplicate_variable = v_stats.where(F.col("distinct_lines") > 1).select(
        F.lit("duplicate_variable").alias("issue"), F.col("variable_id").alias("entity_id")
    )
    null_variable = variables_raw.where(
        F.col("is_evidence").isNull() | F.col("initial_value").isNull() | F.col("cardinality").isNull()
    ).select(F.lit("null_variable").alias("issue"), F.col("variable_id").alias("entity_id"))
    non_boolean = variables_raw.where(
        F.coalesce(F.col("cardinality") != 2, F.lit(False))
        | F.coalesce(F.col("is_evidence") & ~F.col("initial_value").isin(0.0, 1.0), F.lit(False))
    ).select(F.lit("non_boolean").alias("issue"), F.col("variable_id").alias("entity_id"))
    parts = [
        malformed,
        unknown_weight,
        unknown_variable,
        unknown_function,
        wrong_arity,
        duplicate_weight,
        null_weight,
        duplicate_variable,
        null_variable,
        non_boolean,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# --------------------------------------------------------------------------
# Co-clustered views
# --------------------------------------------------------------------------

def variable_cocluster(edges: DataFrame, include_self: bool = True) -> DataFrame:
    """Every ordered pair of edges of one factor: each variable sees its neighbours.

    A factor of arity n gives n*n pairs (n*(n-1) without self pairs).  The
    self-join is on the factor id, whose groups are bounded by the arity.
    """
    left = edges.select("factor_id", "variable_id", "position")
    right = edges.select(
        "factor_id",
        F.col("variable_id").alias("neighbor_id"),
        F.col("position").alias("neighbor_position"),
        F.col("is_evidence").alias("neighbor_is_evidence"),
        F.col("initial_value").alias("neighbor_initial_value"),
    )
    pairs = left.join(right, "factor_id")
    if not include_self:
        pairs = pairs.where(F.col("position") != F.col("neighbor_position"))
    return pairs


def factor_cocluster(edges: DataFrame, world: DataFrame) -> DataFrame:
    """Each edge with its variable's value in ``world`` (variable_id, value)."""
    return edges.select(
        "variable_id", "factor_id", "weight_id", "weight", "func", "position", "positive"
    ).join(world.select("variable_id", "value"), "variable_id")


def neighbor_values(pairs: DataFrame, world: DataFrame) -> DataFrame:
    """Each co-clustered pair with the neighbour's value in ``world``."""
    w = world.select(F.col("variable_id").alias("neighbor_id"), F.col("value").alias("neighbor_value"))
    return pairs.join(w, "neighbor_id").select(
        "factor_id",
        "variable_id",
        "position",
        "neighbor_id",
        "neighbor_position",
        "neighbor_is_evidence",
        "neighbor_value",
    )


def _factor_structs(edges: DataFrame, factors: DataFrame) -> DataFrame:
    """Distinct (variable_id, factor struct) pairs."""
    vf = edges.select("variable_id", "factor_id").distinct()
    fs = factors.select(
        "factor_id",
        F.struct(*[F.col(c) for c in FACTOR_STRUCT_FIELDS]).alias("factor"),
    )
    return vf.join(fs, "factor_id")


def factors_by_variable(edges: DataFrame, factors: DataFrame) -> DataFrame:
    """Each variable with the sorted list of distinct factors around it.

    The list is the sampler's neighbourhood view; note that a hub variable's
    list is as long as its degree.  The sampler itself never builds it.
    """
    return (
        _factor_structs(edges, factors)
        .groupBy("variable_id")
        .agg(F.array_sort(F.collect_list("factor")).alias("factors"))
        .select("variable_id", F.size("factors").cast("int").alias("factor_count"), "factors")
    )


def markov_blanket(valued_pairs: DataFrame, edges: DataFrame, factors: DataFrame) -> DataFrame:
    """Factors and distinct (neighbour, evidence flag, value) triples of each variable."""
    neighbours = (
        valued_pairs.select(
            "variable_id",
            F.struct("neighbor_id", "neighbor_is_evidence", "neighbor_value").alias("nb"),
        )
        .distinct()
        .groupBy("variable_id")
        .agg(F.array_sort(F.collect_list("nb")).alias("neighbors"))
    )
    fac = factors_by_variable(edges, factors).select("variable_id", "factors")
    return neighbours.join(fac, "variable_id").select("variable_id", "factors", "neighbors")
