"""End-to-end inference and learning runs.

``infer_marginals`` is the library's main entry: clean graph in, one
marginal probability per variable out, written as Parquet.  The pieces are
the operators of :mod:`factorspark.operators`; this module only chains them
and chooses where the durable state of a run lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorspark.functions.logic import IMPLY
from factorspark.operators import evaluate as ev
from factorspark.operators import graph as G
from factorspark.operators.learning import learn_weights, learn_weights_compat
from factorspark.operators.packed import inference_run
from factorspark.operators.sampling import gibbs_sample
from factorspark.operators.worlds import COMPAT, STANDARD, retained_sweeps, select_samples
from factorspark.session import new_run_dir, once
from factorspark.sources import tables


def _reweighted_edges(edges: DataFrame, weights: DataFrame) -> DataFrame:
    return G.apply_weights(edges, weights.select("weight_id", "weight"))


def infer_marginals(
    edges: DataFrame,
    variables: DataFrame,
    iterations: int,
    burn_in: int,
    thin: int,
    seed: int = 42,
    chains: int = 4,
    colors: DataFrame | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Marginal probability of every variable under the log-linear model.

    Chromatic Gibbs sampling (colouring computed when not given), evidence
    clamped, ``chains`` chains numbered 0..chains-1 pooled over the retained
    sweeps.  Marginals are written to ``run_dir/marginals``, and how many rounds a
    sweep took to ``run_dir/rounds``.
    """
    kept = retained_sweeps(iterations, burn_in, thin, STANDARD)
    spark = edges.sparkSession
    run_dir = (run_dir or new_run_dir(spark, "infer")).rstrip("/")
    run = inference_run(edges, variables, seed, chains, f"{run_dir}/sampling", colors)
    run.sample(iterations)
    once(lambda: spark.createDataFrame([(run.rounds_per_sweep,)], "rounds_per_sweep int"), spark, f"{run_dir}/rounds")
    known = variables.where("is_evidence").select(
        "variable_id", (F.col("initial_value") == 1.0).cast("double").alias("probability")
    )
    marginals = run.marginals(kept).unionByName(known)
    return once(lambda: marginals, spark, f"{run_dir}/marginals")


def learn_and_infer(
    edges: DataFrame,
    variables: DataFrame,
    weights: DataFrame,
    epochs: int,
    iterations: int,
    burn_in: int,
    thin: int,
    seed: int = 42,
    chains: int = 4,
    rate: float = 0.1,
    colors: DataFrame | None = None,
    run_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Learn the free weights, then infer marginals under them: (weights, marginals)."""
    retained_sweeps(iterations, burn_in, thin, STANDARD)
    spark = edges.sparkSession
    run_dir = (run_dir or new_run_dir(spark, "learn-infer")).rstrip("/")
    learned = once(
        lambda: learn_weights(edges, variables, weights, epochs, seed, rate, f"{run_dir}/learning", colors),
        spark, f"{run_dir}/learned_weights",
    )
    marginals = infer_marginals(
        _reweighted_edges(edges, learned), variables, iterations, burn_in, thin, seed, chains,
        run_dir=f"{run_dir}/inference",
    )
    return learned, marginals


def infer_marginals_compat(
    edges: DataFrame,
    variables: DataFrame,
    weights: DataFrame,
    iterations: int,
    burn_in: int,
    thin: int,
    seed: int = 42,
    rate: float = 0.1,
    learn: bool = True,
    run_dir: str | None = None,
) -> DataFrame:
    """The original program: sample all at once with hard constraints, re-set
    weights from traces, and weight the retained worlds by raw scores.

    Returns (variable_id, probability) of chain 0.  These numbers are kept
    for parity only; they are not calibrated probabilities.
    """
    retained_sweeps(iterations, burn_in, thin, COMPAT)
    spark = edges.sparkSession
    run_dir = (run_dir or new_run_dir(spark, "infer-compat")).rstrip("/")
    worlds = gibbs_sample(edges, variables, iterations, seed, [0], semantics=COMPAT, run_dir=f"{run_dir}/sampling")
    if learn:
        new_weights = once(
            lambda: learn_weights_compat(weights, worlds, iterations, rate), spark, f"{run_dir}/learned_weights"
        )
        edges = _reweighted_edges(edges, new_weights)
    kept = select_samples(worlds, iterations, burn_in, thin, COMPAT)
    scores = ev.world_totals(ev.evaluate_factors_compat(edges, kept), kept, "score")
    estimate = ev.score_weighted_marginals(kept, scores)
    result = estimate.where(F.col("chain") == 0).select("variable_id", F.col("estimate").alias("probability"))
    return once(lambda: result, spark, f"{run_dir}/marginals")


def run_folder(
    spark: SparkSession,
    folder: str,
    iterations: int,
    burn_in: int,
    thin: int,
    seed: int = 42,
    chains: int = 64,
    fmt: str = "parquet",
    out_dir: str | None = None,
    semantics: str = STANDARD,
    epochs: int = 0,
    rate: float = 0.1,
    prefix: str = "fg_",
) -> DataFrame:
    """Load a graph from ``folder``, clean it, learn its weights and infer marginals.

    The counterpart of the original command line (folder, iterations,
    burn-in, thin).  Parquet tables are read as ``<prefix>weights.parquet``
    and so on; ``fmt="tsv"`` reads the headerless ``weights``, ``variables``
    and ``factors`` text files.  ``compat`` semantics learn between sampling
    and inference, as the original does; ``standard`` ones learn for
    ``epochs`` epochs first.  With the same ``out_dir`` a stopped run goes on
    where it was.
    """
    retained_sweeps(iterations, burn_in, thin, semantics)
    names = ("weights", "variables", "factors")
    if fmt == "parquet":
        paths = {n: tables.table_path(folder, f"{prefix}{n}") for n in names}
    else:
        paths = {n: f"{folder.rstrip('/')}/{n}" for n in names}
    out_dir = (out_dir or new_run_dir(spark, "run")).rstrip("/")
    graph = G.load_factor_graph(
        tables.read_weights(spark, paths["weights"], fmt),
        tables.read_variables(spark, paths["variables"], fmt),
        tables.read_factor_lines(spark, paths["factors"], fmt),
        out_dir=f"{out_dir}/graph",
    )
    if semantics == COMPAT:
        # The original knows only variables that an implication names.
        named = graph.variables.join(graph.edges.where(F.col("func") == IMPLY), "variable_id", "left_semi")
        return infer_marginals_compat(
            graph.edges, named, graph.weights, iterations, burn_in, thin, seed, rate, run_dir=out_dir
        )
    if epochs:
        return learn_and_infer(
            graph.edges, graph.variables, graph.weights, epochs, iterations, burn_in, thin, seed, chains, rate,
            run_dir=out_dir,
        )[1]
    return infer_marginals(graph.edges, graph.variables, iterations, burn_in, thin, seed, chains, run_dir=out_dir)
