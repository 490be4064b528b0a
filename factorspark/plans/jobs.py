"""Ready-made jobs over a folder of graph tables.

Each function takes a session and the folder holding the Parquet tables
(``fg_weights``, ``fg_variables``, ``fg_factors``, ``fg_evidence_feed``,
``fg_worlds``, and the business tables the derived graphs read) and returns
a DataFrame.  Jobs that need the clean graph share one stored copy per
folder and session: it is cleaned once, written to the checkpoint folder
and read back by later jobs.

Fixed parameters of the stored-world reports follow the tables: worlds are
sweeps 0-5 of two chains, so N = 5 with burn-in 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorspark.operators import evaluate as ev
from factorspark.operators import evidence as evd
from factorspark.operators import graph as G
from factorspark.operators import profile as prof
from factorspark.operators import worlds as W
from factorspark.operators.accuracy import marginals_to_accuracy
from factorspark.operators.clauses import condition_factors
from factorspark.operators.coloring import color_variables as _color_variables
from factorspark.operators.components import graph_components as _graph_components
from factorspark.operators.exact import exact_component_marginals as _exact
from factorspark.operators.learning import learn_weights, learn_weights_compat as _learn_compat
from factorspark.operators.maximum import most_probable_world as _best_world
from factorspark.operators.sampling import gibbs_sample, initial_world as _initial_world
from factorspark.operators.sampling import resample_world as _resample_world, resume_compat_run
from factorspark.operators.trees import tree_marginals
from factorspark.operators.worldbits import pack_worlds, rule_pulls
from factorspark.plans import inference as inf
from factorspark.plans.holdout import predict_held_out
from factorspark.session import new_run_dir
from factorspark.sources import derived, tables
from factorspark.sources.sinks import write_and_read_back, write_results

SEED = 42
WORLD_CHAINS = [0, 1]
STORED_ITERATIONS = 5
# Sampling runs of the end-to-end jobs: 1,000 chains x 4 retained sweeps give
# 4,000 retained worlds, enough for marginals within a few hundredths.
RUN_ITERATIONS = 12
RUN_BURN_IN = 8
RUN_THIN = 1
RUN_CHAINS = 1000
LEARN_EPOCHS = 5
LEARN_RATE = 0.1

_graphs: dict = {}


def _path(folder: str, name: str) -> str:
    return tables.table_path(folder, name)


def raw_weights(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_weights(spark, _path(folder, "fg_weights"))


def raw_variables(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_variables(spark, _path(folder, "fg_variables"))


def raw_factor_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_factor_lines(spark, _path(folder, "fg_factors"))


def stored_worlds(spark: SparkSession, folder: str) -> DataFrame:
    return tables.distinct_worlds(tables.read_worlds(spark, _path(folder, "fg_worlds")))


def evidence_feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_evidence_feed(spark, _path(folder, "fg_evidence_feed"))


def clean_graph(spark: SparkSession, folder: str) -> G.FactorGraph:
    """The folder's clean graph, cleaned once and stored for as long as its tables stay as they are."""
    state = [tables.table_state(spark, _path(folder, f"fg_{n}")) for n in ("weights", "variables", "factors")]
    key = (spark.sparkContext.applicationId, folder, *state)
    if key not in _graphs:
        _graphs[key] = G.load_factor_graph(
            raw_weights(spark, folder),
            raw_variables(spark, folder),
            raw_factor_lines(spark, folder),
            out_dir=new_run_dir(spark, "graph"),
        )
    return _graphs[key]


def clean_variables(spark: SparkSession, folder: str) -> DataFrame:
    return G.clean_variables(raw_variables(spark, folder))[0]


def forget_graphs() -> None:
    """Drop the per-session memo of stored clean graphs."""
    _graphs.clear()


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return G.number_and_parse(raw_factor_lines(spark, folder))


def _world_at(worlds: DataFrame, sweep: int) -> DataFrame:
    return worlds.where(F.col("sweep") == sweep)


# --------------------------------------------------------------------------
# Readers and parsing
# --------------------------------------------------------------------------

def read_weights(spark, folder):
    return raw_weights(spark, folder)


def read_variables(spark, folder):
    return raw_variables(spark, folder)


def read_factors(spark, folder):
    parsed = _parsed(spark, folder)
    write_results(G.malformed_factor_lines(parsed), new_run_dir(spark, "malformed-lines"))
    return G.read_factors(parsed)


def assign_factor_ids(spark, folder):
    return G.assign_factor_ids(raw_factor_lines(spark, folder)).select(
        "factor_id", "weight_id", "func", "predicate", "edge_count", "args"
    )


def parse_factor_arguments(spark, folder):
    return _parsed(spark, folder).select("factor_id", "args", F.col("arity").cast("int").alias("arity"))


def malformed_factor_lines(spark, folder):
    return write_and_read_back(G.malformed_factor_lines(_parsed(spark, folder)), new_run_dir(spark, "malformed-lines"))


def explode_factor_arguments(spark, folder):
    return G.explode_arguments(G.read_factors(_parsed(spark, folder)))


def factors_touching_variables(spark, folder):
    ids = evidence_feed(spark, folder).select("variable_id")
    return G.factors_touching(G.read_factors(_parsed(spark, folder)), ids)


def attach_weights(spark, folder):
    return G.attach_weights(G.read_factors(_parsed(spark, folder)), raw_weights(spark, folder))


def build_edges(spark, folder):
    weighted = G.attach_weights(G.read_factors(_parsed(spark, folder)), raw_weights(spark, folder))
    return G.build_edges(weighted, raw_variables(spark, folder))


def duplicate_factor_lines(spark, folder):
    return prof.duplicate_factor_lines(raw_factor_lines(spark, folder))


def weight_usage(spark, folder):
    return prof.weight_usage(raw_weights(spark, folder), raw_factor_lines(spark, folder))


def approx_distinct_variables_per_weight(spark, folder):
    return prof.approx_distinct_variables_per_weight(G.read_factors(_parsed(spark, folder)))


# --------------------------------------------------------------------------
# Clean graph and its profile
# --------------------------------------------------------------------------

def load_factor_graph(spark, folder):
    return clean_graph(spark, folder).factors.select("factor_id", "weight_id", "func", "weight", "args")


def validate_graph(spark, folder):
    return G.validate_graph(raw_weights(spark, folder), raw_variables(spark, folder), raw_factor_lines(spark, folder))


def variable_degrees(spark, folder):
    g = clean_graph(spark, folder)
    return prof.variable_degrees(g.edges, g.variables)


def top_hub_variables(spark, folder):
    return prof.top_hub_variables(variable_degrees(spark, folder))


def graph_summary(spark, folder):
    g = clean_graph(spark, folder)
    return prof.graph_summary(g, prof.variable_degrees(g.edges, g.variables))


def approx_degree_quantiles(spark, folder):
    return prof.approx_degree_quantiles(variable_degrees(spark, folder))


def variable_cocluster_pairs(spark, folder):
    return G.variable_cocluster(clean_graph(spark, folder).edges).select(
        "factor_id", "variable_id", "position", "neighbor_id", "neighbor_position",
        "neighbor_is_evidence", "neighbor_initial_value",
    )


def factors_by_variable(spark, folder):
    g = clean_graph(spark, folder)
    return G.factors_by_variable(g.edges, g.factors)


def graph_components(spark, folder):
    g = clean_graph(spark, folder)
    return _graph_components(g.edges, g.variables)


def exact_component_marginals(spark, folder):
    g = clean_graph(spark, folder)
    return _exact(g.edges, g.variables)


def color_variables(spark, folder):
    g = clean_graph(spark, folder)
    return _color_variables(g.edges, g.variables, seed=SEED)


# --------------------------------------------------------------------------
# Stored worlds
# --------------------------------------------------------------------------

def _world0(spark, folder):
    w = _world_at(stored_worlds(spark, folder), 0)
    return w.where(F.col("chain") == 0)


def factor_cocluster_values(spark, folder):
    return G.factor_cocluster(clean_graph(spark, folder).edges, _world0(spark, folder))


def neighbor_values(spark, folder):
    pairs = G.variable_cocluster(clean_graph(spark, folder).edges)
    return G.neighbor_values(pairs, _world0(spark, folder))


def markov_blanket(spark, folder):
    g = clean_graph(spark, folder)
    valued = G.neighbor_values(G.variable_cocluster(g.edges), _world0(spark, folder))
    return G.markov_blanket(valued, g.edges, g.factors)


def select_retained_sweeps_compat(spark, folder):
    return W.select_samples(stored_worlds(spark, folder), STORED_ITERATIONS, 1, 2, W.COMPAT)


def select_retained_sweeps_standard(spark, folder):
    return W.select_samples(stored_worlds(spark, folder), STORED_ITERATIONS, 1, 2, W.STANDARD)


def _retained_standard(spark, folder):
    return W.select_samples(stored_worlds(spark, folder), STORED_ITERATIONS, 1, 1, W.STANDARD)


def sample_marginals(spark, folder):
    return W.sample_marginals(_retained_standard(spark, folder))


def running_marginals(spark, folder):
    return W.running_marginals(
        _retained_standard(spark, folder), W.retained_sweeps(STORED_ITERATIONS, 1, 1, W.STANDARD)
    )


def chain_agreement(spark, folder):
    return W.chain_agreement(_retained_standard(spark, folder))


def worlds_wide(spark, folder):
    return W.worlds_wide(stored_worlds(spark, folder), STORED_ITERATIONS)


def sample_traces(spark, folder):
    return W.sample_traces(stored_worlds(spark, folder))


def write_marginals_parquet(spark, folder):
    path = new_run_dir(spark, "marginals")
    return write_and_read_back(sample_marginals(spark, folder), path)


def most_uncertain_variables(spark, folder):
    return prof.most_uncertain_variables(sample_marginals(spark, folder), clean_graph(spark, folder).variables)


def _all_worlds(spark, folder):
    """Stored worlds as they are; packing them counts repeated rows once."""
    return tables.read_worlds(spark, _path(folder, "fg_worlds"))


def evaluate_factors_standard(spark, folder):
    g = clean_graph(spark, folder)
    values = ev.evaluate_factors(g.edges, _all_worlds(spark, folder), g.hubs)
    return values.select("chain", "sweep", "factor_id", "weight_id", "weight", "factor_value")


def evaluate_connective_factors(spark, folder):
    g = clean_graph(spark, folder)
    connectives = g.edges.where(F.col("func").isin(1, 2, 3, 4))
    values = ev.evaluate_factors(connectives, _all_worlds(spark, folder), g.hubs)
    return values.select(
        "chain", "sweep", "factor_id", "func", "weight_id", "weight", "factor_value"
    )


def evaluate_factors_compat(spark, folder):
    g = clean_graph(spark, folder)
    return ev.evaluate_factors_compat(g.edges, _all_worlds(spark, folder), g.hubs)


def world_scores(spark, folder):
    g, worlds = clean_graph(spark, folder), _all_worlds(spark, folder)
    return ev.world_totals(ev.evaluate_factors_compat(g.edges, worlds, g.hubs), worlds, "score")


def world_energy_standard(spark, folder):
    g, worlds = clean_graph(spark, folder), _all_worlds(spark, folder)
    return ev.world_totals(ev.evaluate_factors(g.edges, worlds, g.hubs), worlds, "energy")


def explain_marginals(spark, folder):
    """How strongly each weight's factors pull each unknown variable towards 1, over the retained worlds."""
    g = clean_graph(spark, folder)
    retained = W.select_samples(_all_worlds(spark, folder), STORED_ITERATIONS, 1, 1, W.STANDARD)
    return rule_pulls(g.edges, pack_worlds(retained), g.hubs)


def _compat_retained_scores(spark, folder):
    worlds = W.select_samples(stored_worlds(spark, folder), STORED_ITERATIONS, 1, 1, W.COMPAT)
    g = clean_graph(spark, folder)
    scores = ev.world_totals(ev.evaluate_factors_compat(g.edges, worlds, g.hubs), worlds, "score")
    return worlds, scores


def normalized_world_scores(spark, folder):
    _, scores = _compat_retained_scores(spark, folder)
    return ev.normalize_scores(scores)


def score_weighted_marginals(spark, folder):
    worlds, scores = _compat_retained_scores(spark, folder)
    return ev.score_weighted_marginals(worlds, scores)


def weight_satisfaction_rates(spark, folder):
    g = clean_graph(spark, folder)
    values = ev.evaluate_factors(g.edges, _retained_standard(spark, folder), g.hubs)
    return ev.weight_satisfaction(values, g.factors).select(
        "weight_id", F.col("factor_count").cast("bigint").alias("factor_count"), "satisfied_share"
    )


def _last_world(spark, folder):
    return _world_at(stored_worlds(spark, folder), STORED_ITERATIONS)


def _chains_at(world: DataFrame) -> list[int]:
    return sorted(r["chain"] for r in world.select("chain").distinct().collect())


def evaluate_candidates_standard(spark, folder):
    g = clean_graph(spark, folder)
    world = _last_world(spark, folder)
    return ev.candidate_values(ev.edges_in_world(g.edges, world, _chains_at(world)))


def evaluate_candidates_compat(spark, folder):
    g = clean_graph(spark, folder)
    world = _last_world(spark, folder)
    return ev.candidate_values_compat(ev.edges_in_world(g.edges, world, _chains_at(world)))


def constraint_conditionals(spark, folder):
    return ev.constraint_conditionals(evaluate_candidates_compat(spark, folder))


def weighted_conditionals(spark, folder):
    g = clean_graph(spark, folder)
    world = _last_world(spark, folder)
    chains = _chains_at(world)
    cand = ev.candidate_values(ev.edges_in_world(g.edges, world, chains))
    return ev.weighted_conditionals(cand, g.variables, chains)


def resample_world(spark, folder):
    return _resample_world(weighted_conditionals(spark, folder), SEED, STORED_ITERATIONS + 1)


def learn_weights_compat(spark, folder):
    weights, _ = G.clean_weights(raw_weights(spark, folder))
    return _learn_compat(weights, stored_worlds(spark, folder), STORED_ITERATIONS, 0.1)


def apply_learned_weights(spark, folder):
    g = clean_graph(spark, folder)
    learned = _learn_compat(g.weights, stored_worlds(spark, folder), STORED_ITERATIONS, 0.1)
    return G.apply_weights(g.factors, learned).select("factor_id", "weight_id", "weight")


# --------------------------------------------------------------------------
# Sampling and end-to-end runs
# --------------------------------------------------------------------------

def initial_world(spark, folder):
    return _initial_world(clean_variables(spark, folder), SEED, WORLD_CHAINS)


def gibbs_sample_compat(spark, folder):
    g = clean_graph(spark, folder)
    return gibbs_sample(g.edges, g.variables, STORED_ITERATIONS, SEED, WORLD_CHAINS, semantics=W.COMPAT)


def gibbs_sample_standard(spark, folder):
    g = clean_graph(spark, folder)
    return gibbs_sample(g.edges, g.variables, RUN_ITERATIONS, SEED, WORLD_CHAINS, semantics=W.STANDARD)


def resume_sampling_run(spark, folder):
    g = clean_graph(spark, folder)
    return resume_compat_run(
        stored_worlds(spark, folder), g.edges, g.variables, STORED_ITERATIONS + 3, SEED,
        run_dir=new_run_dir(spark, "resume"),
    )


def infer_marginals_standard(spark, folder):
    g = clean_graph(spark, folder)
    return inf.infer_marginals(g.edges, g.variables, RUN_ITERATIONS, RUN_BURN_IN, RUN_THIN, SEED, RUN_CHAINS)


def infer_marginals_compat(spark, folder):
    g = clean_graph(spark, folder)
    return inf.infer_marginals_compat(g.edges, g.variables, g.weights, STORED_ITERATIONS, 1, 1, SEED)


def learn_weights_standard(spark, folder):
    g = clean_graph(spark, folder)
    run = new_run_dir(spark, "learn")
    learned = learn_weights(g.edges, g.variables, g.weights, LEARN_EPOCHS, SEED, LEARN_RATE, f"{run}/learning")
    return write_and_read_back(learned, f"{run}/learned_weights")


def learn_and_infer_standard(spark, folder):
    g = clean_graph(spark, folder)
    _, marginals = inf.learn_and_infer(
        g.edges, g.variables, g.weights, LEARN_EPOCHS, RUN_ITERATIONS, RUN_BURN_IN, RUN_THIN, SEED, RUN_CHAINS,
        LEARN_RATE,
    )
    return marginals


def predict_held_out_evidence(spark, folder):
    """Predictions for a tenth of the evidence, hidden from learning and inference, beside its labels."""
    g = clean_graph(spark, folder)
    return predict_held_out(
        g.edges, g.variables, g.weights, 0.1, LEARN_EPOCHS, RUN_ITERATIONS, RUN_BURN_IN, RUN_THIN, SEED, RUN_CHAINS, LEARN_RATE
    )


def _named_graph(spark, folder, prefix):
    """The clean graph whose tables' names begin with ``prefix``."""
    return G.load_factor_graph(
        tables.read_weights(spark, _path(folder, f"{prefix}weights")),
        tables.read_variables(spark, _path(folder, f"{prefix}variables")),
        tables.read_factor_lines(spark, _path(folder, f"{prefix}factors")),
        out_dir=new_run_dir(spark, "graph"),
    )


def infer_marginals_islands(spark, folder):
    """Marginals on many small groups, comparable with exact ones: 500 chains, sweeps 9 to 16."""
    g = _named_graph(spark, folder, "fg_islands_")
    return inf.infer_marginals(g.edges, g.variables, 16, 8, 1, SEED, 500)


def infer_marginals_to_accuracy(spark, folder):
    """Marginals with a standard error of at most 0.01; each group is sampled for as long as it needs."""
    g = _named_graph(spark, folder, "fg_islands_")
    return marginals_to_accuracy(g.edges, g.variables, 0.01, SEED)


def infer_marginals_tree(spark, folder):
    """Marginals on one group that grows with the data: 500 chains, sweeps 9 to 16."""
    g = _named_graph(spark, folder, "fg_tree_")
    return inf.infer_marginals(g.edges, g.variables, 16, 8, 1, SEED, 500)


def exact_tree_marginals(spark, folder):
    """Exact marginals of a graph whose linked groups have no cycles, whatever their size."""
    g = _named_graph(spark, folder, "fg_tree_")
    return tree_marginals(g.edges, g.variables)


def most_probable_world(spark, folder):
    """One set of values that fits the evidence and the rules best."""
    g = clean_graph(spark, folder)
    return _best_world(g.edges, g.variables)


def condition_graph_on_evidence(spark, folder):
    """Which factors evidence has settled, and which unknowns the others link."""
    return condition_factors(clean_graph(spark, folder).edges)


def sampler_round_profile(spark, folder):
    """Variables redrawn, and factors and arguments read, in each colour's round."""
    g = clean_graph(spark, folder)
    colors = _color_variables(g.edges, g.variables, seed=SEED).join(g.variables.where("not is_evidence"), "variable_id", "left_semi")
    return prof.round_profile(g.edges, colors)


def documents_quality_marginals(spark, folder):
    graph = derived.documents_graph(spark, folder)
    marginals = inf.infer_marginals(
        graph.edges, graph.variables, RUN_ITERATIONS, RUN_BURN_IN, RUN_THIN, SEED, RUN_CHAINS, colors=graph.colors
    )
    return marginals.where(F.col("variable_id") % 2 == 0).select(
        F.expr("variable_id div 2").alias("doc_id"), "probability"
    )


def supply_reliability_marginals(spark, folder):
    graph = derived.supply_graph(spark, folder)
    marginals = inf.infer_marginals(
        graph.edges, graph.variables, RUN_ITERATIONS, RUN_BURN_IN, RUN_THIN, SEED, RUN_CHAINS, colors=graph.colors
    )
    is_order = F.col("variable_id") % 2 == 0
    return marginals.select(
        F.when(is_order, F.lit("order")).otherwise(F.lit("supplier")).alias("kind"),
        F.expr("variable_id div 2").alias("id"),
        "probability",
    )


# --------------------------------------------------------------------------
# Evidence feed
# --------------------------------------------------------------------------

def evidence_upsert(spark, folder):
    """Merge the feed into the stored variables table: only its changes are written."""
    from factorspark.streaming.intake import current_variables, store_variables, upsert_evidence_batch

    run = new_run_dir(spark, "evidence")
    stored = store_variables(clean_variables(spark, folder), run)
    upsert_evidence_batch(evidence_feed(spark, folder), 0, stored, run)
    return current_variables(spark, run)


def evidence_conflicts(spark, folder):
    return evd.evidence_conflicts(evidence_feed(spark, folder))


def late_evidence_report(spark, folder):
    return evd.late_evidence_report(evidence_feed(spark, folder))


# --------------------------------------------------------------------------
# Streams and incremental inference
# --------------------------------------------------------------------------

def stream_factor_intake(spark, folder):
    from factorspark.streaming.intake import stream_factor_intake as run

    return run(spark, _path(folder, "fg_factors"), new_run_dir(spark, "factor-intake"))


def stream_evidence_upsert(spark, folder):
    from factorspark.streaming.intake import stream_evidence_upsert as run

    feed = _path(folder, "fg_evidence_feed")
    return run(spark, feed, clean_variables(spark, folder), new_run_dir(spark, "evidence-stream"))


def stream_sample_marginals(spark, folder):
    from factorspark.streaming.intake import stream_sample_marginals as run

    sweeps = W.retained_sweeps(STORED_ITERATIONS, 1, 1, W.STANDARD)
    return run(spark, _path(folder, "fg_worlds"), new_run_dir(spark, "worlds-stream"), sweeps)


def incremental_inference_after_evidence(spark, folder):
    from factorspark.plans.incremental import incremental_inference

    g = clean_graph(spark, folder)
    previous = infer_marginals_standard(spark, folder)
    return incremental_inference(
        g.edges, g.variables, evidence_feed(spark, folder), previous,
        RUN_ITERATIONS, RUN_BURN_IN, RUN_THIN, SEED, RUN_CHAINS,
    )
