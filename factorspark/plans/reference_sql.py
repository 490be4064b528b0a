"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes the same rows as the job of the same name in
:mod:`factorspark.plans.jobs`, over the raw tables registered as views under
their table names.  They are the independent statement the tests compare
the Spark jobs against; the clean graph is restated here from its rules,
not derived from the Spark code.
"""

from __future__ import annotations

# Factor lines numbered by their sort key and judged by the parse rules.
_PARSED = """
numbered AS (
  SELECT CAST(9 + row_number() OVER (ORDER BY weight_id NULLS FIRST, func NULLS FIRST,
         predicate NULLS FIRST, edge_count NULLS FIRST, args NULLS FIRST) AS BIGINT) AS factor_id, *
  FROM fg_factors),
tok AS (
  SELECT *, trim(args) AS t,
         list_transform(string_split(substr(trim(args), 2, length(trim(args)) - 2), ','), lambda x: trim(x)) AS toks
  FROM numbered),
judged AS (
  SELECT *, CASE
    WHEN args IS NULL THEN 'null_args'
    WHEN length(t) < 2 OR len(toks) < 2 THEN 'too_few_tokens'
    WHEN len(toks) % 2 = 1 THEN 'odd_tokens'
    WHEN NOT list_bool_and(list_transform(list_filter(toks, lambda x, i: i % 2 = 1),
         lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) THEN 'bad_id'
    WHEN NOT list_bool_and(list_transform(list_filter(toks, lambda x, i: i % 2 = 0),
         lambda x: lower(x) IN ('true', 'false'))) THEN 'bad_flag'
    END AS reason
  FROM tok),
pairs AS (
  SELECT factor_id, weight_id, func, edge_count, CAST(len(toks) // 2 AS INTEGER) AS arity, toks
  FROM judged WHERE reason IS NULL),
slots AS (
  SELECT factor_id, weight_id, func, edge_count, arity, CAST(pos AS INTEGER) AS position,
         CAST(toks[2 * pos + 1] AS BIGINT) AS variable_id, lower(toks[2 * pos + 2]) = 'true' AS positive
  FROM (SELECT *, unnest(range(arity)) AS pos FROM pairs))
"""

# The clean graph: agreeing complete weights and Boolean variables, and
# factors whose every part is clean.
_CLEAN = _PARSED + """,
w_lines AS (SELECT DISTINCT weight_id, is_fixed, weight FROM fg_weights),
w_stats AS (SELECT weight_id, count(*) AS n, first(is_fixed) AS is_fixed, first(weight) AS weight
            FROM w_lines GROUP BY weight_id),
clean_weights AS (SELECT weight_id, is_fixed, weight FROM w_stats
                  WHERE n = 1 AND is_fixed IS NOT NULL AND weight IS NOT NULL),
v_lines AS (SELECT DISTINCT variable_id, is_evidence, initial_value, data_type, cardinality FROM fg_variables),
v_stats AS (SELECT variable_id, count(*) AS n, first(is_evidence) AS is_evidence,
                   first(initial_value) AS initial_value, first(data_type) AS data_type,
                   first(cardinality) AS cardinality
            FROM v_lines GROUP BY variable_id),
clean_variables AS (
  SELECT variable_id, is_evidence, initial_value, data_type, cardinality FROM v_stats
  WHERE n = 1 AND is_evidence IS NOT NULL AND initial_value IS NOT NULL AND cardinality IS NOT NULL
    AND cardinality = 2 AND (NOT is_evidence OR initial_value IN (0, 1))),
cand_slots AS (
  SELECT s.*, w.weight FROM slots s JOIN clean_weights w USING (weight_id)
  WHERE s.func BETWEEN 0 AND 4 AND (s.func <> 4 OR s.arity = 1)),
matched AS (SELECT c.*, v.is_evidence, v.initial_value FROM cand_slots c JOIN clean_variables v USING (variable_id)),
ok AS (SELECT factor_id FROM matched GROUP BY factor_id, arity HAVING count(*) = arity),
clean_edges AS (SELECT * FROM matched WHERE factor_id IN (SELECT factor_id FROM ok)),
clean_factors AS (SELECT DISTINCT factor_id, weight_id, func, weight, arity, edge_count FROM clean_edges),
worlds AS (SELECT DISTINCT chain, sweep, variable_id, value FROM fg_worlds)
"""

_STANDARD_VALUES = """,
ew AS (SELECT e.*, w.chain, w.sweep, w.value, ((w.value = 1) = e.positive) AS truth
       FROM clean_edges e JOIN worlds w USING (variable_id)),
agg AS (
  SELECT chain, sweep, factor_id, any_value(func) AS func, any_value(arity) AS arity,
         any_value(weight_id) AS weight_id, any_value(weight) AS weight, count(*) AS present,
         sum(CAST(truth AS INTEGER)) AS t_all,
         sum(CAST(truth AND position < arity - 1 AS INTEGER)) AS t_body,
         bool_or(position = arity - 1 AND truth) AS head
  FROM ew GROUP BY chain, sweep, factor_id),
std_values AS (
  SELECT chain, sweep, factor_id, func, weight_id, weight, CAST(CASE func
    WHEN 0 THEN NOT (t_body = arity - 1 AND NOT head)
    WHEN 1 THEN t_all > 0
    WHEN 2 THEN t_all = arity
    WHEN 3 THEN t_all = arity OR t_all = 0
    WHEN 4 THEN t_all = 0 END AS INTEGER) AS factor_value
  FROM agg WHERE present = arity)
"""

_COMPAT_VALUES = """,
cw AS (SELECT e.factor_id, e.weight_id, e.weight, e.edge_count, e.position, w.chain, w.sweep, w.value = 1 AS x
       FROM clean_edges e JOIN worlds w USING (variable_id) WHERE e.func = 0 AND e.position < 2),
cagg AS (SELECT chain, sweep, factor_id, any_value(weight_id) AS weight_id, any_value(weight) AS weight,
                any_value(edge_count) AS edge_count,
                bool_or(position = 0) AS has1, bool_or(position = 0 AND x) AS x1,
                bool_or(position = 1) AS has2, bool_or(position = 1 AND x) AS x2
         FROM cw GROUP BY chain, sweep, factor_id),
compat_values AS (
  SELECT chain, sweep, factor_id, weight_id, weight, CAST(CASE
    WHEN edge_count IS NOT DISTINCT FROM 1 THEN CASE WHEN has1 THEN CAST(x1 AS INTEGER) END
    WHEN has1 AND has2 THEN CAST(NOT (x1 AND NOT x2) AS INTEGER) END AS INTEGER) AS factor_value
  FROM cagg)
"""

READ_WEIGHTS = "SELECT weight_id, is_fixed, weight FROM fg_weights"

READ_VARIABLES = "SELECT variable_id, is_evidence, initial_value, data_type, cardinality FROM fg_variables"

WEIGHT_USAGE = """
SELECT weight_id, CAST(sum(w) AS BIGINT) AS weight_lines, CAST(sum(f) AS BIGINT) AS factor_lines
FROM (SELECT weight_id, 1 AS w, 0 AS f FROM fg_weights UNION ALL SELECT weight_id, 0, 1 FROM fg_factors)
GROUP BY weight_id
"""

DUPLICATE_FACTOR_LINES = """
SELECT weight_id, func, predicate, edge_count, args, CAST(count(*) AS BIGINT) AS copies
FROM fg_factors GROUP BY weight_id, func, predicate, edge_count, args HAVING count(*) >= 2
"""

ASSIGN_FACTOR_IDS = """
SELECT CAST(9 + row_number() OVER (ORDER BY weight_id NULLS FIRST, func NULLS FIRST, predicate NULLS FIRST,
       edge_count NULLS FIRST, args NULLS FIRST) AS BIGINT) AS factor_id,
       weight_id, func, predicate, edge_count, args
FROM fg_factors
"""

MALFORMED_FACTOR_LINES = "WITH " + _PARSED + """
SELECT j.factor_id, j.args AS args_text, j.reason FROM judged j WHERE j.reason IS NOT NULL
"""

EXPLODE_FACTOR_ARGUMENTS = "WITH " + _PARSED + """
SELECT factor_id, weight_id, func, position, variable_id, positive FROM slots
"""

BUILD_EDGES = "WITH " + _PARSED + """
SELECT v.variable_id, v.is_evidence, v.initial_value, s.factor_id, s.func, w.weight, s.weight_id,
       s.position, s.positive
FROM slots s JOIN fg_weights w USING (weight_id) JOIN fg_variables v USING (variable_id)
"""

VARIABLE_DEGREES = "WITH " + _CLEAN + """
SELECT v.variable_id, CAST(coalesce(d.fc, 0) AS BIGINT) AS factor_count, CAST(coalesce(d.ec, 0) AS BIGINT) AS edge_count
FROM clean_variables v
LEFT JOIN (SELECT variable_id, count(DISTINCT factor_id) AS fc, count(*) AS ec FROM clean_edges GROUP BY variable_id) d
USING (variable_id)
"""

TOP_HUB_VARIABLES = "WITH " + _CLEAN + """,
deg AS (
  SELECT v.variable_id, CAST(coalesce(d.fc, 0) AS BIGINT) AS factor_count, CAST(coalesce(d.ec, 0) AS BIGINT) AS edge_count
  FROM clean_variables v
  LEFT JOIN (SELECT variable_id, count(DISTINCT factor_id) AS fc, count(*) AS ec FROM clean_edges GROUP BY variable_id) d
  USING (variable_id))
SELECT CAST(row_number() OVER (ORDER BY factor_count DESC, variable_id) AS INTEGER) AS rank,
       variable_id, factor_count, edge_count
FROM deg ORDER BY factor_count DESC, variable_id LIMIT 100
"""

GRAPH_SUMMARY = "WITH " + _CLEAN + """,
deg AS (SELECT v.variable_id, coalesce(d.fc, 0) AS fc FROM clean_variables v
        LEFT JOIN (SELECT variable_id, count(DISTINCT factor_id) AS fc FROM clean_edges GROUP BY variable_id) d
        USING (variable_id))
SELECT
  (SELECT count(*) FROM clean_variables)::BIGINT AS variables,
  (SELECT count(*) FILTER (WHERE is_evidence) FROM clean_variables)::BIGINT AS evidence,
  (SELECT count(*) FROM clean_factors)::BIGINT AS factors,
  (SELECT count(*) FROM clean_edges)::BIGINT AS edges,
  (SELECT max(fc) FROM deg)::BIGINT AS max_degree,
  (SELECT count(*) FILTER (WHERE fc = 0) FROM deg)::BIGINT AS isolated_variables,
  (SELECT count(*) FROM clean_weights)::BIGINT AS weights,
  ((SELECT count(*) FROM fg_weights WHERE weight_id NOT IN (SELECT weight_id FROM clean_weights))
   + (SELECT count(*) FROM fg_variables WHERE variable_id NOT IN (SELECT variable_id FROM clean_variables))
   + (SELECT count(*) FROM fg_factors) - (SELECT count(*) FROM clean_factors))::BIGINT AS quarantined_lines
"""

VARIABLE_COCLUSTER_PAIRS = "WITH " + _CLEAN + """
SELECT a.factor_id, a.variable_id, a.position, b.variable_id AS neighbor_id, b.position AS neighbor_position,
       b.is_evidence AS neighbor_is_evidence, b.initial_value AS neighbor_initial_value
FROM clean_edges a JOIN clean_edges b USING (factor_id)
"""

FACTOR_COCLUSTER_VALUES = "WITH " + _CLEAN + """
SELECT e.variable_id, e.factor_id, e.weight_id, e.weight, e.func, e.position, e.positive, w.value
FROM clean_edges e JOIN worlds w USING (variable_id) WHERE w.chain = 0 AND w.sweep = 0
"""

EVALUATE_FACTORS_STANDARD = "WITH " + _CLEAN + _STANDARD_VALUES + """
SELECT chain, sweep, factor_id, weight_id, weight, factor_value FROM std_values
"""

EVALUATE_CONNECTIVE_FACTORS = "WITH " + _CLEAN + _STANDARD_VALUES + """
SELECT chain, sweep, factor_id, func, weight_id, weight, factor_value FROM std_values WHERE func IN (1, 2, 3, 4)
"""

WORLD_ENERGY_STANDARD = "WITH " + _CLEAN + _STANDARD_VALUES + """
SELECT k.chain, k.sweep, CAST(coalesce(s.e, 0) AS DOUBLE) AS energy
FROM (SELECT DISTINCT chain, sweep FROM worlds) k
LEFT JOIN (SELECT chain, sweep, sum(weight * factor_value) AS e FROM std_values GROUP BY chain, sweep) s
USING (chain, sweep)
"""

EVALUATE_FACTORS_COMPAT = "WITH " + _CLEAN + _COMPAT_VALUES + """
SELECT chain, sweep, factor_id, weight_id, weight, factor_value FROM compat_values WHERE factor_value IS NOT NULL
"""

WORLD_SCORES = "WITH " + _CLEAN + _COMPAT_VALUES + """
SELECT k.chain, k.sweep, CAST(coalesce(s.score, 0) AS DOUBLE) AS score
FROM (SELECT DISTINCT chain, sweep FROM worlds) k
LEFT JOIN (SELECT chain, sweep, sum(weight * factor_value) AS score FROM compat_values
           WHERE factor_value IS NOT NULL GROUP BY chain, sweep) s
USING (chain, sweep)
"""

WEIGHT_SATISFACTION_RATES = "WITH " + _CLEAN + _STANDARD_VALUES + """
SELECT f.weight_id, CAST(f.n AS BIGINT) AS factor_count, s.share AS satisfied_share
FROM (SELECT weight_id, count(*) AS n FROM clean_factors GROUP BY weight_id) f
JOIN (SELECT weight_id, avg(factor_value) AS share FROM std_values WHERE sweep BETWEEN 2 AND 5 GROUP BY weight_id) s
USING (weight_id)
"""

INITIAL_WORLD = "WITH " + _CLEAN + """
SELECT CAST(c.chain AS INTEGER) AS chain, CAST(0 AS INTEGER) AS sweep, v.variable_id,
  CASE WHEN v.is_evidence THEN v.initial_value ELSE floor(
    (CAST(CAST(concat('0x', substr(md5(concat_ws(':', 42, c.chain, 0, v.variable_id)), 1, 13)) AS BIGINT) AS DOUBLE) + 0.5)
    / 4503599627370496 * v.cardinality) END AS value
FROM clean_variables v, (VALUES (0), (1)) AS c(chain)
"""

LEARN_WEIGHTS_COMPAT = "WITH " + _CLEAN + """
SELECT w.weight_id, w.is_fixed,
       CASE WHEN t.s IS NOT NULL THEN -(CAST(0.1 AS DOUBLE) * t.s) ELSE w.weight END AS weight
FROM clean_weights w
LEFT JOIN (SELECT variable_id AS weight_id, sum(value) AS s FROM worlds
           WHERE chain = 0 AND sweep BETWEEN 0 AND 3 GROUP BY variable_id) t
USING (weight_id)
"""

SAMPLE_MARGINALS = """
WITH w AS (SELECT DISTINCT chain, sweep, variable_id, value FROM fg_worlds WHERE sweep BETWEEN 2 AND 5)
SELECT variable_id, CAST(count(*) FILTER (WHERE value = 1) AS DOUBLE) / count(*) AS probability
FROM w GROUP BY variable_id
"""

CHAIN_AGREEMENT = """
WITH w AS (SELECT DISTINCT chain, sweep, variable_id, value FROM fg_worlds WHERE sweep BETWEEN 2 AND 5),
p AS (SELECT variable_id, chain, CAST(count(*) FILTER (WHERE value = 1) AS DOUBLE) / count(*) AS p
      FROM w GROUP BY variable_id, chain)
SELECT variable_id, CAST(count(*) AS INTEGER) AS chains, min(p) AS min_probability, max(p) AS max_probability,
       max(p) - min(p) AS spread
FROM p GROUP BY variable_id
"""

RUNNING_MARGINALS = """
WITH w AS (SELECT DISTINCT chain, sweep, variable_id, value FROM fg_worlds WHERE sweep BETWEEN 2 AND 5),
per AS (SELECT variable_id, sweep, count(*) AS n, count(*) FILTER (WHERE value = 1) AS ones
        FROM w GROUP BY variable_id, sweep),
firsts AS (SELECT variable_id, min(sweep) AS f FROM per GROUP BY variable_id),
grid AS (SELECT variable_id, s.sweep FROM firsts, (VALUES (2), (3), (4), (5)) AS s(sweep) WHERE s.sweep >= f)
SELECT g.variable_id, CAST(g.sweep AS INTEGER) AS sweep,
       CAST(sum(coalesce(p.ones, 0)) OVER win AS DOUBLE) / sum(coalesce(p.n, 0)) OVER win AS probability
FROM grid g LEFT JOIN per p ON p.variable_id = g.variable_id AND p.sweep = g.sweep
WINDOW win AS (PARTITION BY g.variable_id ORDER BY g.sweep ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

WORLDS_WIDE = """
WITH w AS (SELECT DISTINCT chain, sweep, variable_id, value FROM fg_worlds WHERE sweep BETWEEN 0 AND 5)
SELECT chain, variable_id,
  max(CASE WHEN sweep = 0 THEN value END) AS sw0, max(CASE WHEN sweep = 1 THEN value END) AS sw1,
  max(CASE WHEN sweep = 2 THEN value END) AS sw2, max(CASE WHEN sweep = 3 THEN value END) AS sw3,
  max(CASE WHEN sweep = 4 THEN value END) AS sw4, max(CASE WHEN sweep = 5 THEN value END) AS sw5
FROM w GROUP BY chain, variable_id
"""

SELECT_RETAINED_SWEEPS_COMPAT = """
SELECT DISTINCT chain, sweep, variable_id, value FROM fg_worlds WHERE sweep IN (0, 2)
"""

SELECT_RETAINED_SWEEPS_STANDARD = """
SELECT DISTINCT chain, sweep, variable_id, value FROM fg_worlds WHERE sweep IN (2, 4)
"""

EVIDENCE_CONFLICTS = """
WITH f AS (SELECT DISTINCT ON (obs_id) * FROM fg_evidence_feed),
v AS (SELECT * FROM f WHERE lower(trim(action)) = 'set' AND value IN (0, 1))
SELECT variable_id, CAST(count(*) AS BIGINT) AS labels,
       CAST(count(*) FILTER (WHERE value = 1) AS BIGINT) AS true_labels,
       CAST(count(*) FILTER (WHERE value = 0) AS BIGINT) AS false_labels,
       CAST(count(DISTINCT lower(trim(labeler))) AS BIGINT) AS labelers
FROM v GROUP BY variable_id
HAVING count(*) FILTER (WHERE value = 1) > 0 AND count(*) FILTER (WHERE value = 0) > 0
"""

LATE_EVIDENCE_REPORT = """
WITH f AS (SELECT DISTINCT ON (obs_id) *, epoch_us(received_at) - epoch_us(observed_at) AS d FROM fg_evidence_feed)
SELECT lower(trim(labeler)) AS labeler, CAST(count(DISTINCT obs_id) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE d > 3600000000) AS BIGINT) AS late,
       max(CAST(d AS DOUBLE) / 1000000.0) AS max_delay_seconds
FROM f GROUP BY lower(trim(labeler))
"""

EVIDENCE_UPSERT = "WITH " + _CLEAN + """,
f AS (SELECT DISTINCT ON (obs_id) *, lower(trim(action)) AS act FROM fg_evidence_feed),
valid AS (SELECT f.* FROM f JOIN clean_variables v USING (variable_id)
          WHERE act = 'retract' OR (act = 'set' AND value IN (0, 1))),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY variable_id ORDER BY observed_at DESC, obs_id DESC) AS r
                       FROM valid) WHERE r = 1)
SELECT v.variable_id,
       CASE WHEN w.act = 'set' THEN TRUE WHEN w.act = 'retract' THEN FALSE ELSE v.is_evidence END AS is_evidence,
       CASE WHEN w.act = 'set' THEN w.value ELSE v.initial_value END AS initial_value,
       w.obs_id AS last_obs_id
FROM clean_variables v LEFT JOIN win w USING (variable_id)
"""

VALIDATE_GRAPH = "WITH " + _PARSED + """,
w_lines AS (SELECT DISTINCT weight_id, is_fixed, weight FROM fg_weights),
v_lines AS (SELECT DISTINCT variable_id, is_evidence, initial_value, data_type, cardinality FROM fg_variables)
SELECT DISTINCT issue, entity_id FROM (
  SELECT 'malformed_args' AS issue, factor_id AS entity_id FROM judged WHERE reason IS NOT NULL
  UNION ALL SELECT 'unknown_weight', factor_id FROM numbered WHERE weight_id NOT IN (SELECT weight_id FROM fg_weights)
  UNION ALL SELECT 'unknown_variable', factor_id FROM slots
            WHERE variable_id NOT IN (SELECT variable_id FROM fg_variables)
  UNION ALL SELECT 'unknown_function', factor_id FROM numbered WHERE func IS NULL OR func NOT BETWEEN 0 AND 4
  UNION ALL SELECT 'wrong_arity', j.factor_id FROM judged j LEFT JOIN pairs p USING (factor_id)
            WHERE (j.func = 4 AND p.arity <> 1) OR j.edge_count IS NULL OR j.edge_count <> p.arity
  UNION ALL SELECT 'duplicate_weight', weight_id FROM w_lines GROUP BY weight_id HAVING count(*) > 1
  UNION ALL SELECT 'null_weight', weight_id FROM fg_weights WHERE is_fixed IS NULL OR weight IS NULL
  UNION ALL SELECT 'duplicate_variable', variable_id FROM v_lines GROUP BY variable_id HAVING count(*) > 1
  UNION ALL SELECT 'null_variable', variable_id FROM fg_variables
            WHERE is_evidence IS NULL OR initial_value IS NULL OR cardinality IS NULL
  UNION ALL SELECT 'non_boolean', variable_id FROM fg_variables
            WHERE cardinality <> 2 OR (is_evidence AND initial_value NOT IN (0, 1))
)
"""

# Query name -> reference SQL.
BY_QUERY = {
    "read_weights": READ_WEIGHTS,
    "read_variables": READ_VARIABLES,
    "weight_usage": WEIGHT_USAGE,
    "duplicate_factor_lines": DUPLICATE_FACTOR_LINES,
    "assign_factor_ids": ASSIGN_FACTOR_IDS,
    "malformed_factor_lines": MALFORMED_FACTOR_LINES,
    "explode_factor_arguments": EXPLODE_FACTOR_ARGUMENTS,
    "build_edges": BUILD_EDGES,
    "validate_graph": VALIDATE_GRAPH,
    "variable_degrees": VARIABLE_DEGREES,
    "top_hub_variables": TOP_HUB_VARIABLES,
    "graph_summary": GRAPH_SUMMARY,
    "variable_cocluster_pairs": VARIABLE_COCLUSTER_PAIRS,
    "factor_cocluster_values": FACTOR_COCLUSTER_VALUES,
    "evaluate_factors_standard": EVALUATE_FACTORS_STANDARD,
    "evaluate_connective_factors": EVALUATE_CONNECTIVE_FACTORS,
    "evaluate_factors_compat": EVALUATE_FACTORS_COMPAT,
    "world_scores": WORLD_SCORES,
    "world_energy_standard": WORLD_ENERGY_STANDARD,
    "weight_satisfaction_rates": WEIGHT_SATISFACTION_RATES,
    "initial_world": INITIAL_WORLD,
    "learn_weights_compat": LEARN_WEIGHTS_COMPAT,
    "sample_marginals": SAMPLE_MARGINALS,
    "chain_agreement": CHAIN_AGREEMENT,
    "running_marginals": RUNNING_MARGINALS,
    "worlds_wide": WORLDS_WIDE,
    "select_retained_sweeps_compat": SELECT_RETAINED_SWEEPS_COMPAT,
    "select_retained_sweeps_standard": SELECT_RETAINED_SWEEPS_STANDARD,
    "evidence_conflicts": EVIDENCE_CONFLICTS,
    "late_evidence_report": LATE_EVIDENCE_REPORT,
    "evidence_upsert": EVIDENCE_UPSERT,
}
