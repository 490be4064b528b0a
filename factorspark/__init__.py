"""Factor-graph inference and weight learning as Spark DataFrame jobs.

A factor graph arrives as three tables (weights, variables, factor lines).
The library cleans and numbers them, builds the bipartite edge table, samples
possible worlds with reproducible parallel Gibbs sampling, learns weights from
evidence and returns each variable's marginal probability.  Every step is a
DataFrame plan, so the graph never has to fit on one machine.

Sub-packages:

* ``functions`` – column expressions shared by the operators: keyed uniform
  draws, argument-text parsing and factor truth functions.
* ``sources``   – readers and writers of the graph tables and the graphs
  derived from the documents and supply tables.
* ``operators`` – the table operators (cleaning, joins, evaluation,
  sampling, colouring, components, learning, evidence merging).
* ``plans``     – end-to-end jobs that chain the operators.
* ``streaming`` – Structured Streaming intake of factor lines, evidence and
  sampled worlds.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
