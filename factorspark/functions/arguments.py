"""Parsing of a factor line's argument text.

The text looks like ``[17, true, 40, false]``: the outer characters are
dropped whatever they are, the rest is split on commas, tokens at even
positions are 64-bit variable ids and tokens at odd positions are polarity
flags (``true``/``false``, any case).  Everything here is a built-in column
expression, so parsing stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ARG_TYPE = "array<struct<variable_id:bigint,positive:boolean>>"

# Reasons a line is malformed, in the order they are checked.
MALFORMED_REASONS = ("null_args", "too_few_tokens", "odd_tokens", "bad_id", "bad_flag")


def strip_ws(col: Column) -> Column:
    """Trim white space (not only blanks) from both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def argument_tokens(text: Column) -> Column:
    """Tokens between the outer characters, each trimmed."""
    inner = F.regexp_extract(text, r"(?s)^\s*\S\s*(.*\S|)\s*\S\s*$", 1)
    return F.split(F.regexp_replace(inner, r"\s*,\s*", ","), ",")


def parse_argument_text(text: Column) -> Column:
    """Struct of ``reason``, why the text can't be parsed or NULL, and ``args``, the pairs or NULL.

    The text is taken apart once, so the work grows with its length.
    """

    def failed(reason: str) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(None).cast(ARG_TYPE).alias("args"))

    def judged(pairs: Column) -> Column:
        return (
            F.when(F.exists(pairs, lambda p: p["variable_id"].isNull()), failed("bad_id"))
            .when(F.exists(pairs, lambda p: p["positive"].isNull()), failed("bad_flag"))
            .otherwise(F.struct(F.lit(None).cast("string").alias("reason"), pairs.alias("args")))
        )

    def paired(tokens: Column) -> Column:
        def pair(i: Column) -> Column:
            number, flag = F.get(tokens, i * 2), F.lower(F.get(tokens, i * 2 + 1))
            return F.struct(
                F.when(number.rlike(r"^-?[0-9]+$"), number.try_cast("bigint")).alias("variable_id"),
                F.when(flag == "true", True).when(flag == "false", False).alias("positive"),
            )

        n = F.size(tokens)
        return (
            F.when(tokens.isNull(), failed("null_args"))
            .when(n < 2, failed("too_few_tokens"))
            .when(n % 2 == 1, failed("odd_tokens"))
            .otherwise(_bound(F.transform(F.sequence(F.lit(0), (n / 2).cast("int") - 1), pair), judged))
        )

    return _bound(argument_tokens(text), paired)


def format_arguments(args: Column) -> Column:
    """Write parsed arguments back as text, e.g. ``[17, true, 40, false]``."""
    tokens = F.transform(
        args,
        lambda a: F.concat(
            a["variable_id"].cast("string"),
            F.lit(", "),
            F.when(a["positive"], F.lit("true")).otherwise(F.lit("false")),
        ),
    )
    return F.concat(F.lit("["), F.array_join(tokens, ", "), F.lit("]"))
