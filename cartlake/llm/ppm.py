"""Byte-level prediction by partial matching (PPM; Cleary and Witten, 1984), with the context trie stored as DataFrames.

An *event* is a byte and its ``order`` preceding bytes, packed into an integer key with the oldest byte least
significant. Shifting out that byte gives the event's node in the next lower-order context, so each trie level is a
table of these keys. A context has at most 256 nodes and a node at most 256 children, so no input can cause key skew.

A byte is encoded in the highest-order context in which it was observed, after an escape from each higher order. Escape
probabilities use method D, which discounts each distinct byte by half a count. Bytes observed in a higher-order context
are excluded from the lower-order one, and a lower-order context counts a byte once for each higher-order context in
which it was novel (update exclusion).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from cartlake.llm.ragged import Ragged
from cartlake.llm.words import pack_bytes, to_padded_bytes

MAX_ORDER = 6
ALPHABET_SIZE = 256

# This byte never occurs in UTF-8. It pads the initial context and serves as the end-of-text marker.
BOUNDARY = b"\xff"


def events(texts: pa.Array, order: int) -> Ragged:
    """Return the events of each ASCII-lowercased text: one per byte, plus one for the end-of-text marker."""
    padded = to_padded_bytes(
        pc.ascii_lower(texts), before=BOUNDARY * order, after=BOUNDARY
    )
    return Ragged(
        pack_bytes(padded.values, order + 1).view(np.int64), padded.bounds
    ).without_last(order)


def with_log_probability(event_counts: DataFrame, order: int) -> DataFrame:
    """Add a base-10 ``log_probability`` column to distinct events, each with a ``key`` and a training ``count``.

    Include events that need a score but do not occur in training with a count of 0.
    """
    log_prob_sql = _log_probability_sql("count", "total", "kinds", "after_escape")
    return _with_context_stats(event_counts, order).selectExpr(
        *event_counts.columns, f"{log_prob_sql} AS log_probability"
    )


def _log_probability_sql(
    count: str, total: str, n_distinct: str, backoff_log_prob: str
) -> str:
    """Build SQL for a byte's log probability in a context with ``total`` observations of ``n_distinct`` bytes."""
    return f"""CASE
        WHEN {count} > 0 THEN log10(({count} - 0.5D) / ({total}))
        WHEN {n_distinct} > 0 THEN log10(0.5D * ({n_distinct}) / ({total})) + {backoff_log_prob}
        ELSE {backoff_log_prob}
    END"""


def _with_context_stats(event_counts: DataFrame, depth: int) -> DataFrame:
    """Add context statistics to each node, plus the backoff log probability for bytes unseen in that context."""
    context_window = f"OVER (PARTITION BY key & {256**depth - 1})"
    context_stats = [
        f"sum(count) {context_window} AS total",
        f"count_if(count > 0) {context_window} AS kinds",
    ]
    if depth == 0:
        return event_counts.selectExpr("*", *context_stats).selectExpr(
            "*", f"-log10({ALPHABET_SIZE} - kinds) AS after_escape"
        )
    lower_order_counts = event_counts.groupBy(shiftright("key", 8).alias("key")).agg(
        expr("count_if(count > 0) AS count")
    )
    lower_order_stats = _with_context_stats(lower_order_counts, depth - 1).selectExpr(
        "struct(*) AS shorter"
    )
    backoff_sql = _log_probability_sql(
        "shorter.count",
        "shorter.total - excluded",
        "shorter.kinds - kinds",
        "shorter.after_escape",
    )
    return (
        event_counts.join(lower_order_stats, expr("shiftright(key, 8) = shorter.key"))
        .selectExpr(
            "*",
            *context_stats,
            f"sum(IF(count > 0, shorter.count, 0)) {context_window} AS excluded",
        )
        .selectExpr(
            *event_counts.columns,
            "total",
            "kinds",
            f"IF(count > 0, NULL, {backoff_sql}) AS after_escape",
        )
    )
