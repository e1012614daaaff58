"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shelfwise.functions.expressions import (
    AS_OF,
    as_of_lit,
    json_int,
    json_string,
    parse_iso_utc,
    rank_within,
    stock_status,
    top_k,
)

__all__ = ["AS_OF", "as_of_lit", "json_int", "json_string", "parse_iso_utc", "rank_within",
           "stock_status", "top_k"]
