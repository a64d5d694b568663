"""Helpers that render the reference SQL kept beside each job.

The SQL states what a job returns in plain DuckDB-compatible SQL over the
catalog tables registered as views under their own names; tests compare the
jobs with it.
"""

from __future__ import annotations

from tablescope.functions.missing import MISSING_TOKENS
from tablescope.functions.patterns import BOOLEAN_PATTERN, INTEGER_PATTERN, NUMBER_PATTERN


def quote_ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def quote_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


TOKEN_LIST = "(" + ", ".join(quote_text(t) for t in MISSING_TOKENS) + ")"

# The type patterns in RE2 syntax: '$' ends the text there as '\z' does in Java.
SQL_INTEGER = quote_text(INTEGER_PATTERN.replace(r"\z", "$"))
SQL_NUMBER = quote_text(NUMBER_PATTERN.replace(r"\z", "$"))
SQL_BOOLEAN = quote_text(BOOLEAN_PATTERN.replace(r"\z", "$"))


def text_missing(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} IN {TOKEN_LIST})"


def float_missing(expr: str) -> str:
    return f"({expr} IS NULL OR isnan({expr}))"


def null_token(expr: str) -> str:
    return f"(CASE WHEN {expr} IN {TOKEN_LIST} THEN NULL ELSE {expr} END)"


def missing_counts_sql(table: str, columns: list[tuple[str, str]], group: str | None = None) -> str:
    """Per-column missing counts; ``columns`` pairs each name with 'text',
    'float' or 'typed' and carries table positions in list order."""
    parts = []
    for position, (name, mode) in enumerate(columns):
        if name == group:
            continue
        c = quote_ident(name)
        test = text_missing(c) if mode == "text" else float_missing(c) if mode == "float" else f"({c} IS NULL)"
        key = f"{quote_ident(group)}, " if group else ""
        tail = f" GROUP BY {quote_ident(group)}" if group else ""
        parts.append(
            f"SELECT {key}{position} AS position, {quote_text(name)} AS column_name, "
            f"count(*) FILTER (WHERE {test}) AS missing FROM {table}{tail}"
        )
    return "\nUNION ALL\n".join(parts)


def text_bytes_sql(v: str) -> str:
    """Bytes of a non-null text cell held as a Python str."""
    return (
        f"CASE WHEN strlen({v}) = length({v}) THEN 49 + length({v}) "
        f"WHEN regexp_matches({v}, '^[\\x00-\\xff]*$') THEN 65 + length({v}) "
        f"WHEN NOT regexp_matches({v}, '[\\x{{10000}}-\\x{{10ffff}}]') THEN 66 + 2 * length({v}) "
        f"ELSE 68 + 4 * length({v}) END"
    )


def text_evidence_sql(table: str, names: list[str]) -> str:
    """Per-column evidence of text columns: counts and summed text bytes."""
    parts = []
    for position, name in enumerate(names):
        v = null_token(quote_ident(name))
        is_int = f"regexp_matches({v}, {SQL_INTEGER})"
        trimmed = f"regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"
        parts.append(
            f"SELECT {position} AS position, {quote_text(name)} AS column_name, count(*) AS n, count({v}) AS present, "
            f"count(*) FILTER (WHERE {is_int}) AS ints, "
            f"count(*) FILTER (WHERE {is_int} AND TRY_CAST({trimmed} AS BIGINT) IS NOT NULL) AS i64, "
            f"count(*) FILTER (WHERE {is_int} AND TRY_CAST({trimmed} AS HUGEINT) BETWEEN 0 AND 18446744073709551615) AS u64, "
            f"count(*) FILTER (WHERE regexp_matches({v}, {SQL_NUMBER})) AS nums, "
            f"count(*) FILTER (WHERE regexp_matches({v}, {SQL_BOOLEAN})) AS bools, "
            f"coalesce(sum({text_bytes_sql(v)}), 0) AS text_bytes FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


LABEL_SQL = (
    "CASE WHEN n = 0 THEN 'object' WHEN present = 0 THEN 'float64' "
    "WHEN ints = present THEN (CASE WHEN i64 = present THEN (CASE WHEN present = n THEN 'int64' ELSE 'float64' END) "
    "WHEN u64 = present AND present = n THEN 'uint64' ELSE 'object' END) "
    "WHEN nums = present THEN 'float64' "
    "WHEN bools = present THEN (CASE WHEN present = n THEN 'bool' ELSE 'object' END) ELSE 'object' END"
)


def text_memory_sql(table: str, names: list[str]) -> str:
    """Bytes of each text column under the fixed size model, by its label."""
    bytes_expr = (
        "CASE WHEN dtype IN ('int64', 'uint64', 'float64') THEN 8 * n WHEN dtype = 'bool' THEN n "
        "WHEN present > 0 AND bools = present THEN 32 * (n - present) + 36 * present "
        "ELSE 32 * (n - present) + text_bytes END"
    )
    return (
        f"WITH ev AS (\n{text_evidence_sql(table, names)}\n), labelled AS (SELECT *, {LABEL_SQL} AS dtype FROM ev)\n"
        f"SELECT CAST(position AS INTEGER) AS position, column_name, CAST({bytes_expr} AS BIGINT) AS bytes FROM labelled"
    )


def text_inference_sql(table: str, names: list[str]) -> str:
    """Label, kind and target type of each text column from all its cells."""
    evidence = text_evidence_sql(table, names)
    return (
        f"WITH ev AS (\n{evidence}\n), labelled AS (SELECT *, {LABEL_SQL} AS dtype FROM ev)\n"
        "SELECT CAST(position AS INTEGER) AS position, column_name, dtype, "
        "CASE WHEN dtype IN ('int64', 'uint64', 'float64') THEN 'numeric' ELSE 'categorical' END AS kind, "
        "CASE dtype WHEN 'int64' THEN 'BIGINT' WHEN 'uint64' THEN 'DECIMAL(20,0)' WHEN 'float64' THEN 'DOUBLE' "
        "WHEN 'bool' THEN 'BOOLEAN' ELSE (CASE WHEN present > 0 AND bools = present THEN 'BOOLEAN' ELSE 'STRING' END) END "
        "AS spark_type FROM labelled"
    )


def typed_text(name: str, spark_type: str, fold_zero: bool = True) -> str:
    """A text column converted to ``spark_type``; with ``fold_zero`` -0.0 becomes 0.0."""
    v = null_token(quote_ident(name))
    if spark_type == "DOUBLE":
        return f"(TRY_CAST({v} AS DOUBLE) + 0.0)" if fold_zero else f"TRY_CAST({v} AS DOUBLE)"
    if spark_type == "BIGINT":
        return f"TRY_CAST({v} AS BIGINT)"
    if spark_type == "BOOLEAN":
        return f"(lower({v}) = 'true')"
    return v
