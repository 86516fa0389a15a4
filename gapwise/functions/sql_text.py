"""DuckDB SQL fragments for stating expected results as plain SQL.

The query modules keep, beside each DataFrame job, a SQL constant that computes the same result over
the project tables registered as views under their own names. These fragments spell out the shared
pieces of those constants: reading and coercing JSON fields, the latest run, rounding.
"""

from __future__ import annotations

from gapwise.functions.coerce import DOUBLE_TEXT, INT_TEXT


def jtext(record: str, name: str) -> str:
    """A field as text: string content, or a number's text; NULL for JSON null or missing."""
    return f"json_extract_string({record}, '$.{name}')"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def jdouble(record: str, name: str) -> str:
    """The double coercion of :mod:`gapwise.functions.coerce`, in DuckDB."""
    t = _trim(jtext(record, name))
    return (
        f"(CASE json_type({record}, '$.{name}') "
        f"WHEN 'VARCHAR' THEN (CASE WHEN {t} = 'NaN' THEN 'NaN'::DOUBLE "
        f"WHEN regexp_matches({t}, '{DOUBLE_TEXT}') "
        f"THEN TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) END) "
        f"WHEN 'BOOLEAN' THEN (CASE WHEN {jtext(record, name)} = 'true' THEN 1.0 ELSE 0.0 END) "
        f"WHEN 'BIGINT' THEN TRY_CAST({jtext(record, name)} AS DOUBLE) "
        f"WHEN 'UBIGINT' THEN TRY_CAST({jtext(record, name)} AS DOUBLE) "
        f"WHEN 'DOUBLE' THEN TRY_CAST({jtext(record, name)} AS DOUBLE) END)"
    )


def _jinteger(record: str, name: str, sql_type: str) -> str:
    t = _trim(jtext(record, name))
    return (
        f"(CASE json_type({record}, '$.{name}') "
        f"WHEN 'VARCHAR' THEN (CASE WHEN regexp_matches({t}, '{INT_TEXT}') "
        f"THEN TRY_CAST({t} AS {sql_type}) END) "
        f"WHEN 'BOOLEAN' THEN (CASE WHEN {jtext(record, name)} = 'true' THEN 1 ELSE 0 END) "
        f"WHEN 'BIGINT' THEN TRY_CAST({jtext(record, name)} AS {sql_type}) "
        f"WHEN 'UBIGINT' THEN TRY_CAST({jtext(record, name)} AS {sql_type}) "
        f"WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({jtext(record, name)} AS DOUBLE)) AS {sql_type}) END)"
    )


def jint(record: str, name: str) -> str:
    """The 32-bit integer coercion of :mod:`gapwise.functions.coerce`, in DuckDB."""
    return _jinteger(record, name, "INTEGER")


def jbigint(record: str, name: str) -> str:
    """The 64-bit integer coercion of :mod:`gapwise.functions.coerce`, in DuckDB."""
    return _jinteger(record, name, "BIGINT")


def round1(expr: str) -> str:
    """One decimal, halves away from zero, never negative zero."""
    return f"(round(({expr}) * 10) / 10 + 0.0)"


# The latest run over both sources, as a scalar subquery.
LATEST_RUN = "(SELECT max(run_date) FROM snapshot_files)"
