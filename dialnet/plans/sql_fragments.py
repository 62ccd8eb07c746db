"""DuckDB expressions used by the SQL statements of the job results.

The SQL constants next to each job state its result over views named
``call_pairs``, ``accounts``, ``blacklist`` and ``seed_lines``; the tests run
them with DuckDB and compare.  These helpers spell the shared column rules
once: call-time parsing, phone identities and seed-line fields.
"""

from __future__ import annotations


def call_time(col: str) -> str:
    """14-digit yyyyMMddHHmmss value as a timestamp, else NULL."""
    s = f"CAST({col} AS VARCHAR)"
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{14}}') "
            f"THEN try_strptime({s}, '%Y%m%d%H%M%S') END)")


def call_time_folded(col: str) -> str:
    """The call time with month 01 and seconds 00 forced."""
    s = f"CAST({col} AS VARCHAR)"
    folded = f"substr({s}, 1, 4) || '01' || substr({s}, 7, 6) || '00'"
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{14}}') "
            f"THEN try_strptime({folded}, '%Y%m%d%H%M%S') END)")


def trim_edges(col: str) -> str:
    """Strip characters U+0000..U+0020 from both ends."""
    return f"regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def digit_id(col: str) -> str:
    """ASCII digits concatenated and read as BIGINT, else NULL."""
    return f"TRY_CAST(NULLIF(regexp_replace({col}, '[^0-9]', '', 'g'), '') AS BIGINT)"


def numeric_id(col: str) -> str:
    """Optional sign then ASCII digits, read as BIGINT, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END)"


def normal_phone(col: str) -> str:
    """Canonical digit string: see ``dialnet.functions.phones.normal_phone``."""
    s = f"regexp_replace(regexp_replace({trim_edges(col)}, '[ \\t\\-()]', '', 'g'), '^\\+', '')"
    s = f"(CASE WHEN regexp_full_match({s}, '86[0-9]{{11}}') THEN substr({s}, 3) ELSE {s} END)"
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN {s} END)"


def utc(ts: str) -> str:
    """A zoned timestamp column as UTC wall clock."""
    return f"({ts} AT TIME ZONE 'UTC')"


# Seed lines: (phone, uuid, cutoff) of lines with >= 5 fields and a phone.
SEED_ROWS = """
seed_fields AS (SELECT line, string_split(line, chr(9)) AS f FROM seed_lines),
seed_rows AS (SELECT f[5] AS phone, f[1] AS uuid,
                     try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS cutoff
              FROM seed_fields WHERE len(f) >= 5 AND f[5] <> '')"""
