"""Identifiers carried in workflow log file paths.

A worker writes ``<root>/<host>/dag_id=<dag>_____run_id=<run>_____task_id=<task>_____attempt=<n>.log``.
Five underscores stand for a directory separator. Ids are found by their
``name=`` markers at the start of a segment (the first such segment wins), so
deeper or shallower roots do not matter; a missing marker gives null.
Characters such as '+', ':' and spaces in run ids are kept as written.

Everything is plain substring search (no regular expressions), because it
runs once per log line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "_____"


def _segments(path: Column) -> Column:
    """The path with separators normalised and a leading '/', so every
    segment, the first included, follows a '/'."""
    return F.concat(F.lit("/"), F.replace(path, F.lit(SEPARATOR), F.lit("/")))


def _after(p: Column, marker: str) -> tuple[Column, Column]:
    """(position of '/marker=', text after it up to the next '/')."""
    needle = f"/{marker}="
    pos = F.instr(p, needle)
    rest = F.substring_index(F.substr(p, pos + F.lit(len(needle))), "/", 1)
    return pos, rest


def marker_value(path: Column, name: str) -> Column:
    """Text after segment-leading ``name=`` up to the next '/' or the end."""
    pos, rest = _after(_segments(path), name)
    return F.when(pos > 0, rest)


def host_name(path: Column) -> Column:
    """The segment just before the one starting 'dag_id='."""
    p = _segments(path)
    pos = F.instr(p, "/dag_id=")
    before = F.substr(p, F.lit(1), pos - F.lit(1))
    return F.when(pos > 1, F.substring_index(before, "/", -1))


def attempt_number(path: Column) -> Column:
    """The integer after 'attempt=' up to '.log'; null when absent."""
    pos, rest = _after(_segments(path), "attempt")
    return F.when((pos > 0) & (F.instr(rest, ".log") > 0),
                  F.substring_index(rest, ".log", 1).try_cast("int"))


def log_path_ids(path: Column) -> dict[str, Column]:
    """host_name, dag_id, run_id, task_id and attempt of a log file path."""
    return {
        "host_name": host_name(path),
        "dag_id": marker_value(path, "dag_id"),
        "run_id": marker_value(path, "run_id"),
        "task_id": marker_value(path, "task_id"),
        "attempt": attempt_number(path),
    }
