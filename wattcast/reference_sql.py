"""Reference SQL for the jobs, as DuckDB statements over the landed tables.

Each ``<name>.sql`` file beside the code of a job holds one SELECT that states
what the job returns, written independently of the Spark code. A file may
start with ``-- uses: a, b`` (the steps it reads) and ``-- order: ...`` (a
result order that is part of the answer). ``statement(name)`` assembles a
step and everything it uses into one ``WITH`` statement; the landed tables are
expected as views under their own names. The tests run these statements
against the same Parquet files and compare them with the Spark jobs.
"""

from __future__ import annotations

import functools
import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parent


@functools.lru_cache(maxsize=None)
def _index() -> dict[str, pathlib.Path]:
    return {p.stem: p for p in ROOT.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_index())


def _header(text: str, key: str) -> list[str]:
    m = re.search(rf"^--\s*{key}:\s*(.+)$", text, re.MULTILINE)
    return [x.strip() for x in m.group(1).split(",")] if m else []


def _body(name: str) -> str:
    return _index()[name].read_text()


def _closure(name: str, seen: list[str]) -> None:
    for dep in _header(_body(name), "uses"):
        if dep not in seen:
            _closure(dep, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """One DuckDB statement computing step ``name``."""
    order: list[str] = []
    _closure(name, order)
    ctes = ",\n".join(f"{n} AS (\n{_body(n).strip()}\n)" for n in order)
    tail = f"SELECT * FROM {name}"
    sort = _header(_body(name), "order")
    if sort:
        tail += " ORDER BY " + ", ".join(sort)
    return f"WITH {ctes}\n{tail}"
