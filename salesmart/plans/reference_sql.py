"""Reference SQL of the reports, used to test them on DuckDB.

Each ``sql/<name>.sql`` file computes one result over the lake tables registered as views under
their own names. A first line ``-- uses: a, b`` names other files whose results it reads; they are
prepended as common table expressions, dependencies first.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _read(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: tuple[str, ...] = ()
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        uses = tuple(u.strip() for u in first[len("-- uses:") :].split(",") if u.strip())
    return uses, text


def _order(name: str, seen: list[str]) -> None:
    for dep in _read(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The self-contained SQL text of ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = "\n".join(line for line in _read(name)[1].strip().splitlines() if not line.startswith("--"))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1].strip()}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
