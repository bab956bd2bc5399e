"""Plain-SQL statements of what each job returns, for checking the Spark plans.

Each ``<name>.sql`` file beside this module states one result as a single
SELECT over the raw extracts (registered as views under their own names) or
over other results named in a leading ``-- uses: a, b`` line.  The SQL is
written for DuckDB and follows the definitions literally (window functions,
pairings), so it is an independent statement of the result, not a copy of the
Spark plan.  :func:`statement` inlines the dependencies as common table
expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent


@cache
def _read(name: str) -> tuple[tuple[str, ...], str]:
    text = (_DIR / f"{name}.sql").read_text()
    uses: tuple[str, ...] = ()
    body_lines = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- uses:"):
            uses = tuple(u.strip() for u in stripped[len("-- uses:"):].split(",") if u.strip())
        elif stripped.startswith("--") and not body_lines:
            continue
        else:
            body_lines.append(line)
    return uses, "\n".join(body_lines).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _order(name: str, seen: list[str]) -> None:
    for dep in _read(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """One self-contained SQL statement for result ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = _read(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
