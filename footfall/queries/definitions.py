"""The SQL definitions of the queries, in DuckDB's dialect, over views named as the input tables.

They state what a query returns as directly as SQL can, with no thought for scale, and the tests
compare the two. A first line ``-- builds on: a, b`` names other definitions used as tables.
"""

from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_DEPENDENCY_PREFIX = "-- builds on:"


def build_sql(name: str) -> str:
    """One self-contained statement that computes the query ``name``."""
    steps: dict[str, str] = {}

    def include(step: str) -> None:
        text = _FILES[step].read_text(encoding="utf-8")
        if text.startswith(_DEPENDENCY_PREFIX):
            for earlier in (
                text.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
            ):
                include(earlier.strip())
        steps.setdefault(step, text)

    include(name)
    tables = ",\n".join(f"{step} AS (\n{text})" for step, text in steps.items())
    return f"WITH {tables}\nSELECT * FROM {name}"


def has_sql(name: str) -> bool:
    """Whether the query ``name`` has a SQL definition."""
    return name in _FILES
