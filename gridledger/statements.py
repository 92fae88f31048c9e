"""Reference SQL queries that define the expected output of the jobs.

Most jobs have an adjacent ``.sql`` file in DuckDB's dialect, written for clarity rather than
scale. The tests compare each job with its reference query. Within a file, ``$name`` expands to the
query in ``name.sql`` and ``$whitespace`` to the whitespace characters.
"""

from functools import cache
from pathlib import Path
from string import Template

from gridledger.functions.text import WHITESPACE


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each reference query, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Load the named reference query, expanded into a single query over the input tables."""
    return expand_references(statement_files()[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each ``$name`` placeholder in ``sql`` with the query it references."""
    template = Template(sql)
    return template.substitute(
        {name: _as_subquery(name) for name in template.get_identifiers()}
    )


def _as_subquery(name: str) -> str:
    if name == "whitespace":
        return (
            f"concat({', '.join(f'chr({ord(character)})' for character in WHITESPACE)})"
        )
    return f"(\n{load_statement(name)})"
