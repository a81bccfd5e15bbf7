"""Reference queries in plain DuckDB SQL that independently validate the Spark jobs' results.

Each package keeps one query file per job in its ``sql`` directory. The queries read the raw tables through views of
the same names. A ``{{name}}`` or ``{{name: a | b}}`` placeholder expands to another job's query, or to a shared
fragment in ``sources/sql_fragments`` with ``$1``, ``$2`` and so on replaced by the arguments.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INNERMOST_FRAGMENT = re.compile(r"\{\{(\w+)(?::((?:(?!\{\{).)*?))?\}\}", re.DOTALL)


def load_crosscheck_sql() -> dict[str, str]:
    """Return the fully expanded reference queries, keyed by job name."""
    return {
        path.stem: expand_fragments(_read(path.stem))
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def expand_fragments(sql: str) -> str:
    """Expand all fragment placeholders in ``sql``, including nested ones."""
    while _INNERMOST_FRAGMENT.search(sql):
        sql = _INNERMOST_FRAGMENT.sub(_render_fragment, sql)
    return sql


def _render_fragment(call: re.Match) -> str:
    name = call[1]
    arguments = (call[2] or "").split(" | ")
    return (
        "("
        + re.sub(
            r"\$(\d)", lambda match: arguments[int(match[1]) - 1].strip(), _read(name)
        )
        + ")"
    )


@cache
def _read(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql*/{name}.sql")
    return "\n".join(
        line for line in path.read_text().splitlines() if not line.startswith("--")
    )
