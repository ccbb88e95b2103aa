"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

These statements ignore scalability and follow the definitions literally, so that tests can compare Spark
results against them. In a SQL file, `{name}` expands to the named statement and `{transactions}` to
the transactions being scored. These default to `clean_transactions`; `{name over other}` uses `other` instead.
"""

import re
from importlib import resources

_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)(?: over ([a-z_]+))?\}")


def render_statement(name: str, transactions: str = "clean_transactions") -> str:
    """Return the named SQL statement with all placeholders recursively expanded."""

    def expand_placeholder(match: re.Match) -> str:
        if match[1] == "transactions":
            return f"({render_statement(transactions)})"
        return f"({render_statement(match[1], match[2] or transactions)})"

    return _PLACEHOLDER_PATTERN.sub(
        expand_placeholder,
        resources.files(__package__)
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8"),
    )
