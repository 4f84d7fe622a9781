"""DuckDB SQL specifications of the built-in queries' results over the input tables.

These statements are written for clarity, not for scale, and the library never runs them. In a
template, ``{payments}`` references the result of ``payments.sql``, and
``{fraud_hourly: payments = on_time_rows}`` evaluates ``fraud_hourly`` with its ``payments``
dependency overridden by ``on_time_rows``.
"""

import re
from importlib import resources

_REFERENCE_PATTERN = re.compile(r"\{([a-z]\w*)(?:: (\w+) = (\w+))?\}")


def render_specification(name: str, **overrides: str) -> str:
    """Render the SQL template ``name`` with its dependencies as CTEs, using SQL from ``overrides`` where provided."""
    ctes = dict(overrides)

    def resolve(
        cte: str, dependency: str | None = None, replacement: str | None = None
    ) -> str:
        if dependency:
            return f"({render_specification(cte, **{dependency: render_specification(replacement)})})"
        if cte not in ctes:
            template = (
                resources.files(__name__)
                .joinpath(f"{cte}.sql")
                .read_text(encoding="utf-8")
            )
            ctes[cte] = _REFERENCE_PATTERN.sub(
                lambda match: resolve(*match.groups()), template
            )
        return cte

    resolve(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
