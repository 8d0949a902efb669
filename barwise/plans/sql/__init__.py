"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes one job's result over the raw tables,
registered as views under their table names. Tests run them in DuckDB and
compare with the Spark jobs. Names in braces, such as
``{landing_rows}``, stand for shared fragments (``_<name>.sql``).
"""

from __future__ import annotations

from importlib import resources

_FRAGMENTS = ("landing_rows", "current_bars", "usable_observations", "integrated_rows", "chart_reports", "known_metrics")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete DuckDB query for job ``name``."""
    text = _read(name)
    for fragment in _FRAGMENTS:
        marker = "{" + fragment + "}"
        if marker in text:
            text = text.replace(marker, _read(f"_{fragment}").strip())
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
