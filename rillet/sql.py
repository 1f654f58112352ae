"""SQL texts kept beside the jobs, stating in plain SQL what some jobs return."""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The text of ``<name>.sql`` in ``package`` (for example ``rillet.plans``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
