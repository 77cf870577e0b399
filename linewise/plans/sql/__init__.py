"""DuckDB SQL stating what the batch jobs compute, used to test them.

Each file reads the input tables registered as views under their own names
(``dept_lines``, ``text_lines``, ...) and returns the columns of one job.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
