"""Reference SQL kept beside the jobs it describes.

Some jobs ship a DuckDB statement that states their result in plain SQL
over the stored tables (registered as views under their names). The test
suite runs both and compares them; the statements are not used by the jobs.
"""

from __future__ import annotations

from importlib import resources


def read_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
