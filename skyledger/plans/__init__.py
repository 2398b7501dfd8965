"""Named queries: functions of ``(spark, snapshot_dir)`` that run one job or analysis on a snapshot.

The snapshot is read-only. Each job gets a new workspace in the shared directory for its inputs and
outputs, and its query returns what the job wrote there. Where the result can be expressed in DuckDB,
``sql/<name>.sql`` holds the equivalent query, and the tests compare the two.
"""

import re
from importlib.resources import files


def has_duckdb_sql(name: str) -> bool:
    return files(__package__).joinpath(f"sql/{name}.sql").is_file()


def load_duckdb_sql(name: str) -> str:
    """Load a query's DuckDB SQL, replacing each ``{{other}}`` with that file's SQL as a subquery."""
    template = (
        files(__package__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{load_duckdb_sql(match[1])})", template
    )
