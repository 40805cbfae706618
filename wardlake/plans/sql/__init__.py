"""Independent DuckDB reference queries that define each job's expected output over the same input tables.

`<job>.sql` may reference the views in `views/`, which `get_job_sql` prepends as CTEs.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__)


def _read_sql_files(folder) -> dict[str, str]:
    files = (file for file in folder.iterdir() if file.name.endswith(".sql"))
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(_read_sql_files(_SQL_FOLDER))


def get_job_sql(job_name: str) -> str:
    """Return a job's reference SQL as one self-contained query."""
    views = _read_sql_files(_SQL_FOLDER / "views")
    ctes = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in views and name not in ctes:
                collect_ctes(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    query = (_SQL_FOLDER / f"{job_name}.sql").read_text("utf-8")
    collect_ctes(query)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
        if ctes
        else query
    )
