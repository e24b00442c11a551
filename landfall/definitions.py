"""Reference SQL definitions used to verify job output.

A job's definition is the DuckDB query in `<job name>.sql` next to its module. It reads from views
named after the sources. A `-- uses: folder/name, ...` directive includes other definitions as
CTEs named after their files.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_definition_path(job: Callable) -> Path:
    """Return the path to a job's SQL definition. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_sql_definition(job: Callable) -> str:
    """Load a job's SQL definition as a single self-contained query."""
    return _load(get_definition_path(job))


def _load(path: Path) -> str:
    query = path.read_text(encoding="utf-8")
    dependencies = [
        _PACKAGE_DIR / f"{name}.sql"
        for line in _USES_PATTERN.findall(query)
        for name in line.split(", ")
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{dependency.stem} AS (\n{_load(dependency)})" for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
