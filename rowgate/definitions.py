"""Reference SQL definitions of the queries, in DuckDB's dialect.

A query's definition is the file `<query name>.sql` next to its code. It specifies the expected
result without regard to performance, and the tests compare each query against it. It may use the
relations defined in `shared_relations.sql`.
"""

import sys
from collections.abc import Callable
from importlib import resources


def get_sql_definition(query: Callable) -> str | None:
    """Return the full reference SELECT for `query`, or None if it has no SQL equivalent."""
    sql_file = (
        resources.files(sys.modules[query.__module__].__package__)
        / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    shared_sql = (resources.files(__package__) / "shared_relations.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
