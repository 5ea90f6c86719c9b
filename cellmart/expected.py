"""Reference DuckDB SQL queries that define each job's expected output.

Each query is stored in the ``sql`` folder of its job's package, is named after the job and uses
its default dates. The queries favor clarity over scalability, and the tests compare job output
against them. A ``${name}`` placeholder inlines another query as a subquery.
"""

import re
from pathlib import Path

SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_expected_sql(name: str) -> str:
    """Load a reference query and recursively expand its ``${name}`` placeholders.

    The query expects each input table to be registered as a view of the same name.
    """
    template = SQL_PATHS[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_expected_sql(match[1])})", template
    )
