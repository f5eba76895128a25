"""Reference DuckDB SQL for validating the named queries on any dataset.

The SQL is deliberately unoptimized: it uses global windows and explicit joins that the Spark jobs
avoid. A file's `-- uses:` line lists its dependencies. `a as b` substitutes the result of `a` for
the input table `b`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_equivalent_sql(name: str) -> bool:
    """Return whether the query has reference SQL; approximate and ML queries have none."""
    return name in _SQL_FILES


def load_equivalent_sql(name: str) -> str:
    """Build a self-contained SQL statement over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, alias: str) -> None:
        sql = _SQL_FILES[file_stem].read_text(encoding="utf-8")
        for dependency in ", ".join(_USES_PATTERN.findall(sql)).split(", "):
            source, _, source_alias = dependency.partition(" as ")
            if source:
                add_cte(source, source_alias or source)
        ctes.setdefault(alias, sql)

    add_cte(name, name)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
