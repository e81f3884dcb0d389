"""DuckDB reference SQL that defines the expected query results independently of Spark.

Each spec is stored in the `sql` directory of its query's package and reads the feeds as views of the same name. A
`-- uses: a, b` directive declares dependencies on other specs. Tests compare the Spark queries against these specs.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_spec_files() -> dict[str, Path]:
    """Return a mapping of spec names to SQL file paths."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql_spec(name: str) -> str:
    """Return the SQL for the named spec, with its transitive dependencies included as CTEs."""
    spec_files, ctes = find_spec_files(), {}

    def add_cte(spec_name: str) -> None:
        sql = spec_files[spec_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(spec_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{spec_name} AS (\n{sql})" for spec_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
