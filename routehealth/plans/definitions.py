"""DuckDB SQL definitions of the reports, used as a reference to test the Spark versions."""

from pathlib import Path
from string import Template

from routehealth.schemas import LOCATION_FIELDS

SQL_FOLDER = Path(__file__).parent / "sql"
_SHARED_TERMS_PATH = SQL_FOLDER / "terms.sql"

# SQL fragments substituted for the ``$name`` placeholders in the SQL files.
_FRAGMENTS = {
    "blank": "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))",
    "integer": "'[+-]?[0-9]+'",
    "number": r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'",
    "location": ", ".join(LOCATION_FIELDS),
    "location_or_empty": ", ".join(
        f"coalesce({name}, '') AS {name}" for name in LOCATION_FIELDS
    ),
}


def list_sql_definitions(folder: Path = SQL_FOLDER) -> list[str]:
    """List the reports that have an SQL definition."""
    return sorted(
        path.stem for path in folder.glob("*.sql") if path != _SHARED_TERMS_PATH
    )


def load_sql_definition(name: str, folder: Path = SQL_FOLDER) -> str:
    """Load a report's SQL query, which expects views named after the data folder's tables."""
    return expand_shared_terms((folder / f"{name}.sql").read_text(encoding="utf-8"))


def expand_shared_terms(query: str) -> str:
    """Prepend the shared CTEs and substitute placeholders to make a query self-contained."""
    ctes = _SHARED_TERMS_PATH.read_text(encoding="utf-8")
    return Template(f"WITH RECURSIVE\n{ctes}SELECT * FROM (\n{query})").substitute(
        _FRAGMENTS
    )
