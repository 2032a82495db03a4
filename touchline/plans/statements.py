"""What the jobs return, stated a second time in plain DuckDB SQL, for tests to compare them with.

A file NAME.sql in a `sql` folder is one SELECT over the raw tables. If its first line is
`-- uses: a, b`, it also reads the statements of those names.
"""

from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"


def build_statement(name: str) -> str:
    """The named SELECT, with the statements that it builds on as common table expressions."""
    files = {path.stem: path for path in Path(__file__).parents[1].glob("**/sql/*.sql")}
    parts: dict[str, str] = {}

    def add(wanted: str) -> None:
        text = files[wanted].read_text(encoding="utf-8")
        if text.startswith(DEPENDENCY_PREFIX):
            for used in text.splitlines()[0].removeprefix(DEPENDENCY_PREFIX).split(","):
                add(used.strip())
        parts.setdefault(wanted, text)

    add(name)
    return (
        "WITH "
        + ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
        + f"\nSELECT * FROM {name}"
    )
