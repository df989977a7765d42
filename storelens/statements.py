"""The jobs' results stated a second time, in DuckDB SQL, so that tests can compare the two.

Each `NAME.sql` file in the package is one query over the input tables. It may build on other files,
which it names in a `-- uses:` line and then reads like tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def exists(name: str) -> bool:
    """Whether there is a statement of that name."""
    return name in _files()


def _load_with_dependencies(name: str) -> dict[str, str]:
    """The text of a file and of all that it builds on, each after what it needs."""
    text = _files()[name].read_text(encoding="utf-8")
    ordered = {}
    for line in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
        for needed in line.split(", "):
            ordered |= _load_with_dependencies(needed)
    return ordered | {name: text}


def build_statement(name: str) -> str:
    """A self-contained query that needs only the input tables, as views under their own names."""
    steps = ",\n".join(
        f"{step} AS (\n{text})" for step, text in _load_with_dependencies(name).items()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
