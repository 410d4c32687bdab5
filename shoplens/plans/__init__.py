"""Jobs over a store folder: each takes a SparkSession and the folder of the
shop's tables and returns a DataFrame (writing side tables where it says so)."""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The plain SQL statement of what query ``name`` computes, for cross-checks
    in another SQL engine over the same tables (registered under their names).

    A statement may use another one as a subquery by writing ``{{other}}``.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        text = text[:start] + sql_statement(text[start + 2 : end].strip()) + text[end + 2 :]
    return text
