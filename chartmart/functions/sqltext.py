"""Assemble reference SQL from named SELECT statements.

Each model's reference SQL is a plain SELECT over the raw tables or over
other models by name.  ``with_models`` puts the models a statement needs in
front of it as common table expressions, in the order given.
"""

from __future__ import annotations


def with_models(final_sql: str, models: list[tuple[str, str]]) -> str:
    """``WITH name AS (sql), ... final_sql`` for the models in order."""
    if not models:
        return final_sql
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in models)
    final = final_sql.strip()
    if final[:5].upper() == "WITH ":
        # The statement has its own CTEs: continue the same WITH list.
        return f"WITH {ctes},\n{final[5:]}"
    return f"WITH {ctes}\n{final}"
