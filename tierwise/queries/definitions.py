"""Reference SQL for the named queries, run in DuckDB over views named after the extracts.

The SQL favours readability over scalability, and the tests compare the Spark queries against it.
In a template, ``$name`` expands to another file's query. Shared steps run per date in the
``run_dates`` CTE and read orders from ``order_rows``; a query that needs other dates or orders
redefines these CTEs.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"
_DEFAULT_CTES = """
WITH run_dates AS (SELECT DATE '2024-06-30' AS snapshot_date),
     order_rows AS (SELECT * FROM sales_orders)
"""


def has_definition(name: str) -> bool:
    """Return whether the named query has a reference SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_query_sql(name: str) -> str:
    """Return a self-contained SQL statement for the named query."""
    return render_sql(f"SELECT * FROM ${name}")


def render_sql(sql: str) -> str:
    """Expand ``$name`` placeholders recursively and prepend the default CTEs."""
    return f"{_DEFAULT_CTES}SELECT * FROM {_expand_template(sql)}"


def _expand_template(sql: str) -> str:
    template = Template(sql)
    subqueries = {
        name: (_SQL_DIR / f"{name}.sql").read_text("utf-8")
        for name in template.get_identifiers()
    }
    return f"(\n{template.substitute({name: _expand_template(subquery) for name, subquery in subqueries.items()})})"
