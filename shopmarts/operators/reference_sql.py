"""DuckDB SQL that states what models and reports return.

The SQL files in ``sql/`` are written over the raw feed names and the model
names. ``reference_sql(name)`` prefixes a query with the models that it reads as
common table expressions. The customer staging and the order fact have no SQL of their
own: they are checked by hand-worked rows, and ``needs`` tells which queries expect
them as tables. The tests run the SQL with DuckDB and compare it with the Spark operators.
"""

from __future__ import annotations

import re
from importlib import resources

from shopmarts.operators.star import MODEL_ORDER

# Named intermediate results, in the order they may read each other.
_MODELS = [name for _, name in MODEL_ORDER] + [
    "check_unique",
    "check_not_null",
    "check_accepted_values",
    "check_relationships",
    "check_row_count_min",
    "check_freshness",
    "quality_contract_run",
    "recon_normalize",
    "recon_dedupe_payments",
    "recon_paid_by_order",
    "recon_orders",
    "recon_balances",
    "recon_report",
    "recon_orphan_payments",
    "recon_duplicate_count",
]


GIVEN = ("stg_customers", "fct_orders")


def sql_file(name: str) -> str:
    return resources.files("shopmarts.operators").joinpath(f"sql/{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("shopmarts.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def _read_by(name: str) -> list[str]:
    """The models that ``name`` reads, directly or through others, in the order they may read each other."""
    body = re.sub("--.*", "", sql_file(name)) if name not in GIVEN else ""
    direct = [m for m in _MODELS if m != name and re.search(rf"\b{m}\b", body)]
    found = {m for d in direct for m in [d, *_read_by(d)]}
    return [m for m in _MODELS if m in found]


def needs(name: str) -> list[str]:
    """The tables beside the raw feeds that the SQL of ``name`` expects."""
    return [m for m in _read_by(name) if m in GIVEN]


def reference_sql(name: str) -> str:
    """A DuckDB query for ``name`` over the raw feed tables and those of :func:`needs`."""
    body = sql_file(name)
    ctes = ",\n".join(f"{m} AS (\n{sql_file(m)}\n)" for m in _read_by(name) if m not in GIVEN)
    if not ctes:
        return body
    if re.search("^WITH ", body, re.MULTILINE):
        return f"WITH {ctes},\nresult AS (\n{body}\n)\nSELECT * FROM result"
    return f"WITH {ctes}\n{body}"
