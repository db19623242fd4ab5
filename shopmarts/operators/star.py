"""Build the whole star schema lazily from raw feeds.

The result is a dictionary of DataFrames, one per staging and mart model, in
dependency order. Nothing is computed until a caller runs an action or
publishes a model; publishing jobs rebuild each model from the published
tables it reads instead of from this lazy graph.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from shopmarts.operators import marts, staging

# Models in the order they are built; each reads only models listed before it.
MODEL_ORDER = (
    ("stg", "stg_customers"),
    ("stg", "stg_products"),
    ("stg", "stg_orders"),
    ("stg", "stg_order_items"),
    ("stg", "stg_events"),
    ("marts", "dim_customers"),
    ("marts", "dim_products"),
    ("marts", "fct_orders"),
    ("marts", "customer_lifetime_value"),
    ("marts", "daily_revenue"),
)


# The tables each model reads, raw feeds or other models.
MODEL_INPUTS = {
    "stg_customers": ("raw_customers",),
    "stg_products": ("raw_products",),
    "stg_orders": ("raw_orders",),
    "stg_order_items": ("raw_order_items",),
    "stg_events": ("raw_events",),
    "dim_customers": ("stg_customers",),
    "dim_products": ("stg_products",),
    "fct_orders": ("stg_orders", "stg_order_items"),
    "customer_lifetime_value": ("dim_customers", "fct_orders"),
    "daily_revenue": ("fct_orders",),
}

_BUILDERS = {
    **{name: fn for name, (_, fn) in staging.STAGING_MODELS.items()},
    "dim_customers": marts.dim_customers,
    "dim_products": marts.dim_products,
    "fct_orders": marts.fct_orders,
    "customer_lifetime_value": marts.customer_lifetime_value,
    "daily_revenue": marts.daily_revenue,
}


def build_model(name: str, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Build one model from the tables it reads (raw feeds or other models)."""
    if name not in MODEL_INPUTS:
        raise KeyError(f"unknown model {name!r}")
    return _BUILDERS[name](*[inputs[source] for source in MODEL_INPUTS[name]])


def upstream(targets: Iterable[str]) -> tuple[list[tuple[str, str]], list[str]]:
    """The models (as ``(layer, name)`` in build order) and raw feeds that ``targets`` need.

    ``targets`` are model names; each is included with everything it reads,
    directly or through other models.
    """
    needed: set[str] = set()
    pending = list(targets)
    while pending:
        name = pending.pop()
        if name in needed:
            continue
        if name not in MODEL_INPUTS:
            raise KeyError(f"unknown model {name!r}")
        needed.add(name)
        pending.extend(s for s in MODEL_INPUTS[name] if s in MODEL_INPUTS)
    models = [(layer, name) for layer, name in MODEL_ORDER if name in needed]
    feeds = [
        source
        for name, sources in MODEL_INPUTS.items()
        if name in needed
        for source in sources
        if source not in MODEL_INPUTS
    ]
    return models, feeds


def build_tiers(models: Sequence[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """Split models into tiers: each tier reads only feeds and models of earlier tiers.

    Models of one tier do not read each other, so they can be written at the
    same time; the order within a tier follows ``models``.
    """
    depth: dict[str, int] = {}
    for _, name in MODEL_ORDER:
        depth[name] = 1 + max((depth[s] for s in MODEL_INPUTS[name] if s in depth), default=-1)
    tiers: dict[int, list[tuple[str, str]]] = {}
    for layer, name in models:
        tiers.setdefault(depth[name], []).append((layer, name))
    return [tiers[d] for d in sorted(tiers)]


def build_star(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every model whose inputs are available, built lazily over the raw feeds.

    A model is skipped when a feed it needs is absent, so a caller that loads
    only the order feeds still gets the order models.
    """
    models: dict[str, DataFrame] = dict(raw)
    for _, name in MODEL_ORDER:
        try:
            models[name] = build_model(name, models)
        except KeyError:
            continue
    return {name: models[name] for _, name in MODEL_ORDER if name in models}
