"""Column expressions shared by the operators: text cleaning, money, hashing, hours."""

from shopmarts.functions.clock import hour_start
from shopmarts.functions.money import (
    PLAIN_DECIMAL,
    average_to_cents,
    is_plain_decimal,
    parse_money,
    to_cents,
)
from shopmarts.functions.noise import seeded_fraction
from shopmarts.functions.text import (
    SPACE_SEPARATORS,
    WHITESPACE,
    strip_whitespace,
    trim_spaces,
)

__all__ = [
    "PLAIN_DECIMAL",
    "SPACE_SEPARATORS",
    "WHITESPACE",
    "average_to_cents",
    "hour_start",
    "is_plain_decimal",
    "parse_money",
    "seeded_fraction",
    "strip_whitespace",
    "to_cents",
    "trim_spaces",
]
