"""Deterministic pseudorandom values, computed by hashing a seed and a row's values.

Unlike ``rand()``, they do not depend on row order or partitioning, so a task retried after an
executor failure produces the same values.
"""

from collections.abc import Iterable

from comeback.functions.sql import text


def random_bigint(seed: int, salt: str, keys: Iterable[str]) -> str:
    """Return SQL for a uniform random ``bigint``. Different salts give independent values."""
    return f"xxhash64({seed}L, {text(salt)}, {', '.join(keys)})"


def random_uniform(seed: int, salt: str, keys: Iterable[str]) -> str:
    """Return SQL for a uniform random double in [0, 1)."""
    return f"shiftrightunsigned({random_bigint(seed, salt, keys)}, 11) / {2**53}D"


def random_below(upper_bound: int, seed: int, salt: str, keys: Iterable[str]) -> str:
    """Return SQL for a uniform random ``bigint`` from 0 to ``upper_bound - 1``."""
    return f"pmod({random_bigint(seed, salt, keys)}, {upper_bound}L)"
