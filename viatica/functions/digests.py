"""Hash expressions for row fingerprinting."""

from __future__ import annotations

from collections.abc import Sequence


def digest(columns: Sequence[str], seed: int = 0) -> str:
    """Compute a 64-bit hash of ``columns``; two distinct rows collide with probability 1 in 2**64.

    Spark's hash skips nulls, so each value is preceded by a null indicator.
    """
    return f"xxhash64({seed}, {', '.join(f'{column} IS NULL, {column}' for column in columns)})"
