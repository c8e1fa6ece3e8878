"""Small builders for the DuckDB reference SQL kept beside each query.

DuckDB divides decimals into doubles, so exact means are written with integer
arithmetic on cents: ``round_half_away(S / n)`` is
``sign(S) * ((2*|S| + n) // (2*n))``.
"""

from __future__ import annotations


def exact_mean(col: str, scale: int, cents: int = 2) -> str:
    """SQL for the mean of a decimal column with ``cents`` decimals, rounded half away
    from zero to ``scale`` places, computed exactly."""
    num = f"(CAST(SUM({col} * {10 ** cents}) AS HUGEINT) * {10 ** scale})"
    den = f"(CAST(COUNT({col}) AS HUGEINT) * {10 ** cents})"
    q = f"(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})))"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return f"(CASE WHEN COUNT({col}) = 0 THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) * {unit} END)"


def round_half_away(expr: str, scale: int = 0) -> str:
    """Round an exact DECIMAL expression half away from zero."""
    return f"round({expr}, {scale})"
