"""Small text helpers for the reference SQL that states what each query returns.

The reference SQL is written for DuckDB over the same tables registered as
views under their names. DuckDB divides decimals as doubles, so exact
one-decimal rounding of a ratio uses whole-number arithmetic instead.
"""

from __future__ import annotations


def ex(c: str) -> str:
    """A column as an exact decimal."""
    return f"CAST({c} AS DECIMAL(20,9))"


def r1(dec: str) -> str:
    """Round a decimal expression to one place, halves away from zero."""
    return f"CAST(ROUND({dec}, 1) AS DOUBLE)"


def ratio_r1(num: str, den: str) -> str:
    """Whole-number num / den rounded to one place, halves away from zero; NULL if den is 0."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (
        f"CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(SIGN({n}) * SIGN({d}) * ((ABS({n}) * 20 + ABS({d})) // (2 * ABS({d}))) AS DOUBLE) / 10 END"
    )


def rent_burden(rent: str = "median_gross_rent", income: str = "median_income") -> str:
    return ratio_r1(f"CAST({rent} AS HUGEINT) * 1200", income)


def mean_r1(*cols: str) -> str:
    weight = {4: "0.25", 5: "0.2", 2: "0.5"}[len(cols)]
    return r1("(" + " + ".join(ex(c) for c in cols) + f") * {weight}")


def hardship_four(p: str = "") -> str:
    return mean_r1(f"{p}poverty_rate", f"{p}unemployment_rate", f"{p}uninsured_rate", f"{p}no_vehicle_pct")


def hardship_five(p: str = "") -> str:
    return mean_r1(f"{p}poverty_rate", f"{p}unemployment_rate", f"{p}uninsured_rate",
                   f"{p}snap_rate", f"{p}no_vehicle_pct")


def diff_r1(end: str, start: str) -> str:
    return r1(f"{ex(end)} - {ex(start)}")


def pct_change_r1(end: str, start: str) -> str:
    """(end - start) / start * 100 from exact decimals, via whole numbers of billionths."""
    num = f"({ex(end)} - {ex(start)}) * 100 * 1000000000"
    den = f"{ex(start)} * 1000000000"
    return ratio_r1(num, den)
