"""SQL text fragments for the expected-result SQL written beside the jobs (DuckDB dialect)."""


def ratio6_sql(num: str, den: str, zero_when_divisor_zero: bool = False) -> str:
    """DuckDB text for num/den rounded half up (away from zero) to 6 places, as DECIMAL(38,6)."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    q = (f"(sign({n}) * sign({d}) * ((abs({n}) * 2000000 + abs({d})) // (2 * abs({d}))))")
    exact = f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6))"
    zero = (f" WHEN {den} = 0 AND {num} IS NOT NULL THEN CAST(0 AS DECIMAL(38,6))"
            if zero_when_divisor_zero else "")
    return f"CASE WHEN {den} <> 0 THEN {exact}{zero} END"
