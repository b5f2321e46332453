"""Statistics of the gaps in days between consecutive events, computed without sorting the events.

``n`` events on ``d`` distinct days have ``n - d`` zero gaps and ``d - 1`` positive gaps between
those days. The event count and the sorted positive gaps therefore determine every statistic.
"""


def gap_statistics(event_count: str, positive_gaps: str) -> dict[str, str]:
    """Return SQL for the mean, exact median, sample stddev, min and max; null where undefined."""
    n_gaps = f"({event_count} - 1)"
    n_zero_gaps = f"({n_gaps} - size({positive_gaps}))"
    total = f"aggregate({positive_gaps}, 0L, (acc, step) -> acc + step)"
    sum_squares = f"aggregate({positive_gaps}, 0L, (acc, step) -> acc + step * step)"

    def gap_at(rank: str) -> str:
        return f"IF({rank} < {n_zero_gaps}, 0D, {positive_gaps}[CAST({rank} - {n_zero_gaps} AS INT)])"

    median = f"({gap_at(f'({n_gaps} - 1) DIV 2')} + {gap_at(f'{n_gaps} DIV 2')}) / 2"
    variance = (
        f"({n_gaps} * {sum_squares} - {total} * {total}) / ({n_gaps} * ({n_gaps} - 1D))"
    )
    return {
        "mean": f"IF({n_gaps} >= 1, {total} / {n_gaps}, NULL)",
        "median": f"IF({n_gaps} >= 1, {median}, NULL)",
        "std": f"IF({n_gaps} >= 2, sqrt({variance}), NULL)",
        "min": f"IF({n_gaps} >= 1, {gap_at('0')}, NULL)",
        "max": f"IF({n_gaps} >= 1, {gap_at(f'{n_gaps} - 1')}, NULL)",
    }
