"""DuckDB SQL equivalents of the running total queries."""

RUNNING_TOTALS = """
SELECT seq, amount_key, amount, (sum(amount) OVER (PARTITION BY amount_key ORDER BY seq))::BIGINT AS total
FROM keyed_amounts
"""

TOTALS_BY_PHASE = f"""
SELECT seq, amount_key, total,
       if(seq::HUGEINT * 2 <= (min(seq) OVER ())::HUGEINT + max(seq) OVER (), 'batch', 'stream') AS phase
FROM ({RUNNING_TOTALS})
"""

TOTALS_BY_RUN = f"""
WITH placed AS (
    SELECT *, 3 * (seq::HUGEINT - min(seq) OVER ()) AS thirds, (max(seq) OVER ())::HUGEINT - min(seq) OVER () AS span
    FROM ({RUNNING_TOTALS})
)
SELECT 'first' AS run_name, seq, amount_key, total FROM placed WHERE thirds <= 2 * span
UNION ALL SELECT 'latest', seq, amount_key, total FROM placed WHERE thirds > 2 * span
UNION ALL SELECT 'rollback', seq, amount_key, total FROM placed WHERE thirds > span
"""
