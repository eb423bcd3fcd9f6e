"""Reference SQL fragments shared by the jobs' DuckDB reference queries."""

from meterbill.jobs.params import MONTH_START, NEXT_MONTH_START

# Usage billing counts: one current row per id (latest load; ids whose latest
# rows differ are dropped) with type, unit, quantity and usage time present.
COUNTED_USAGE_CTE = """
latest_load AS (SELECT id, max(loaded_at) AS la FROM usages GROUP BY id),
latest_rows AS (
  SELECT DISTINCT u.* FROM usages u JOIN latest_load l ON u.id = l.id AND u.loaded_at = l.la
),
current_rows AS (
  SELECT * FROM latest_rows WHERE id IN (SELECT id FROM latest_rows GROUP BY id HAVING count(*) = 1)
),
counted AS (
  SELECT * FROM current_rows
  WHERE type_id IS NOT NULL AND unit_of_measure IS NOT NULL AND quantity IS NOT NULL AND u_date IS NOT NULL
)"""

IN_SAMPLE_MONTH = f"u_date >= TIMESTAMP '{MONTH_START}' AND u_date < TIMESTAMP '{NEXT_MONTH_START}'"

# Exact line cost in DuckDB: widen one side so the product is computed in 128 bits.
LINE_COST = "CAST(CAST(quantity AS DECIMAL(19,6)) * coalesce(price, 0) AS DECIMAL(37,12))"
