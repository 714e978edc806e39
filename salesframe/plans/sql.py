"""SQL fragments shared by the statements that state the jobs' results (DuckDB dialect)."""

# Manager rows after header repair.
PEOPLE_CTE = """people AS (
  SELECT string_field_0 AS regional_manager, string_field_1 AS region
  FROM people_sheet
  WHERE string_field_0 IS NOT NULL AND string_field_0 <> 'Regional Manager')"""

# True return flag of a return_marks row aliased r.
FLAG_TRUE = r"coalesce(lower(regexp_replace(r.returned, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', 'true', 't', '1'), false)"


def round2(expr: str) -> str:
    """Half-away-from-zero rounding of a double to 2 places."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), 2) AS DOUBLE)"


def rate(part: str, whole: str) -> str:
    return round2(f"CAST({part} AS DOUBLE) * 100 / NULLIF({whole}, 0)")


# Lines paired with every return record of their order (row grain).
ROW_JOIN_CTE = f"""j AS (
  SELECT o.*, r.order_id AS r_order_id, {FLAG_TRUE} AS flag
  FROM order_lines o LEFT JOIN return_marks r ON o.order_id = r.order_id)"""

# Each line once, matched / returned from its order's records (order grain).
ORDER_JOIN_CTE = f"""rf AS (
  SELECT r.order_id, bool_or({FLAG_TRUE}) AS any_true
  FROM return_marks r WHERE r.order_id IS NOT NULL GROUP BY r.order_id),
j AS (
  SELECT o.*, rf.order_id AS r_order_id, coalesce(rf.any_true, false) AS flag
  FROM order_lines o LEFT JOIN rf ON o.order_id = rf.order_id)"""
