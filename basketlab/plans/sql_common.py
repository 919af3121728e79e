"""SQL building blocks shared by the reference SQL of the jobs."""

#: Distinct prior lines joined to distinct orders (the line-level details).
DETAILS_CTE = """
l AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM order_products_prior),
o AS (SELECT DISTINCT order_id, user_id, eval_set, order_number, order_dow,
             order_hour_of_day, days_since_prior_order FROM basket_orders),
d AS (SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id,
             o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day,
             o.days_since_prior_order
      FROM l JOIN o ON l.order_id = o.order_id)"""

#: Distinct prior lines with a catalogue product.
LINE_PRODUCTS_CTE = """
lp AS (SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
              p.product_name, p.aisle_id, p.department_id
       FROM (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
             FROM order_products_prior) l
       JOIN products p ON l.product_id = p.product_id)"""

WEEKDAY_CASE = """CASE {col} WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday'
  WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday'
  WHEN 6 THEN 'Saturday' ELSE CAST({col} AS VARCHAR) END"""

CANONICAL_EVAL_SET = "lower(regexp_replace(eval_set, '^\\s+|\\s+$', '', 'g'))"
