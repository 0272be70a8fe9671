-- Customers whose first billed month or booked spend month differs from signup.
WITH c AS (SELECT DISTINCT customer_id, signup_month FROM customers),
b AS (SELECT customer_id, min(month) AS fb FROM customer_month GROUP BY customer_id),
k AS (SELECT a.customer_id, min(a.signup_month) AS mn, max(a.signup_month) AS mx,
             bool_or(a.signup_month <> c.signup_month) AS differs
      FROM acquisition_cost a JOIN c USING (customer_id) GROUP BY a.customer_id),
x AS (SELECT c.customer_id, c.signup_month, b.fb AS first_billed_month, k.mn AS min_cost_month,
             k.mx AS max_cost_month,
             COALESCE(b.fb IS NOT NULL AND b.fb <> c.signup_month, false) AS billed_month_differs,
             COALESCE(k.differs, false) AS cost_month_differs
      FROM c LEFT JOIN b USING (customer_id) LEFT JOIN k USING (customer_id))
SELECT * FROM x WHERE billed_month_differs OR cost_month_differs
