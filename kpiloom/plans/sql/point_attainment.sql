-- point_attainment: deal points against quarterly and annual targets.
WITH quarters(period, year) AS (
    VALUES ('FY2026-Q1', 'FY2026'), ('FY2026-Q2', 'FY2026'), ('FY2026-Q3', 'FY2026'), ('FY2026-Q4', 'FY2026'),
           ('FY2027-Q1', 'FY2027'), ('FY2027-Q2', 'FY2027'), ('FY2027-Q3', 'FY2027'), ('FY2027-Q4', 'FY2027')
),
actual AS (
    SELECT 'FY' || year(closed_on + INTERVAL 3 MONTH) || '-Q' || quarter(closed_on + INTERVAL 3 MONTH) AS period,
           sum(points) AS actual
    FROM (SELECT DISTINCT ON (deal_id) * FROM deals) GROUP BY 1
),
target AS (
    SELECT period, arg_max(value, valid_from) AS target FROM rate_rules
    WHERE rule_set = 'points_target' AND period IS NOT NULL GROUP BY period
),
q AS (
    SELECT q.period, q.year, CAST(coalesce(a.actual, 0) AS DECIMAL(18, 2)) AS actual, CAST(t.target AS DECIMAL(18, 2)) AS target
    FROM quarters q LEFT JOIN actual a USING (period) LEFT JOIN target t USING (period)
),
rows AS (
    SELECT period, actual, target FROM q
    UNION ALL
    SELECT year, CAST(sum(actual) AS DECIMAL(18, 2)), CAST(sum(target) AS DECIMAL(18, 2)) FROM q GROUP BY year
)
SELECT period, actual, target, CAST(actual AS DOUBLE) / nullif(CAST(target AS DOUBLE), 0) AS attainment FROM rows
