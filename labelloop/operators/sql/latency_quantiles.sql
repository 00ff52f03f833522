WITH b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]) AS ub,
                  unnest([0.0, 0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5]) AS lb,
                  unnest(range(1, 15)) AS i),
r AS (SELECT job, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, duration_s AS d FROM requests
      WHERE handler = '/predict' AND duration_s IS NOT NULL),
g AS (SELECT job, hour_start, count(*) AS n FROM r GROUP BY ALL),
c AS (SELECT r.job, r.hour_start, b.i, b.lb, b.ub, count(*) FILTER (WHERE r.d <= b.ub) AS cum
      FROM r, b GROUP BY ALL),
c2 AS (SELECT *, coalesce(lag(cum) OVER (PARTITION BY job, hour_start ORDER BY i), 0) AS below FROM c),
q AS (SELECT unnest([0.5, 0.95, 0.99]) AS q, unnest(['p50', 'p95', 'p99']) AS name),
v AS (SELECT g.job, g.hour_start, g.n, q.name,
        coalesce((SELECT lb + (ub - lb) * (q.q * g.n - below) / (cum - below) FROM c2
                  WHERE c2.job = g.job AND c2.hour_start = g.hour_start AND cum >= q.q * g.n ORDER BY i LIMIT 1), 10.0) AS val
      FROM g, q)
SELECT job, hour_start, n AS requests,
  max(val) FILTER (WHERE name = 'p50') AS p50, max(val) FILTER (WHERE name = 'p95') AS p95,
  max(val) FILTER (WHERE name = 'p99') AS p99
FROM v GROUP BY ALL
