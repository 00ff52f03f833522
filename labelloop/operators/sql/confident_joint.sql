WITH r AS (
  SELECT round_num, sample_id, label, probabilities AS p FROM samples WHERE probabilities IS NOT NULL),
t AS (SELECT round_num, label AS j, avg(p[label + 1]) AS t FROM r GROUP BY round_num, label),
e AS (
  SELECT r.round_num, r.sample_id, r.label, t.j, r.p[t.j + 1] AS pj
  FROM r JOIN t ON r.round_num = t.round_num WHERE r.p[t.j + 1] >= t.t - 1e-9),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY round_num, sample_id ORDER BY pj DESC, j) AS rn FROM e)
  WHERE rn = 1),
raw AS (SELECT round_num, label AS i, j, count(*) AS c FROM best GROUP BY ALL),
ni AS (SELECT round_num, label AS i, count(*) AS n FROM r GROUP BY ALL),
cells AS (
  SELECT raw.round_num, raw.i, raw.j, raw.c, ni.n, sum(raw.c) OVER (PARTITION BY raw.round_num, raw.i) AS s
  FROM raw JOIN ni ON raw.round_num = ni.round_num AND raw.i = ni.i),
fl AS (SELECT *, (n * c) // s AS base, (n * c) % s AS rem FROM cells),
lo AS (
  SELECT *, n - sum(base) OVER (PARTITION BY round_num, i) AS leftover,
    row_number() OVER (PARTITION BY round_num, i ORDER BY rem DESC, j) AS rk FROM fl),
cj AS (
  SELECT lo.round_num, i, lo.j, base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS cnt, t.t AS threshold
  FROM lo JOIN t ON t.round_num = lo.round_num AND t.j = lo.j),
ex AS (
  SELECT r.round_num, r.sample_id, r.label, r.p, cj.j, cj.cnt, r.p[cj.j + 1] - r.p[r.label + 1] AS margin
  FROM r JOIN cj ON r.round_num = cj.round_num AND r.label = cj.i WHERE cj.j <> cj.i AND cj.cnt > 0),
taken AS (
  SELECT DISTINCT round_num, sample_id FROM (
    SELECT *, row_number() OVER (PARTITION BY round_num, label, j ORDER BY margin DESC, sample_id) AS rk FROM ex)
  WHERE rk <= cnt),
issues AS (
  SELECT r.round_num, r.sample_id, r.label, r.p[r.label + 1] AS quality FROM r
  JOIN taken ON r.round_num = taken.round_num AND r.sample_id = taken.sample_id
  WHERE list_position(r.p, list_max(r.p)) - 1 <> r.label)
SELECT CAST(i AS INTEGER) AS given_label, CAST(j AS INTEGER) AS true_label, CAST(cnt AS BIGINT) AS count, threshold
FROM cj WHERE round_num = 5 AND cnt > 0
