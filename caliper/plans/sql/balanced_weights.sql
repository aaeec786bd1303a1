-- Class-balanced weights on the train split.
WITH b AS (SELECT DISTINCT * FROM patients),
m AS (SELECT patient_id, readmitted_30d FROM b WHERE readmitted_30d IN (0, 1)),
c AS (SELECT readmitted_30d AS cls, count(*) AS nc FROM m GROUP BY 1),
t AS (SELECT sum(nc) AS n, sum(nc) - CAST(ceil(sum(nc) / 5.0) AS BIGINT) AS n_train FROM c),
q AS (SELECT cls, nc, (n_train * nc) // n AS base, (n_train * nc) % n AS rem, n_train FROM c, t),
extra AS (SELECT CASE WHEN (SELECT sum(base) FROM q) = (SELECT max(n_train) FROM q) - 1
                      THEN (SELECT cls FROM q ORDER BY rem DESC, cls DESC LIMIT 1) END AS cls),
quota AS (SELECT q.cls, q.base + CASE WHEN q.cls = extra.cls THEN 1 ELSE 0 END AS quota FROM q, extra),
r AS (SELECT patient_id, readmitted_30d,
             row_number() OVER (PARTITION BY readmitted_30d ORDER BY md5('42:' || CAST(patient_id AS VARCHAR)), patient_id) AS rk
      FROM m)
,
s AS (SELECT r.readmitted_30d FROM r JOIN quota ON quota.cls = r.readmitted_30d WHERE rk <= quota),
k AS (SELECT readmitted_30d AS label, count(*) AS n_class FROM s GROUP BY 1)
SELECT CAST(label AS INTEGER) AS label, n_class, (SELECT sum(n_class) FROM k) / (2.0 * n_class) AS weight FROM k
