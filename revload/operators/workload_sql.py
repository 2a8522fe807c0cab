"""DuckDB statement of the workload report, reporting date 2026-06-15."""

from revload.operators.quality_sql import DEDUP_SUPPORT_TICKETS_SQL

SUPPORT_WORKLOAD_PEAKS_SQL = f"""
WITH t AS (SELECT epoch_us(created_at) AS s, epoch_us(created_at) + CAST(resolution_time_hours * 3600000000 AS BIGINT) AS e
           FROM ({DEDUP_SUPPORT_TICKETS_SQL}) WHERE created_at IS NOT NULL AND resolution_time_hours > 0),
d AS (SELECT CAST(unnest(generate_series((SELECT min(s) // 86400000000 FROM t), date_diff('day', DATE '1970-01-01', DATE '2026-06-15'))) AS BIGINT) AS day),
c AS (SELECT s AS moment, 1 AS change FROM t UNION ALL SELECT e, -1 FROM t UNION ALL SELECT day * 86400000000, 0 FROM d),
l AS (SELECT moment, CAST(sum(sum(change)) OVER (ORDER BY moment) AS BIGINT) AS level FROM c GROUP BY moment),
p AS (SELECT moment // 86400000000 AS day, max(level) AS peak FROM l GROUP BY day),
w AS (SELECT day, sum(least(e, (day + 1) * 86400000000) - greatest(s, day * 86400000000)) AS work
      FROM d JOIN t ON s < (day + 1) * 86400000000 AND e > day * 86400000000 GROUP BY day)
SELECT DATE '1970-01-01' + CAST(d.day AS INTEGER) AS work_date, peak AS peak_tickets,
       (SELECT make_timestamp(min(moment)) FROM l WHERE moment // 86400000000 = d.day AND level = peak) AS peak_at,
       coalesce(CAST(work AS DOUBLE), 0) / 3600000000 AS work_hours
FROM d JOIN p USING (day) LEFT JOIN w USING (day)"""
