"""Shared pieces of the reference SQL (DuckDB dialect) that the queries are tested against.

The statements run over the input tables registered as views under their
table names. They restate the definitions row by row and set by set, in
plain SQL, independently of how the Spark jobs compute them.
"""

from __future__ import annotations

# Qualifying reads (q), the catalog with tier classes (cat) and distinct
# (dataset, day) reads (r), as leading common table expressions.
READS_CTE = """
q AS (
  SELECT record_id, archive_day,
         data.DESIRED_CMSDataset AS dataset_name,
         CAST(floor(data.RecordTime / 86400000) AS BIGINT) * 86400 AS day_ts,
         CAST(floor(data.RecordTime / 604800000) AS BIGINT) * 604800 AS week_ts
  FROM job_reports
  WHERE data IS NOT NULL AND data.Status = 'Completed' AND data.Type = 'analysis'
    AND TRY_CAST(trim(data.JobUniverse) AS DOUBLE) = 5
    AND data.DESIRED_CMSDataset IS NOT NULL AND data.RecordTime IS NOT NULL
),
cat AS (
  SELECT d.d_dataset_id, d.d_dataset,
         CASE WHEN t.data_tier_name IN ('MINIAOD', 'MINIAODSIM') THEN 0
              WHEN t.data_tier_name = 'NANOAOD' THEN 1
              WHEN t.data_tier_name = 'AOD' THEN 2 ELSE 3 END AS cls
  FROM datasets d JOIN data_tiers t ON d.d_data_tier_id = t.data_tier_id
),
r AS (
  SELECT DISTINCT c.d_dataset_id, c.cls, q.day_ts, q.week_ts
  FROM q JOIN cat c ON q.dataset_name = c.d_dataset
),
lbl AS (
  SELECT * FROM (VALUES (0, 'MINI'), (1, 'NANO'), (2, 'ADO'), (3, 'REST')) AS v(cls, tier_label)
),
sl AS (
  SELECT l.tier_label, r.d_dataset_id, r.day_ts, r.week_ts FROM r JOIN lbl l USING (cls)
  UNION ALL
  SELECT 'ALL' AS tier_label, d_dataset_id, day_ts, week_ts FROM r
),
sizes AS (
  SELECT d.d_dataset_id, d.d_dataset, d.d_is_dataset_valid, CAST(sum(b.b_block_size) AS BIGINT) AS dataset_size
  FROM datasets d JOIN blocks b ON b.b_dataset_id = d.d_dataset_id
  GROUP BY d.d_dataset_id, d.d_dataset, d.d_is_dataset_valid
),
dates AS (
  SELECT d.d_dataset_id, d.d_creation_date, d.d_last_modification_date,
         CAST(floor(d.d_creation_date / 86400) AS BIGINT) * 86400 AS creation_day_ts,
         CAST(floor(d.d_creation_date / 604800) AS BIGINT) * 604800 AS creation_week_ts,
         c.cls AS data_data_tier_name_class
  FROM datasets d JOIN cat c ON c.d_dataset_id = d.d_dataset_id
),
frames AS (
  SELECT tier_label, min(week_ts) AS frame_start, max(week_ts) AS frame_end,
         CAST((max(week_ts) - min(week_ts)) / 604800 + 1 AS INTEGER) AS n_weeks
  FROM sl GROUP BY tier_label
)
"""


def with_reads(body: str) -> str:
    """A statement whose leading WITH clause holds the shared reads, sizes, dates and frames."""
    body = body.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {READS_CTE.strip()}{joiner}{body}"
