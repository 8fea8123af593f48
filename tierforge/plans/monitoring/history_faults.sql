-- The broken keys of a type 2 relation named versions, whose key column is id.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM versions
), flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM numbered AS other
        WHERE other.id = own.id AND other.row_no <> own.row_no
          AND other.effective_date >= own.effective_date
          AND (own.end_date IS NULL OR other.effective_date <= own.end_date)
    ) AS is_entered
    FROM numbered AS own
), counted AS (
    SELECT id,
           count(*) FILTER (is_current) AS current_rows,
           count(*) FILTER (is_current IS NULL) AS unflagged_rows,
           count(*) FILTER (is_current AND end_date IS NOT NULL) AS current_with_end,
           count(*) FILTER (NOT is_current AND end_date IS NULL) AS closed_without_end,
           count(*) FILTER (end_date < effective_date) AS end_before_start,
           count(*) FILTER (is_entered) AS overlapping_rows
    FROM flagged
    GROUP BY id
)
SELECT * FROM counted
WHERE current_rows <> 1
   OR unflagged_rows + current_with_end + closed_without_end + end_before_start > 0
   OR overlapping_rows > 0
