-- Size and faults of a table named history, whose members have the given id column.
SELECT count(*) FILTER (number = 1) AS members, count(*) AS versions, coalesce(max(number), 0) AS most_versions,
       count(*) FILTER (effective_end < next_start) AS gaps,
       count(*) FILTER (NOT is_last AND (effective_end <= next_start) IS NOT TRUE) AS "overlaps",
       count(*) FILTER (is_current IS DISTINCT FROM is_last) AS wrongly_flagged,
       count(*) FILTER (is_last AND effective_end IS NOT NULL) AS closed_last,
       gaps + "overlaps" + wrongly_flagged + closed_last = 0 AS passed
FROM (
    SELECT *, row_number() OVER member AS number, lead(effective_start) OVER member AS next_start,
           lead(1) OVER member IS NULL AS is_last
    FROM history
    WINDOW member AS (PARTITION BY $value ORDER BY effective_start NULLS FIRST, effective_end NULLS FIRST, is_current)
)
