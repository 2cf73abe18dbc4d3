-- Row counts before and after double entries are merged.
-- uses: labelled_features
SELECT
    coalesce(sum(members), 0)::BIGINT AS rows_before,
    count(*) AS rows_after,
    rows_before - rows_after AS surplus_rows,
    count(*) FILTER (members > 1) AS duplicate_groups,
    coalesce(max(members), 0) AS largest_group
FROM (SELECT count(*) AS members, * EXCLUDE (order_id) FROM labelled_features GROUP BY ALL)
