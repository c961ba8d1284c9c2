-- Uses the subqueries of raw_layer.sql.
WITH known AS (SELECT account_id, day, activity_id FROM landings WHERE category = 'activities')
SELECT 'activity_details' AS category, *, activity_id IN (SELECT activity_id FROM usable_responses) AS available
FROM (FROM known EXCEPT SELECT account_id, day, activity_id FROM elements WHERE category = 'activity_details')
UNION ALL
SELECT 'fit', *, activity_id IN (SELECT activity_id FROM first_downloads)
FROM (FROM known EXCEPT SELECT account_id, day, activity_id FROM zip_files)
