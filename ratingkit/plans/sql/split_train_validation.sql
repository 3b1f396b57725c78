WITH @enriched_split@
SELECT * FROM split_rows
