-- Silver trips, which have no record_id, and the valid records of the trip feed.
SELECT * EXCLUDE (reason) FROM judged_trips WHERE reason IS NULL
