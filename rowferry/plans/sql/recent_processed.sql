SELECT event_id,
       CAST(row_number() OVER (ORDER BY processed_at DESC NULLS LAST, event_id) AS INTEGER) AS rank_no,
       table_name, processed_at
FROM processed_events
QUALIFY rank_no <= 10
