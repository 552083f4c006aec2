SELECT calendar_date, ingested_at, source_file FROM conformed_calendar
