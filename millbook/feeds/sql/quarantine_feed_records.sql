-- The records that break their layout.
-- uses: feed_records
SELECT file_name, line_no, feed, problem, field_no, line_text FROM feed_records WHERE problem IS NOT NULL
