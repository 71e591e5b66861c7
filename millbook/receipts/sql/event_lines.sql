-- Every line of every event, with whether both are pending.
SELECT event_id, event_type, event_status, receipt_header.receipt_num, receipt_header.status AS header_status,
       receipt_header.import_error AS header_error, line_pos::INTEGER AS line_pos, line.*,
       event_status IN ('U', 'E') AND line.status IN ('U', 'E') AS pending
FROM (SELECT event_id, event_type, status AS event_status, receipt_header,
             unnest(receipt_lines) AS line, generate_subscripts(receipt_lines, 1) AS line_pos
      FROM receipt_events)
