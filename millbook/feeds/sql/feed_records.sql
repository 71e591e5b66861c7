-- Every record of the five feeds with its trimmed cells and its first problem.
-- A field's kind is L (long), Q (quantity), M (money), D (date) or the greatest length of a text.
-- uses: legacy_days
WITH layouts(feed, kinds) AS (
    VALUES ('discrete_cost', 'L 32 32 3 240 M M M M M'),
           ('process_cost', 'L 32 32 3 240 M M M M'),
           ('create_operation', '240 240 240 D 100 240 240 Q M'),
           ('update_operation', '100 100 M'),
           ('onhand', '3 D 30 L L L L L D L D L 40 10 L Q Q L 25 25 25 25 25 25 25 25 L 200')
), pieces AS (
    SELECT l.*, feed, string_split(kinds, ' ') AS kinds, string_split(line_text, '"') AS parts
    FROM feed_lines l JOIN layouts ON starts_with(file_name, feed) AND ends_with(file_name, '.csv')
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
), records AS (
    SELECT *, list_transform(
        string_split(array_to_string(list_transform(parts, lambda part, i:
            CASE WHEN i % 2 = 0 THEN part
                 WHEN part = '' AND i > 1 AND i < len(parts) THEN '"'
                 ELSE replace(part, ',', chr(31)) END), ''), chr(31)),
        lambda cell: nullif(trim(cell, ' '), '')) AS cells
    FROM pieces
), fields AS (
    SELECT file_name, line_no, field_no, kinds[field_no] AS kind, cells[field_no] AS cell
    FROM (SELECT *, unnest(range(1, len(kinds) + 1)) AS field_no FROM records)
), faults AS (
    SELECT file_name, line_no, min(field_no) AS field_no, arg_min(kind, field_no) AS kind
    FROM fields LEFT JOIN legacy_days ON spelling = upper(cell)
    WHERE cell IS NOT NULL AND NOT CASE kind
        WHEN 'L' THEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN 'Q' THEN regexp_full_match(cell, '[+-]?[0-9.]+') AND try_cast(cell AS DECIMAL(18, 3)) IS NOT NULL
        WHEN 'M' THEN regexp_full_match(cell, '[+-]?[0-9.]+') AND try_cast(cell AS DECIMAL(18, 6)) IS NOT NULL
        WHEN 'D' THEN day IS NOT NULL
        ELSE strlen(cell) <= try_cast(kind AS INTEGER) END
    GROUP BY ALL
)
SELECT file_name, line_no, feed, line_text, cells,
       CASE WHEN len(parts) % 2 = 0 THEN 'QUOTES'
            WHEN kind = 'D' THEN 'DATE'
            WHEN kind IN ('L', 'Q', 'M') THEN 'NUMBER'
            WHEN kind IS NOT NULL THEN 'LENGTH' END AS problem,
       CASE WHEN len(parts) % 2 = 1 THEN field_no::INTEGER END AS field_no
FROM records LEFT JOIN faults USING (file_name, line_no)
