-- The non-empty lines after the header of each delimited file, split into fields.
WITH texts AS (
    -- In UTF-8 a character is a lead byte with its continuation bytes; a broken one is U+FFFD.
    SELECT file_name, feed, sha256(content) AS digest, array_to_string(
        CASE WHEN charset = 'ISO-8859-1'
             THEN [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(content), '..')]
             ELSE [coalesce(TRY(decode(unhex(bytes))), chr(65533))
                   FOR bytes IN regexp_extract_all(
                       hex(content), '[CD].[89AB].|E.([89AB].){1,2}|F.([89AB].){1,3}|..')]
        END, '') AS text
    FROM inbound_files
    WHERE feed IN ('regions', 'products', 'stock')
)
SELECT file_name, feed, digest,
       [nullif(field, '') FOR field IN string_split(
           line, CASE feed WHEN 'regions' THEN '|' WHEN 'stock' THEN ';' ELSE chr(9) END)] AS fields
FROM (SELECT * EXCLUDE (text), unnest(regexp_split_to_array(text, '\r\n|\n|\r')[2:]) AS line
      FROM texts)
WHERE line <> ''
