SELECT line_id, is_valid,
       CASE WHEN is_valid THEN try_cast(parts[1] AS BIGINT) END AS id,
       CASE WHEN is_valid THEN parts[2] END AS text,
       CASE WHEN is_valid THEN try_cast(parts[3] AS BIGINT) END AS timestamp_ms
FROM (
    SELECT line_id, string_split(line, ',') AS parts,
           regexp_full_match(line, '[+-]?[0-9]+,[^,]*,[+-]?[0-9]+(,.*)?')
           AND try_cast(parts[1] AS BIGINT) IS NOT NULL
           AND try_cast(parts[3] AS BIGINT) IS NOT NULL AS is_valid
    FROM tweet_csv_lines
)
