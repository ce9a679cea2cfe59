-- uses: parse_csv_cells, resolve_column_aliases
WITH leftmost AS (
    SELECT * FROM parse_csv_cells
    QUALIFY column_no = min(column_no) OVER (PARTITION BY record_id, column_name)
), named AS (
    SELECT c.*, a.target_column AS name
    FROM leftmost c JOIN resolve_column_aliases a USING (delivery_id, file_name)
    WHERE a.source_column = c.column_name
    UNION ALL
    SELECT c.*, column_name
    FROM leftmost c ANTI JOIN resolve_column_aliases a
    ON (a.delivery_id, a.file_name, a.target_column) = (c.delivery_id, c.file_name, c.column_name)
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(cell_text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(cell_text AS DOUBLE))
                THEN try_cast(cell_text AS DOUBLE) END AS number
    FROM named
), records AS (
    SELECT record_id, delivery_id, file_name,
           map_from_entries(list((name, cell_text))) AS t, map_from_entries(list((name, number))) AS n
    FROM typed GROUP BY ALL
)
SELECT record_id, delivery_id, t['track_id'] AS track_id, t['track_name'] AS track_name,
       t['artists'] AS artists, t['album_name'] AS album_name, n['popularity'] AS popularity,
       n['duration_ms'] AS duration_ms,
       if(bool_and(t['explicit'] IS NULL OR n['explicit'] IS NOT NULL)
              OVER (PARTITION BY delivery_id, file_name),
          n['explicit'] <> 0,
          regexp_full_match(lower(t['explicit']), '[\t-\r\x85\pZ]*(true|1|yes|y)[\t-\r\x85\pZ]*')
       )::DOUBLE AS explicit,
       n['danceability'] AS danceability, n['energy'] AS energy, n['key'] AS key,
       n['loudness'] AS loudness, n['mode'] AS mode, n['speechiness'] AS speechiness,
       n['acousticness'] AS acousticness, n['instrumentalness'] AS instrumentalness,
       n['liveness'] AS liveness, n['valence'] AS valence, n['tempo'] AS tempo,
       n['time_signature'] AS time_signature, t['track_genre'] AS track_genre,
       file_name, t['filename'] AS clip_name, map_keys(t) AS supplied
FROM records
