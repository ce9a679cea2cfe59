-- uses: clean_tracks
WITH numbers AS (
    SELECT source_dataset, feature, value FROM clean_tracks UNPIVOT INCLUDE NULLS (value FOR feature IN (
        popularity, duration_ms, danceability, energy, key, loudness, mode, speechiness,
        acousticness, instrumentalness, liveness, valence, tempo, time_signature))
), sides AS (
    SELECT source_dataset, feature, value, NULL AS primary_value, value AS own_value
    FROM numbers WHERE source_dataset != 'spotify'
    UNION ALL
    SELECT other, feature, value, value, NULL
    FROM numbers JOIN (SELECT DISTINCT source_dataset AS other FROM clean_tracks) ON other != 'spotify'
    WHERE source_dataset = 'spotify'
), shares AS (
    SELECT *,
        count(primary_value) OVER up_to / nullif(count(primary_value) OVER pair, 0)
            - count(own_value) OVER up_to / nullif(count(own_value) OVER pair, 0) AS gap,
        own_value NOT BETWEEN min(primary_value) OVER pair AND max(primary_value) OVER pair AS outside
    FROM sides
    WINDOW pair AS (PARTITION BY source_dataset, feature), up_to AS (pair ORDER BY value)
)
SELECT source_dataset, feature, count(primary_value) AS primary_values,
    count(own_value) AS source_values, avg(primary_value) AS primary_mean,
    avg(own_value) AS source_mean, max(abs(gap)) AS ks_distance,
    sum(outside::INT)::BIGINT AS outside_values
FROM shares GROUP BY ALL
