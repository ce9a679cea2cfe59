SELECT row_no, track_id, replace(name, 'echonest_audio_features_', '') AS feature, raw_text,
       CASE WHEN regexp_full_match(trim(raw_text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(raw_text AS DOUBLE))
            THEN try_cast(raw_text AS DOUBLE) END AS number
FROM fma_echonest UNPIVOT INCLUDE NULLS (raw_text FOR name IN (COLUMNS('^echonest_')))
