-- uses: _feature_input
SELECT *,
       energy / nullif(acousticness + 0.001, 0) AS energy_acoustic_ratio,
       danceability * valence AS dance_valence_score,
       if(max(loudness) OVER () > min(loudness) OVER (),
          (loudness - min(loudness) OVER ()) / (max(loudness) OVER () - min(loudness) OVER ()),
          0.5) AS loudness_normalized,
       if(max(tempo) OVER () > min(tempo) OVER (),
          (tempo - min(tempo) OVER ()) / (max(tempo) OVER () - min(tempo) OVER ()),
          0.5) AS tempo_normalized,
       energy * danceability AS energy_danceability_score,
       acousticness * instrumentalness AS acoustic_instrumental_score,
       speechiness * energy AS speech_energy_score,
       valence * energy AS valence_energy_score,
       liveness * energy AS liveness_energy_score,
       acousticness - energy AS acoustic_energy_balance,
       tempo_normalized * energy AS tempo_energy_score,
       coalesce(popularity, median(popularity) OVER ()) * energy AS popularity_energy_score,
       duration_ms / 60000 AS duration_minutes,
       CASE WHEN duration_ms <= 150000 THEN 'short' WHEN duration_ms <= 300000 THEN 'mid'
            WHEN duration_ms > 300000 THEN 'long' END AS duration_bucket,
       CASE WHEN speechiness <= 0.33 THEN 'music' WHEN speechiness <= 0.66 THEN 'mixed'
            WHEN speechiness > 0.66 THEN 'speech' END AS speechiness_tier,
       CASE WHEN mode = 1 THEN 'major' WHEN mode = 0 THEN 'minor' END AS major_minor_flag,
       CASE WHEN tempo <= 90 THEN 'slow' WHEN tempo <= 120 THEN 'medium'
            WHEN tempo <= 150 THEN 'fast' WHEN tempo > 150 THEN 'very_fast' END AS tempo_bucket,
       CASE WHEN popularity <= 25 THEN 'niche' WHEN popularity <= 50 THEN 'emerging'
            WHEN popularity <= 75 THEN 'popular' WHEN popularity > 75 THEN 'mainstream'
       END AS popularity_bucket,
       CASE WHEN energy <= 0.35 THEN 'low' WHEN energy <= 0.7 THEN 'mid'
            WHEN energy > 0.7 THEN 'high' END AS energy_bucket,
       CASE WHEN acousticness <= 0.25 THEN 'electric' WHEN acousticness <= 0.65 THEN 'mixed'
            WHEN acousticness > 0.65 THEN 'acoustic' END AS acousticness_bucket,
       if(instrumentalness >= 0.5, 'instrumental', 'vocal') AS instrumentalness_flag,
       CASE WHEN valence <= 0.33 THEN 'dark' WHEN valence <= 0.66 THEN 'neutral'
            WHEN valence > 0.66 THEN 'bright' END AS valence_bucket
FROM _feature_input
