-- uses: clean_tracks
WITH stats AS (
    SELECT {'quiet': min(loudness), 'loud': max(loudness), 'slow': min(tempo), 'fast': max(tempo),
            'usual': median(popularity)} AS s
    FROM clean_tracks WHERE source_dataset = 'spotify'
)
SELECT source_dataset, row_no,
       if(s.loud > s.quiet, (loudness - s.quiet) / (s.loud - s.quiet), 0.5) AS loudness_normalized,
       if(s.fast > s.slow, (tempo - s.slow) / (s.fast - s.slow), 0.5) AS tempo_normalized,
       tempo_normalized * energy AS tempo_energy_score,
       coalesce(popularity, s.usual) * energy AS popularity_energy_score
FROM (SELECT *, (SELECT s FROM stats) AS s FROM clean_tracks WHERE source_dataset <> 'spotify')
