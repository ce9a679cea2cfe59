-- uses: integrate_sources
SELECT * REPLACE (
    if(danceability BETWEEN 0 AND 1, danceability, NULL) AS danceability,
    if(energy BETWEEN 0 AND 1, energy, NULL) AS energy,
    if(speechiness BETWEEN 0 AND 1, speechiness, NULL) AS speechiness,
    if(acousticness BETWEEN 0 AND 1, acousticness, NULL) AS acousticness,
    if(instrumentalness BETWEEN 0 AND 1, instrumentalness, NULL) AS instrumentalness,
    if(liveness BETWEEN 0 AND 1, liveness, NULL) AS liveness,
    if(valence BETWEEN 0 AND 1, valence, NULL) AS valence,
    if(tempo > 0, tempo, NULL) AS tempo,
    if(key BETWEEN 0 AND 11, key, NULL) AS key,
    if(mode IN (0, 1), mode, NULL) AS mode,
    if(time_signature BETWEEN 3 AND 7, time_signature, NULL) AS time_signature)
FROM integrate_sources
