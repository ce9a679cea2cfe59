-- uses: _first_listings
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY confidence DESC, prediction_id)::INTEGER
           AS rank_no,
       prediction_id, track_id, track_name, artists, label, prediction, confidence
FROM (SELECT DISTINCT *, list_max(probabilities) AS confidence FROM predictions)
LEFT JOIN _first_listings USING (track_id)
WHERE label <> prediction AND confidence >= 0.65
QUALIFY rank_no <= 40
