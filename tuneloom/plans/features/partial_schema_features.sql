-- uses: _clip_listings as _feature_input, _derived
SELECT row_no, COLUMNS('_(ratio|score|normalized|balance|minutes|bucket|tier|flag)$') FROM _derived
