-- uses: _primary_values as _fitted_values, _scaler
SELECT * FROM _scaler
