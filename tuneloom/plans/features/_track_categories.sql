-- uses: _model_ready
SELECT source_dataset, row_no, feature, category
FROM (SELECT * REPLACE (explicit::INTEGER::VARCHAR AS explicit) FROM _model_ready)
UNPIVOT INCLUDE NULLS (category FOR feature IN (explicit, COLUMNS('_(bucket|tier|flag)$')))
