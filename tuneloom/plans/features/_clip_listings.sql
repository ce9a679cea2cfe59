-- uses: integrate_sources
SELECT * FROM integrate_sources WHERE source_dataset = 'gtzan'
