"""DataFrame building blocks: versions, rollups, joins, encodings, preparation,
metrics and estimators."""
