SELECT * FROM gado_percentile
