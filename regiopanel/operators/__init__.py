"""DataFrame operators: filters, revision choice, per-series windows, joins, aggregates, quantiles and map classes."""
