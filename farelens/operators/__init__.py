"""Table-level operators: cleaning, reshaping, measures, joins, profiling and analyses."""
