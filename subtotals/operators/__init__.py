"""DataFrame -> DataFrame operators: joins, aggregates, grouping sets, deduplication, profiling."""
