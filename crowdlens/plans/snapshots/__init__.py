"""Table maintenance: load raw data into daily partitions, then clean individual partitions."""
