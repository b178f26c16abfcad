"""DataFrame -> DataFrame building blocks: cleaning, statistics, profiling and reporting."""
