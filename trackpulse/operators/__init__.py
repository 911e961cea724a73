"""General-purpose DataFrame operators that Spark lacks, designed so that skewed keys cannot overload a task."""
