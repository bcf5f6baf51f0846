"""Building blocks that keep iterative and skewed Spark plans bounded and recoverable."""
