"""DataFrame building blocks shared by the jobs: cleaning, ranking and skew-safe joins."""
