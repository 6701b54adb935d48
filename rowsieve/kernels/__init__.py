"""NumPy kernels that run inside Spark tasks, on blocks of rows whose size is bounded by the calling plan."""
