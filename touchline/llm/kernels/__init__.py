"""NumPy and Arrow kernels that process one size-bounded batch within a task."""
