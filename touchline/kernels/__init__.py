"""NumPy routines that Spark tasks run on one bounded block of rows."""
