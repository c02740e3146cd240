"""Vectorized array kernels that run inside Spark tasks on a bounded batch or group."""
