"""NumPy kernels that a Spark task applies to one size-bounded block of rows.

Points are stored one row per axis: ``axes`` has shape ``(dimension, n)``, so ``axes[:, i]`` is point i.
"""
