"""DataFrame -> DataFrame building blocks; every function composes with ``df.transform``."""
