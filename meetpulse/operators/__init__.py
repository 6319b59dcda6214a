"""DataFrame -> DataFrame transforms. They work on batch and streaming input alike
wherever the underlying Spark operators allow it."""
