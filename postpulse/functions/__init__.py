"""Column-level helpers: built-in Spark expressions only, so they stay in the JVM."""
