"""Column expressions composed of built-in Spark functions, which run inside the JVM."""
