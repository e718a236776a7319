"""Column expressions built from Spark SQL functions. They run in the JVM and also work on streams."""
