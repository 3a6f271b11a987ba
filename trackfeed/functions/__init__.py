"""Column expressions built from native Spark SQL functions, evaluated entirely in the JVM."""
