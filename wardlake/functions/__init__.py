"""Column expressions. All use built-in Spark functions rather than Python UDFs, so they run entirely in the JVM."""
