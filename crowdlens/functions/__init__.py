"""Column expressions for dates, values, text and statistics. All of them run inside the JVM."""
