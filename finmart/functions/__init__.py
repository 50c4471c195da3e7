"""Column expressions for labels, dates and measures. All of them run inside the JVM."""
