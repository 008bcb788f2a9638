"""Column expressions. They start no jobs and run inside the JVM."""
