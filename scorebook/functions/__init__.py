"""Column expressions shared across jobs. All of them run in the JVM."""
