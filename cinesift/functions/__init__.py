"""Column expressions: JSON bodies, dates, recodes and batch arithmetic. All are JVM built-ins."""
