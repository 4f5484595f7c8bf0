"""Column expressions. All except the curve fit use Spark built-ins and run in the JVM."""
