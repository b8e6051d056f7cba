"""Column expressions, and the few numeric routines that Spark SQL cannot express."""
