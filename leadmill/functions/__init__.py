"""Column expressions that clean and classify single values, all evaluated inside the JVM."""
