"""Column expressions that run entirely in the JVM and add no shuffle of their own."""
