"""Native column expressions that run entirely in the JVM."""
