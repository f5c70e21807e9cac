"""Column expressions for log text, times, URLs, hosts and HTTP. All of them run in the JVM."""
