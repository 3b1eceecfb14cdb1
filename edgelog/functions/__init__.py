"""Row-level expressions for text, times, JSON values and addresses, all evaluated in the JVM."""
