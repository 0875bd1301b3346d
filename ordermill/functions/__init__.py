"""Column expressions for text, numbers, dates, money and CSV. All of them run inside the JVM."""
