"""Expression helpers shared across operators. All run in the JVM, without Python UDFs."""
