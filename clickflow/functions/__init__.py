"""Column expressions shared by the jobs: byte codecs, time formats and the
JSON payload rules. All are built-in Spark expressions, evaluated in the JVM."""
