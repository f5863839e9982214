"""Column expressions: JSON value access and typing, text predicates, word
search, text cleaning and time handling. All of them are built-in Spark
expressions, so they run inside whole-stage code generation."""
