"""Column expressions. All use built-in Spark functions and return the same result with ANSI mode on or off."""
