"""Column expressions. All run in the JVM, with ANSI mode on or off and in any time zone."""
