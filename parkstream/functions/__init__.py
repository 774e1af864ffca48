"""Column expressions applied to whole tables: HTML element access, field parsers, text
normalisers, grid geometry and the profile codecs. All run inside the JVM."""
