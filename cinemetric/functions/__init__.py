"""Column expressions shared by the operators; all run inside the JVM
except the Unicode normalisation helper in ``text``."""
