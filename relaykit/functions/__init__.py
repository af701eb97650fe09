"""Column expressions shared by the operators: wire-format parsing, text
forms, and skew-safe ordered scans."""
