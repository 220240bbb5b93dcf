"""Column expressions: field lookup, rules, strict JSON and timezone-naive timestamp arithmetic."""
