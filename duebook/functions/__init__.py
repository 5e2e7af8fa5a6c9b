"""Column expressions for parsing dirty text and for monetary and date arithmetic."""
