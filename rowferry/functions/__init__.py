"""Column expressions for strictly typed JSON access, row images and timestamp arithmetic."""
