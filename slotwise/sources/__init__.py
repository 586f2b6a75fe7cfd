"""Discovery, parsing and line-level validation of delivered CSV and JSON Lines files."""
