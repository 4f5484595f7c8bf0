"""Jobs that export reshaped or sorted tables, or small extracts for inspection."""
